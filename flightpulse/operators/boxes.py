"""Spatial join of positions to bounding boxes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.columns import clamp
from flightpulse.functions.geo import is_inside_box
from flightpulse.operators.joins import broadcast_if_small
from flightpulse.settings import BoundingBox


def box_from_columns() -> BoundingBox:
    """Return a ``BoundingBox`` whose bounds reference the columns of the same names."""
    return BoundingBox(*map(F.col, BoundingBox._fields))


def _degree_cell(coordinate: str, limit: float) -> Column:
    return F.floor(clamp(F.col(coordinate), -limit, limit)).cast("int")


def join_containing_boxes(df: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each row to every box that contains it, adding ``box_id`` and the box's bounds.

    Each box is exploded into the one-degree cells it overlaps, so a position is compared only with
    the boxes in its own cell. Boxes with null, NaN or reversed bounds match nothing.
    """
    box = box_from_columns()
    box_cells = (
        boxes.select("box_id", *box)
        .dropna()
        .where((box.lat_min <= box.lat_max) & (box.lon_min <= box.lon_max))
        .withColumn(
            "_row",
            F.explode(
                F.sequence(_degree_cell("lat_min", 90), _degree_cell("lat_max", 90))
            ),
        )
        .withColumn(
            "_col",
            F.explode(
                F.sequence(_degree_cell("lon_min", 180), _degree_cell("lon_max", 180))
            ),
        )
    )
    return (
        df.withColumns(
            {"_row": _degree_cell("lat", 90), "_col": _degree_cell("lon", 180)}
        )
        .join(broadcast_if_small(box_cells), ["_row", "_col"])
        .where(is_inside_box(box))
        .drop("_row", "_col")
    )
