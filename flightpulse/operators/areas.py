"""Group grid cells that share an edge or a corner into connected areas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.measures import TwoStageAggregate, min_agg
from flightpulse.operators.components import with_component
from flightpulse.operators.joins import with_group_aggregates

CELL_KEYS = ["cell_row", "cell_col"]

# Adjacency is symmetric, so four of a cell's eight neighbour offsets cover every pair.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def with_connected_area(
    cells: DataFrame, prefix: str, **aggregates: TwoStageAggregate
) -> DataFrame:
    """Label each cell with the smallest cell in its area, as ``{prefix}_row`` and ``{prefix}_col``.

    ``cells`` must have one row per cell. Each row also gets the ``aggregates`` of its whole area.
    """
    cells = cells.withColumn("_cell", _cell_id())
    neighbours = F.array(*(_cell_id(*offset) for offset in _FORWARD_NEIGHBOURS))
    edges = cells.select("_cell", F.explode(neighbours).alias("neighbour")).join(
        cells.select(F.col("_cell").alias("neighbour")), "neighbour", "left_semi"
    )
    aggregates = {"_corner": min_agg(F.struct(*CELL_KEYS)), **aggregates}
    labelled_cells = with_component(cells, "_cell", edges)
    return (
        with_group_aggregates(labelled_cells, ["component"], "_cell", **aggregates)
        .withColumn(f"{prefix}_row", F.col("_corner.cell_row"))
        .withColumn(f"{prefix}_col", F.col("_corner.cell_col"))
        .drop("_cell", "_corner", "component")
    )


def _cell_id(row_offset: int = 0, col_offset: int = 0) -> Column:
    row = F.try_add("cell_row", F.lit(row_offset))
    col = F.try_add("cell_col", F.lit(col_offset))
    return F.concat_ws(":", row, col)
