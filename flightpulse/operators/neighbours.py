"""Exact proximity searches implemented as equi-joins on grid cells."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.functions.columns import is_finite
from flightpulse.functions.geo import EARTH_RADIUS_KM, distance_km, to_ecef
from flightpulse.operators.keyed import top_n_per_key
from flightpulse.session import materialize

# Cells are 2 ** level kilometres wide: from a millimetre to more than the earth's diameter.
_FINEST_LEVEL = -20
_COARSEST_LEVEL = math.ceil(math.log2(2 * EARTH_RADIUS_KM))

_AXES = ("x", "y", "z")


def find_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    axes: Sequence[tuple[Column, float]],
    cell_reaches: int = 6,
) -> DataFrame:
    """Return pairs of rows with equal keys that may be close, as the structs ``a`` and ``b``.

    ``axes`` pairs each coordinate with its search radius. Every pair within the radius on all axes
    is returned exactly once, along with false positives that the caller must filter out. Cells are
    ``cell_reaches`` radii wide: narrower cells mean more replication and fewer false positives.

    Both sides are replicated only to higher cells, and a pair matches in its lowest shared cell.
    Because the sides are symmetric, Spark can reuse one shuffle for both in a self-join.
    """
    cell_axes = {f"_cell_{index}": axis for index, axis in enumerate(axes)}
    same_cell = [
        F.col(f"a.{name}") == F.col(f"b.{name}") for name in (*keys, *cell_axes)
    ]
    # Avoid duplicate pairs: rows replicated along the same axis also share the cell below.
    is_lowest_cell = F.col("a._copied_along").bitwiseAND(F.col("b._copied_along")) == 0
    a = _replicate_to_higher_cells(left, cell_axes, cell_reaches).alias("a")
    b = _replicate_to_higher_cells(right, cell_axes, cell_reaches).alias("b")
    return a.join(b, [*same_cell, is_lowest_cell]).select(
        F.struct(*(f"a.{name}" for name in left.columns)).alias("a"),
        F.struct(*(f"b.{name}" for name in right.columns)).alias("b"),
    )


def nearest_neighbours(points: DataFrame, key: str, k: int) -> DataFrame:
    """Return each point's ``k`` nearest neighbours at any distance; ties go to the smaller key.

    Points are indexed in a multi-resolution grid. The finest level at which a point shares its cell
    with ``k`` others bounds the distance to its neighbours, which sets the search radius at that
    level. Few points in a cell can select the same level, because each has fewer than ``k`` others
    in its next finer cell, so the cost is linear in the number of points regardless of density.
    """
    coordinates = {
        axis: coordinate + EARTH_RADIUS_KM
        for axis, coordinate in zip(_AXES, to_ecef(), strict=True)
    }
    points = points.select(key, "lat", "lon").where(is_finite("lat") & is_finite("lon"))
    points = points.withColumns(coordinates)
    # Among points at the same position, only the first k + 1 in key order can be neighbours.
    candidates = top_n_per_key(points, ["lat", "lon"], [key], k + 1, "_on_spot")
    levels = F.sequence(F.lit(_FINEST_LEVEL), F.lit(_COARSEST_LEVEL))
    grid_index = candidates.withColumn("level", F.explode(levels)).withColumns(
        {f"cell_{axis}": F.floor(_to_cell_units(axis)) for axis in _AXES}
    )
    cell_keys = ["level", *(f"cell_{axis}" for axis in _AXES)]

    query_points = materialize(
        _with_search_level(points, grid_index, cell_keys, key, k)
    )
    # Safe to broadcast: there are at most 35 levels.
    levels_in_use = F.broadcast(query_points.select("level").distinct())
    candidate_cells = grid_index.join(levels_in_use, "level", "left_semi").select(
        *cell_keys, F.col(key).alias("neighbour"), F.struct("lat", "lon").alias("there")
    )
    pairs = (
        _explode_search_cells(query_points)
        .join(candidate_cells, cell_keys)
        .where(F.col(key) != F.col("neighbour"))
        .select(
            key,
            "neighbour",
            distance_km("lat", "lon", "there.lat", "there.lon").alias("distance_km"),
        )
    )
    nearest = top_n_per_key(
        pairs, [key], ["distance_km", "neighbour"], k, "neighbour_rank"
    )
    return nearest.select(key, "neighbour_rank", "neighbour", "distance_km")


def _replicate_to_higher_cells(
    df: DataFrame, cell_axes: dict[str, tuple[Column, float]], cell_reaches: int
) -> DataFrame:
    """Emit each row for its own cell and for the higher cells within its search radius.

    ``_copied_along`` is a bitmask of the axes on which the cell differs from the row's own.
    """
    replica_mask = F.lit(0)
    for index, (cell_col, (coordinate, radius)) in enumerate(cell_axes.items()):
        own_cell, max_cell = (
            F.floor((coordinate + shift) / (cell_reaches * radius))
            for shift in (0, radius)
        )
        df = df.select(
            "*",
            F.posexplode(F.sequence(own_cell, max_cell)).alias(
                f"{cell_col}_step", cell_col
            ),
        )
        replica_mask += F.when(F.col(f"{cell_col}_step") > 0, 2**index).otherwise(0)
    return df.withColumn("_copied_along", replica_mask)


def _to_cell_units(axis: str) -> Column:
    return F.col(axis) / F.pow(2.0, "level")


def _with_search_level(
    points: DataFrame, grid_index: DataFrame, cell_keys: list[str], key: str, k: int
) -> DataFrame:
    """Add ``level``: one above the coarsest at which the cell has fewer than ``k`` other points."""
    sparse_cell_points = (
        top_n_per_key(grid_index, cell_keys, [key], k + 1, "_in_cell")
        .withColumn("_company", F.count("*").over(Window.partitionBy(*cell_keys)) - 1)
        .where((F.col("_company") < k) & (F.col("level") < _COARSEST_LEVEL))
        .select(*points.columns, (F.col("level") + 1).alias("level"))
    )
    return (
        points.withColumn("level", F.lit(_FINEST_LEVEL))
        .unionByName(sparse_cell_points)
        .groupBy(*points.columns)
        .agg(F.max("level").alias("level"))
    )


def _explode_search_cells(query_points: DataFrame) -> DataFrame:
    """Emit one row per point and cell that may lie within the point's search radius.

    The radius is the distance from the point to the farthest corner of its own cell.
    """
    corner_offsets = [F.abs(_to_cell_units(axis) % 1 - 0.5) + 0.5 for axis in _AXES]
    query_points = query_points.withColumn(
        "_reach", F.sqrt(sum(offset * offset for offset in corner_offsets))
    )
    for axis in _AXES:
        position = _to_cell_units(axis)
        radius = F.col("_reach")
        query_points = query_points.withColumn(
            f"cell_{axis}",
            F.explode(
                F.sequence(F.floor(position - radius), F.floor(position + radius))
            ),
        )
    return query_points
