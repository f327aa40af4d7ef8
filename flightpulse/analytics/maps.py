"""Map layers over the whole history: replays, heat maps, samples and hotspots."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.functions.columns import ascending_sequence
from flightpulse.functions.geo import grid_cell, has_position, mercator_tile
from flightpulse.functions.measures import merged_mean, count_agg, total, velocity_band
from flightpulse.functions.text import is_non_empty
from flightpulse.functions.times import next_period_number, period_number, period_start
from flightpulse.operators.areas import CELL_KEYS, with_connected_area
from flightpulse.operators.crowds import build_hot_key_condition
from flightpulse.operators.keyed import top_n_per_key, latest_per_key
from flightpulse.operators.tracks import filter_located_reports, filter_timed_reports
from flightpulse.session import materialize
from flightpulse.settings import MAP_RANGE, STATE_TTL

TILED_ROWS_PER_TASK = 500_000


def build_map_replay(
    logs: DataFrame, step: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Return each aircraft's latest position on the live map at every multiple of ``step``."""
    frames = ascending_sequence(
        next_period_number("created_at", step),
        period_number(F.col("created_at") + F.lit(MAP_RANGE), step),
    )
    latest_df = latest_per_key(
        filter_located_reports(logs).withColumn("frame", F.explode(frames)),
        ["frame", "icao24"],
        ["created_at", "id"],
    )
    return latest_df.select(
        period_start("frame", step).alias("frame_time"),
        *("icao24", "created_at", "callsign", "airline", "lat", "lon", "velocity"),
        velocity_band().alias("band"),
    )


def build_active_timeline(
    logs: DataFrame, step: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Count the aircraft in the current state, and on the map, at every multiple of ``step``.

    An aircraft's latest report before a time mark is valid until it expires or is superseded.
    This yields one row per aircraft and mark, so plain counts replace distinct counts.
    """

    def last_mark_within(ttl: timedelta) -> Column:
        return period_number(F.col("heard_at") + F.lit(ttl), step)

    superseded_at = F.lead("first_mark").over(
        Window.partitionBy("icao24").orderBy("first_mark")
    )
    return (
        filter_timed_reports(logs)
        .groupBy("icao24", next_period_number("created_at", step).alias("first_mark"))
        .agg(F.max("created_at").alias("heard_at"))
        .withColumn(
            "last_mark", F.least(last_mark_within(STATE_TTL), superseded_at - 1)
        )
        .withColumn("last_visible", last_mark_within(MAP_RANGE))
        .withColumn(
            "mark",
            F.explode(ascending_sequence(F.col("first_mark"), F.col("last_mark"))),
        )
        .groupBy(period_start("mark", step).alias("mark_time"))
        .agg(
            F.count("*").alias("active_aircraft"),
            F.count_if(F.col("mark") <= F.col("last_visible")).alias(
                "visible_aircraft"
            ),
        )
    )


def build_density_tiles(
    logs: DataFrame,
    zooms: Sequence[int] = (6, 8, 10, 12),
    rows_per_task: int = TILED_ROWS_PER_TASK,
) -> DataFrame:
    """Compute the report count, aircraft count and mean velocity per web map tile.

    Reports are partitioned by aircraft and coarsest-zoom tile, so one task can deduplicate an
    aircraft per tile at every zoom. There is one partition per ``rows_per_task`` reports, so task
    memory does not grow with the history. Hot-key addresses are pre-aggregated per finest tile.
    """
    max_zoom = max(zooms)
    tile_keys = ["tile_x", "tile_y"]
    sum_aggs = [
        F.sum(name).alias(name)
        for name in ("reports", "velocity_sum", "velocity_count")
    ]

    def tile_at_zoom(zoom: Column, names: Sequence[str]) -> dict[str, Column]:
        axes = (
            F.floor(F.col(axis) / F.pow(2, max_zoom - zoom)).cast("int")
            for axis in tile_keys
        )
        return dict(zip(names, axes, strict=True))

    in_bounds = (
        F.col("lat").between(-85, 85) & (F.col("lon") >= -180) & (F.col("lon") < 180)
    )
    tiled_df = logs.where(in_bounds).select(
        *mercator_tile(max_zoom),
        "icao24",
        F.lit(1).alias("reports"),
        F.col("velocity").alias("velocity_sum"),
        F.isnotnull("velocity").cast("int").alias("velocity_count"),
    )
    is_hot_key = build_hot_key_condition(logs, ["icao24"], rows_per_task)
    if is_hot_key is not None:
        preaggregated_df = (
            tiled_df.where(is_hot_key).groupBy(*tile_keys, "icao24").agg(*sum_aggs)
        )
        tiled_df = tiled_df.where(~is_hot_key).unionByName(preaggregated_df)
    region_keys = ["region_x", "region_y"]
    parallelism = logs.sparkSession.sparkContext.defaultParallelism
    return (
        tiled_df.withColumns(tile_at_zoom(F.lit(min(zooms)), region_keys))
        .repartition(
            max(parallelism, math.ceil(logs.count() / rows_per_task)),
            *region_keys,
            "icao24",
        )
        .withColumn("zoom", F.explode(F.lit(list(zooms))))
        .withColumns(tile_at_zoom(F.col("zoom"), tile_keys))
        .groupBy(*region_keys, "icao24", "zoom", *tile_keys)
        .agg(*sum_aggs)
        .groupBy("zoom", *tile_keys)
        .agg(
            F.sum("reports").alias("reports"),
            F.count_if(is_non_empty("icao24")).alias("aircraft"),
            merged_mean("velocity").alias("avg_velocity"),
        )
    )


def sample_by_grid_cell(
    logs: DataFrame, rows_per_cell: int = 20, cells_per_degree: int = 4, seed: int = 0
) -> DataFrame:
    """Draw a deterministic uniform sample per grid cell, weighted so totals can be recovered."""
    points_df = logs.where(has_position()).select(
        *grid_cell(cells_per_degree), "id", "lat", "lon", "velocity"
    )
    weights_df = points_df.groupBy(*CELL_KEYS).agg(
        F.greatest(F.count("*") / rows_per_cell, F.lit(1.0)).alias("weight")
    )
    hashed_df = points_df.withColumn("lot", F.xxhash64("id", F.lit(seed)))
    return (
        top_n_per_key(hashed_df, CELL_KEYS, ["lot", "id"], rows_per_cell, "slot")
        .join(weights_df, CELL_KEYS)
        .select(*CELL_KEYS, "slot", "weight", "id", "lat", "lon", "velocity")
    )


def find_traffic_hotspots(
    logs: DataFrame, cells_per_degree: int = 64, min_ratio_to_mean: float = 2.0
) -> DataFrame:
    """Return the dense grid cells, grouped into hotspots of cells that share an edge or a corner.

    A hotspot is identified by its smallest cell key.
    """
    cells_df = materialize(
        logs.where(has_position())
        .groupBy(*grid_cell(cells_per_degree))
        .agg(F.count("*").alias("reports"))
    )
    dense_df = cells_df.where(
        F.col("reports") >= min_ratio_to_mean * cells_df.agg(F.avg("reports")).scalar()
    )
    hotspot_aggs = {"hotspot_cells": count_agg(), "hotspot_reports": total("reports")}
    return with_connected_area(dense_df, "hotspot", **hotspot_aggs).select(
        *CELL_KEYS, "reports", "hotspot_row", "hotspot_col", *hotspot_aggs
    )
