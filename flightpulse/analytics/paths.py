"""Build trajectories for rendering and playback, and compute motion metrics along them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from flightpulse.functions.columns import ascending_sequence
from flightpulse.functions.times import (
    MINUTE,
    next_period_number,
    period_number,
    period_start,
    seconds_between,
    utc_date,
)
from flightpulse.operators.crowds import build_hot_key_condition
from flightpulse.operators.ordered import (
    BLOCK_COLUMN,
    OrderedGroups,
    with_previous,
    with_row_number,
)
from flightpulse.operators.tracks import (
    TRACK_KEYS,
    build_leg_steps,
    filter_located_reports,
    step_distance_km,
    filter_timed_reports,
)

# A single aircraft produces at most 5760 reports a day, one per poll.
LONG_PATH_POINTS = 10_000

_PATH_POINT_COLUMNS = ("created_at", "lat", "lon", "velocity", "altitude")
_PATH_SORT_COLUMNS = ("created_at", "id")
_DAILY_TRACK_KEY = (*TRACK_KEYS, "report_date")


def build_trajectory_segments(
    logs: DataFrame, max_points: int = 100, long_path_points: int = LONG_PATH_POINTS
) -> DataFrame:
    """Split each track's daily path into segments of at most ``max_points``, numbered from 1.

    Use this instead of ``build_trajectories`` when a daily path may be too large for a single row.
    """

    def aggregate_segments(numbered_df: DataFrame) -> DataFrame:
        segmented_df = numbered_df.withColumn(
            "segment", F.ceil(F.col("point_no") / max_points)
        )
        return _aggregate_paths(segmented_df.groupBy(*_DAILY_TRACK_KEY, "segment"))

    regular_df, long_df = _split_by_path_length(logs, long_path_points)
    path_window = Window.partitionBy(*_DAILY_TRACK_KEY).orderBy(*_PATH_SORT_COLUMNS)
    segments_df = aggregate_segments(
        regular_df.withColumn("point_no", F.row_number().over(path_window))
    )
    if long_df is None:
        return segments_df
    return segments_df.unionByName(
        aggregate_segments(
            with_row_number(long_df, _DAILY_TRACK_KEY, _PATH_SORT_COLUMNS, "point_no")
        )
    )


def build_trajectories(
    logs: DataFrame, long_path_points: int = LONG_PATH_POINTS
) -> DataFrame:
    """Collect each track's daily path into one time-ordered array, including duplicates.

    Long paths are sorted and collected in parallel blocks; the final stage only concatenates them.
    """
    regular_df, long_df = _split_by_path_length(logs, long_path_points)
    # Map-side aggregation does not shrink collected lists, so shuffle the raw rows instead.
    paths_df = _aggregate_paths(
        regular_df.repartition(*_DAILY_TRACK_KEY).groupBy(*_DAILY_TRACK_KEY)
    )
    if long_df is None:
        return paths_df

    blocks_df = OrderedGroups(long_df, _DAILY_TRACK_KEY, _PATH_SORT_COLUMNS).rows
    sorted_blocks = F.sort_array(F.collect_list(F.struct(BLOCK_COLUMN, "path")))
    return paths_df.unionByName(
        _aggregate_paths(
            blocks_df.repartition(*_DAILY_TRACK_KEY, BLOCK_COLUMN).groupBy(
                *_DAILY_TRACK_KEY, BLOCK_COLUMN
            )
        )
        .groupBy(*_DAILY_TRACK_KEY)
        .agg(
            F.sum("points").alias("points"),
            F.flatten(sorted_blocks["path"]).alias("path"),
        )
    )


def _split_by_path_length(
    logs: DataFrame, long_path_points: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split located reports into regular and long daily paths (``None`` if no path is long)."""
    logs = logs.withColumn("report_date", utc_date("created_at"))
    located_df = filter_located_reports(logs)
    is_long = build_hot_key_condition(
        filter_timed_reports(logs), _DAILY_TRACK_KEY, long_path_points
    )
    return (
        (located_df, None)
        if is_long is None
        else (located_df.where(~is_long), located_df.where(is_long))
    )


def _aggregate_paths(grouped: GroupedData) -> DataFrame:
    sortable_point = F.struct(
        *_PATH_SORT_COLUMNS, F.struct(*_PATH_POINT_COLUMNS).alias("point")
    )
    path = F.sort_array(F.collect_list(sortable_point))["point"]
    return grouped.agg(F.count("*").alias("points"), path.alias("path"))


def compute_track_motion(logs: DataFrame) -> DataFrame:
    """Compute elapsed time, distance, speed and climb rate since each address's previous report."""
    lag_cols = ["id", "created_at", "lat", "lon", "altitude"]
    located_df = filter_located_reports(logs).select("icao24", *lag_cols)
    previous = F.col("previous")
    gap = F.col("gap_seconds")
    return (
        with_previous(located_df, ["icao24"], ["created_at", "id"], lag_cols)
        .withColumn("gap_seconds", seconds_between(previous.created_at, "created_at"))
        .withColumn("distance_km", step_distance_km())
        .select(
            "id",
            "icao24",
            previous.id.alias("previous_id"),
            "gap_seconds",
            "distance_km",
            F.try_divide(F.col("distance_km") * 1000, gap).alias("implied_velocity"),
            F.try_divide(F.col("altitude") - previous.altitude, gap).alias(
                "climb_rate"
            ),
        )
    )


def resample_tracks(logs: DataFrame, step: timedelta = MINUTE) -> DataFrame:
    """Resample each leg at every multiple of ``step``, linearly interpolating unobserved positions.

    Each point generates the samples after the previous point, up to and including its own time.
    """
    previous = F.col("previous")
    first_sample = F.coalesce(
        period_number(previous.created_at, step) + 1,
        next_period_number("created_at", step),
    )
    last_sample = period_number("created_at", step)
    progress = seconds_between(previous.created_at, "sample_time") / seconds_between(
        previous.created_at, "created_at"
    )

    def interpolate(column: str) -> Column:
        interpolated = previous[column] + (F.col(column) - previous[column]) * F.col(
            "progress"
        )
        return (
            F.when(F.col("observed"), F.col(column))
            .otherwise(interpolated)
            .alias(column)
        )

    measurement_cols = ("lat", "lon", "altitude")
    return (
        build_leg_steps(logs, *measurement_cols)
        .withColumn("sample", F.explode(ascending_sequence(first_sample, last_sample)))
        .withColumn("sample_time", period_start("sample", step))
        .withColumn("observed", F.col("sample_time") == F.col("created_at"))
        .withColumn("progress", progress)
        .select(
            *TRACK_KEYS, "sample_time", *map(interpolate, measurement_cols), "observed"
        )
    )
