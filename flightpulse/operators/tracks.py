"""Window and aggregation operators for tracks and legs.

A *point* is a history row with an address, a timestamp and a position. A *track* is the points of
one address and callsign, deduplicated by timestamp. A gap longer than ``MAX_LEG_GAP`` splits a
track into *legs*, the individual flights.

Track length is unbounded, so points are partitioned by track and time *slice*. The points just
before a slice are replicated into it so that a window can look back across the boundary.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightpulse.functions.geo import distance_km, has_position
from flightpulse.functions.measures import TwoStageAggregate, partials
from flightpulse.functions.text import is_non_empty
from flightpulse.functions.times import period_number, seconds_between
from flightpulse.operators.crowds import build_hot_key_condition
from flightpulse.operators.keyed import latest_per_key
from flightpulse.settings import MAX_LEG_GAP, MAX_GROUND_SPEED

TRACK_KEYS = ("icao24", "callsign")
LEG_KEYS = (*TRACK_KEYS, "started_at")

SLICE_COLUMN = "_slice"
SLICE_DURATION = timedelta(hours=6)

# An aircraft has at most 1440 reports per slice, one per poll. Larger slices are mostly duplicates.
CROWDED_SLICE_ROWS = 5000


def filter_timed_reports(logs: DataFrame) -> DataFrame:
    """Return the rows that have an aircraft address and a timestamp, including duplicates."""
    return logs.where(is_non_empty("icao24") & F.col("created_at").isNotNull())


def filter_located_reports(logs: DataFrame) -> DataFrame:
    """Return the rows that have an aircraft address, a timestamp and a position."""
    return filter_timed_reports(logs).where(has_position())


def deduplicate_track_points(
    logs: DataFrame, stored_order: Sequence[str] = ("id",)
) -> DataFrame:
    """Keep the last stored point per track and timestamp; tasks deduplicate before the shuffle."""
    return latest_per_key(
        filter_located_reports(logs), ["created_at", *TRACK_KEYS], stored_order
    )


def track_slice_window() -> WindowSpec:
    return Window.partitionBy(*TRACK_KEYS, SLICE_COLUMN)


def with_track_window_columns(
    logs: DataFrame,
    lookback: timedelta = MAX_LEG_GAP,
    stored_order: Sequence[str] = ("id",),
    **columns: Column,
) -> DataFrame:
    """Return the track points with window ``columns`` computed over ``track_slice_window()``.

    The expressions must not look back further than ``lookback``. Normal slices are deduplicated in
    the sort that the windows already need, so the history is shuffled once. Skewed slices are
    deduplicated beforehand, in parallel across all tasks.
    """
    own_slice = period_number("created_at", SLICE_DURATION)
    last_slice = period_number(F.col("created_at") + F.lit(lookback), SLICE_DURATION)
    next_time = F.lead("created_at").over(
        track_slice_window().orderBy("created_at", *stored_order)
    )

    reports = filter_located_reports(logs)
    is_hot_key = build_hot_key_condition(
        filter_timed_reports(logs), [*TRACK_KEYS, own_slice], CROWDED_SLICE_ROWS
    )
    if is_hot_key is not None:
        deduplicated = deduplicate_track_points(logs.where(is_hot_key), stored_order)
        reports = reports.where(~is_hot_key).unionByName(deduplicated)
    return (
        reports.select(
            "*",
            F.posexplode(F.sequence(own_slice, last_slice)).alias(
                "_copy", SLICE_COLUMN
            ),
        )
        .withColumn("_superseded", next_time.eqNullSafe(F.col("created_at")))
        .where(~F.col("_superseded"))
        .withColumns(columns)
        .where(F.col("_copy") == 0)
        .drop("_superseded", "_copy")
    )


def lag_in_leg(*columns: str, steps: int = 1) -> Column:
    """Return the timestamp and ``columns`` of the point ``steps`` rows back; null outside the leg.

    Use in ``with_track_window_columns`` with a lookback of ``steps * MAX_LEG_GAP``.
    """
    window = track_slice_window().orderBy("created_at")
    same_leg, later = F.lit(True), F.col("created_at")
    for step in range(1, steps + 1):
        earlier = F.lag("created_at", step).over(window)
        same_leg = same_leg & (later <= earlier + F.lit(MAX_LEG_GAP))
        later = earlier
    return F.when(same_leg, F.lag(F.struct("created_at", *columns), steps).over(window))


def build_leg_steps(logs: DataFrame, *columns: str) -> DataFrame:
    """Return track points with ``previous``: the time and ``columns`` of the leg's prior point."""
    return with_track_window_columns(logs, previous=lag_in_leg(*columns))


def step_distance_km() -> Column:
    """Return the distance from the ``previous`` position to the current one."""
    return distance_km("previous.lat", "previous.lon", "lat", "lon")


def is_feasible_step(earlier: Column, later: Column) -> Column:
    """Check that the speed between two time-and-position structs is within ``MAX_GROUND_SPEED``."""
    metres = 1000 * distance_km(earlier.lat, earlier.lon, later.lat, later.lon)
    return metres <= MAX_GROUND_SPEED * seconds_between(
        earlier.created_at, later.created_at
    )


def summarise_runs(
    steps: DataFrame,
    keys: Sequence[str],
    is_run_start: Column,
    **measures: TwoStageAggregate,
) -> DataFrame:
    """Return one row per run of consecutive points with ``keys``, ``started_at`` and ``measures``.

    ``steps`` must come from ``with_track_window_columns``, and ``keys`` must include the track
    keys. Runs are first aggregated within each slice, which needs no further shuffle. The partial
    aggregates at either end of a slice may belong to a longer run and are merged across slices.
    """
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN)
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    latest_start = F.max(F.when(is_run_start, F.col("created_at")))
    is_complete = F.col("started_at") < F.max("started_at").over(slice_window)
    merge_window = Window.partitionBy(*keys, "_complete_in").orderBy(
        SLICE_COLUMN, "started_at"
    )
    return (
        steps.withColumn(
            "started_at",
            latest_start.over(
                slice_window.orderBy("created_at").rowsBetween(*running_frame)
            ),
        )
        .transform(partials, [*keys, SLICE_COLUMN, "started_at"], measures)
        .withColumn("_complete_in", F.when(is_complete, F.col(SLICE_COLUMN)))
        .withColumn(
            "started_at",
            F.max("started_at").over(merge_window.rowsBetween(*running_frame)),
        )
        .groupBy(*keys, "_complete_in", "started_at")
        .agg(*(measure.merge(name).alias(name) for name, measure in measures.items()))
        .drop("_complete_in")
    )


def summarise_legs(steps: DataFrame, **measures: TwoStageAggregate) -> DataFrame:
    """Aggregate the output of ``build_leg_steps`` to one row per leg."""
    return summarise_runs(steps, TRACK_KEYS, F.col("previous").isNull(), **measures)
