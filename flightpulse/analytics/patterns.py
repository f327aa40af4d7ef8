"""Detect frozen positions and holding patterns in flight tracks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.geo import KM_PER_DEGREE, distance_km
from flightpulse.functions.measures import max_agg, count_agg, min_agg
from flightpulse.functions.times import SECOND, epoch_seconds
from flightpulse.operators.tracks import (
    TRACK_KEYS,
    with_track_window_columns,
    lag_in_leg,
    summarise_legs,
    summarise_runs,
    track_slice_window,
)
from flightpulse.settings import MIN_FLYING_VELOCITY, MAX_LEG_GAP

# Loop criteria: duration range, maximum start-to-end distance, and start-to-turn distance range.
LOOP_DURATION = (timedelta(seconds=180), timedelta(seconds=600))
LOOP_CLOSURE_KM = 2.0
LOOP_EXTENT_KM = (5.0, 30.0)


def find_frozen_positions(
    logs: DataFrame, min_duration: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Find intervals in which the feed repeated the same position for an aircraft in flight."""

    def is_same_position(point: Column) -> Column:
        return point.lat.eqNullSafe(F.col("lat")) & point.lon.eqNullSafe(F.col("lon"))

    previous = F.col("previous")
    repeats_df = with_track_window_columns(
        logs,
        lookback=2 * MAX_LEG_GAP,
        previous=lag_in_leg("lat", "lon", "velocity"),
        before_previous=lag_in_leg("lat", "lon", steps=2),
    ).where(is_same_position(previous))
    runs_df = summarise_runs(
        repeats_df,
        [*TRACK_KEYS, "lat", "lon"],
        ~is_same_position(F.col("before_previous")),
        frozen_from=min_agg(previous.created_at),
        frozen_to=max_agg("created_at"),
        repeats=count_agg(),
        top_velocity=max_agg(F.greatest("velocity", previous.velocity)),
    )
    return (
        runs_df.where(F.col("frozen_to") >= F.col("frozen_from") + F.lit(min_duration))
        .where(F.col("top_velocity") >= MIN_FLYING_VELOCITY)
        .withColumn("points", F.col("repeats") + 1)
        .select(*TRACK_KEYS, "frozen_from", "frozen_to", "points", "lat", "lon")
    )


def find_holding_patterns(logs: DataFrame) -> DataFrame:
    """Find legs that return to a position from minutes earlier after flying well away from it.

    Each point is compared with its ``trail``, the track's points from the last ten minutes. That
    window is shorter than the leg gap, so it never includes points from another leg.
    """
    max_duration = LOOP_DURATION[1]
    trailing_window = (
        track_slice_window()
        .orderBy("second")
        .rangeBetween(-(max_duration // SECOND), 0)
    )
    points_df = with_track_window_columns(
        logs.withColumn("second", epoch_seconds("created_at")),
        previous=lag_in_leg(),
        trail=F.collect_list(F.struct("created_at", "lat", "lon", "velocity")).over(
            trailing_window
        ),
    )
    legs_df = summarise_legs(
        points_df.withColumn("closed_at", F.when(_closes_loop(), F.col("created_at"))),
        closing_points=count_agg("closed_at"),
        first_closed_at=min_agg("closed_at"),
        last_closed_at=max_agg("closed_at"),
    )
    return legs_df.where(F.col("closing_points") > 0)


def _closes_loop() -> Column:
    end_time = F.col("created_at")

    def is_loop_start(start: Column) -> Column:
        def is_turn_point(point: Column) -> Column:
            extent_km = distance_km(start.lat, start.lon, point.lat, point.lon)
            is_within_loop = (point.created_at > start.created_at) & (
                point.created_at < end_time
            )
            return is_within_loop & extent_km.between(*LOOP_EXTENT_KM)

        # The latitude check is implied by the distance check, but cheaply prunes most of the trail.
        return (
            (F.abs(start.lat - F.col("lat")) <= 1.01 * LOOP_CLOSURE_KM / KM_PER_DEGREE)
            & (start.velocity >= MIN_FLYING_VELOCITY)
            & (end_time - start.created_at).between(*map(F.lit, LOOP_DURATION))
            & (distance_km(start.lat, start.lon, "lat", "lon") <= LOOP_CLOSURE_KM)
            & F.exists("trail", is_turn_point)
        )

    return (F.col("velocity") >= MIN_FLYING_VELOCITY) & F.exists("trail", is_loop_start)
