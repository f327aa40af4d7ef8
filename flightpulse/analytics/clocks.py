"""Detect reports whose timestamp was stored in local time instead of UTC."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.measures import count_agg, min_agg
from flightpulse.functions.times import period_number
from flightpulse.operators.joins import broadcast_if_small, join_null_safe
from flightpulse.operators.tracks import (
    TRACK_KEYS,
    is_feasible_step,
    build_leg_steps,
    filter_located_reports,
    summarise_legs,
)
from flightpulse.session import materialize
from flightpulse.settings import MAX_LEG_GAP, LOCAL_TIME_OFFSET


def find_local_time_points(
    logs: DataFrame, offset: timedelta = LOCAL_TIME_OFFSET
) -> DataFrame:
    """Return the track keys and ``created_at`` of points whose timestamp is ``offset`` ahead of UTC.

    Candidates are single-point legs. A candidate matches if, after subtracting ``offset``, it is
    within ``MAX_LEG_GAP`` of a report on the same track and close enough for one aircraft to have
    sent both. Candidates are more than ``MAX_LEG_GAP`` apart, so each report joins to at most three.
    """
    legs = summarise_legs(
        build_leg_steps(logs),
        points=count_agg(),
        lat=min_agg("lat"),
        lon=min_agg("lon"),
    )
    shifted_time = (F.col("started_at") - F.lit(offset)).alias("created_at")
    period = period_number(shifted_time, MAX_LEG_GAP)
    candidates = legs.where(F.col("points") == 1).select(
        *TRACK_KEYS,
        "started_at",
        F.struct(shifted_time, "lat", "lon").alias("moved"),
        F.explode(F.sequence(period - 1, period + 1)).alias("period"),
    )
    reference_points = filter_located_reports(logs).select(
        *TRACK_KEYS,
        F.struct("created_at", "lat", "lon").alias("witness"),
        period_number("created_at", MAX_LEG_GAP).alias("period"),
    )
    earlier = F.least("moved", "witness")
    later = F.greatest("moved", "witness")
    return (
        join_null_safe(
            reference_points,
            broadcast_if_small(materialize(candidates)),
            [*TRACK_KEYS, "period"],
        )
        .where(later.created_at <= earlier.created_at + F.lit(MAX_LEG_GAP))
        .where(is_feasible_step(earlier, later))
        .select(*TRACK_KEYS, F.col("started_at").alias("created_at"))
        .distinct()
    )
