"""Detect position outliers that an aircraft could not have reached from its last trusted point.

Whether a point is trusted depends on all preceding points, but a long track must not be processed
by a single task. All slices of a track are therefore scanned in parallel, each speculatively
assuming that the point just before it is trusted, which is almost always true. Where it is not, the
slice is rescanned from the previous slice's last trusted point, repeating until convergence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.geo import distance_km
from flightpulse.functions.times import seconds_between
from flightpulse.operators.joins import join_null_safe
from flightpulse.operators.tracks import SLICE_COLUMN, TRACK_KEYS, build_leg_steps
from flightpulse.session import materialize
from flightpulse.settings import MAX_GROUND_SPEED

_REJECTED_POINTS_TYPE = "array<struct<id:bigint,created_at:timestamp_ntz,trusted_id:bigint,needed_velocity:double>>"


def find_position_outliers(
    logs: DataFrame, max_speed: float = MAX_GROUND_SPEED
) -> DataFrame:
    """Return the rejected points, each with its trusted reference point and the implied speed.

    The first point of a leg is always trusted, and a rejected point is never used as a reference.
    """
    slices = materialize(_scan_slices(logs, max_speed))
    continuation_slices = slices.where(F.col("entry").isNotNull())
    changed_slices = slices
    while not changed_slices.isEmpty():
        continuation_slices = materialize(
            _rescan_slices(continuation_slices, changed_slices, max_speed)
        )
        changed_slices = continuation_slices.where("walked_again")
    return (
        slices.where(F.isnull("entry"))
        .unionByName(continuation_slices.drop("walked_again"))
        .select(*TRACK_KEYS, F.inline("walk.rejected"))
        .select("id", *TRACK_KEYS, "created_at", "trusted_id", "needed_velocity")
    )


def _rescan_slices(
    slices: DataFrame, changed_slices: DataFrame, max_speed: float
) -> DataFrame:
    """Rescan slices whose entry point differs from the last trusted point of a changed predecessor."""
    entry_updates = changed_slices.select(
        *TRACK_KEYS,
        (F.col(SLICE_COLUMN) + 1).alias(SLICE_COLUMN),
        F.col("walk.trusted").alias("handed")
    )
    new_entry = F.col("handed")
    needs_rescan = F.col("walked_again")
    return (
        join_null_safe(slices, entry_updates, [*TRACK_KEYS, SLICE_COLUMN], "left")
        .withColumn("walked_again", F.col("entry.id") != new_entry.id)
        .withColumn("entry", F.when(needs_rescan, new_entry).otherwise(F.col("entry")))
        .withColumn(
            "walk",
            F.when(needs_rescan, _scan_steps(new_entry, max_speed)).otherwise(
                F.col("walk")
            ),
        )
        .drop("handed")
    )


def _scan_slices(logs: DataFrame, max_speed: float) -> DataFrame:
    """Return the initial scan result per track and slice.

    Only slices that continue a leg retain their points, since only they may need a rescan.
    """
    step = F.struct(
        F.struct("created_at", "id", "lat", "lon").alias("point"),
        F.isnull("previous").alias("starts_leg"),
    )
    return (
        build_leg_steps(logs, "id", "lat", "lon")
        .groupBy(*TRACK_KEYS, SLICE_COLUMN)
        .agg(
            F.sort_array(F.collect_list(step)).alias("steps"),
            F.min_by("previous", "created_at").alias("entry"),
        )
        .withColumn("walk", _scan_steps(F.col("entry"), max_speed))
        .withColumn("steps", F.when(F.col("entry").isNotNull(), F.col("steps")))
    )


def _scan_steps(entry: Column, max_speed: float) -> Column:
    """Fold a slice's steps into a struct of the last ``trusted`` point and the ``rejected`` points."""

    def build_state(trusted: Column, rejected: Column) -> Column:
        return F.struct(trusted.alias("trusted"), rejected.alias("rejected"))

    def update_state(acc: Column, step: Column) -> Column:
        trusted, point = acc.trusted, step.point
        distance_metres = 1000 * distance_km(
            trusted.lat, trusted.lon, point.lat, point.lon
        )
        implied_speed = distance_metres / seconds_between(
            trusted.created_at, point.created_at
        )
        outlier = F.array(
            F.struct(point.id, point.created_at, trusted.id, implied_speed)
        )
        return F.when(
            ~step.starts_leg & (implied_speed > max_speed),
            build_state(
                trusted, F.concat(acc.rejected, outlier.cast(_REJECTED_POINTS_TYPE))
            ),
        ).otherwise(build_state(point, acc.rejected))

    return F.aggregate(
        "steps", build_state(entry, F.array().cast(_REJECTED_POINTS_TYPE)), update_state
    )
