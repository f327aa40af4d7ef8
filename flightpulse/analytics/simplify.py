"""Simplify the path of each leg with the Douglas-Peucker algorithm, using planar distances.

A normal-sized track is simplified in a single task. An oversized track is first split into legs,
which are then split by the same algorithm with distributed aggregations until each chunk fits.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.columns import clamp, case_when
from flightpulse.functions.measures import max_agg, count_agg, min_agg
from flightpulse.functions.times import period_number
from flightpulse.operators.crowds import build_hot_key_condition
from flightpulse.operators.joins import join_null_safe, with_group_aggregates
from flightpulse.operators.kernels import split_and_simplify_legs
from flightpulse.operators.ordered import with_row_number
from flightpulse.operators.spans import aggregate_spans_per_period, with_session_start
from flightpulse.operators.tracks import (
    LEG_KEYS,
    TRACK_KEYS,
    filter_located_reports,
    filter_timed_reports,
    deduplicate_track_points,
)
from flightpulse.session import materialize
from flightpulse.settings import MAX_LEG_GAP

POINTS_PER_CHUNK = 50_000

_POINT_COLUMNS = ("created_at", "id", "lat", "lon")
_OUTPUT_COLUMNS = ("id", *LEG_KEYS, "point_no", "created_at", "lat", "lon")

# A chunk is keyed by its leg and start time. Adjacent chunks share their boundary point.
_CHUNK_KEY = ["leg", "piece"]


def simplify_paths(
    logs: DataFrame, tolerance: float = 0.01, points_per_piece: int = POINTS_PER_CHUNK
) -> DataFrame:
    """Return the retained points, numbered within each leg. ``tolerance`` is in degrees."""
    is_long_track = build_hot_key_condition(
        filter_timed_reports(logs), TRACK_KEYS, points_per_piece
    )
    if is_long_track is None:
        return _simplify_tracks(logs, tolerance)
    return _simplify_tracks(logs.where(~is_long_track), tolerance).unionByName(
        _simplify_long_tracks(logs.where(is_long_track), tolerance, points_per_piece)
    )


def _simplify_tracks(logs: DataFrame, tolerance: float) -> DataFrame:
    return _simplify_legs(filter_located_reports(logs), TRACK_KEYS, tolerance).select(
        *_OUTPUT_COLUMNS
    )


def _simplify_long_tracks(
    logs: DataFrame, tolerance: float, points_per_piece: int
) -> DataFrame:
    points = materialize(
        deduplicate_track_points(logs).select(*TRACK_KEYS, *_POINT_COLUMNS)
    )
    spans = aggregate_spans_per_period(points, TRACK_KEYS, "created_at", MAX_LEG_GAP)
    legs = join_null_safe(
        points.withColumn("period", period_number("created_at", MAX_LEG_GAP)),
        with_session_start(spans, TRACK_KEYS, MAX_LEG_GAP),
        [*TRACK_KEYS, "period"],
    ).select(
        F.struct(*LEG_KEYS).alias("leg"),
        F.col("started_at").alias("piece"),
        F.struct(*_POINT_COLUMNS).alias("point"),
    )
    chunks = _split_into_chunks(legs, tolerance, points_per_piece).select(
        *_CHUNK_KEY, "point.*"
    )
    simplified = materialize(
        _simplify_legs(chunks, _CHUNK_KEY, tolerance)
        .select("leg.*", *_POINT_COLUMNS)
        .distinct()
    )
    return with_row_number(simplified, LEG_KEYS, ["created_at"], "point_no").select(
        *_OUTPUT_COLUMNS
    )


def _simplify_legs(
    reports: DataFrame, group_keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Simplify the legs within each ``group_keys`` group. Each group must fit in a single task."""
    max_gap = np.timedelta64(MAX_LEG_GAP)

    @F.arrow_udf("array<struct<index:bigint,leg_start:bigint,point_no:bigint>>")
    def select_points(point_lists: pa.Array) -> pa.Array:
        columns = (
            point_lists.flatten().field(name).to_numpy() for name in _POINT_COLUMNS
        )
        lengths = point_lists.value_lengths().to_numpy()
        counts, *fields = split_and_simplify_legs(lengths, *columns, max_gap, tolerance)
        selected = pa.StructArray.from_arrays(
            fields, ["index", "leg_start", "point_no"]
        )
        return pa.ListArray.from_arrays([0, *counts.cumsum()], selected)

    points = F.col("points")
    return (
        reports.repartition(*group_keys)
        .groupBy(*group_keys)
        .agg(F.collect_list(F.struct(*_POINT_COLUMNS)).alias("points"))
        .withColumn("picks", select_points(points))
        .select("*", F.inline("picks"))
        .select(
            *group_keys,
            points[F.col("leg_start")].created_at.alias("started_at"),
            "point_no",
            *(points[F.col("index")][name].alias(name) for name in _POINT_COLUMNS),
        )
    )


def _split_into_chunks(
    points: DataFrame, tolerance: float, points_per_piece: int
) -> DataFrame:
    """Split chunks at their farthest point until none exceeds ``points_per_piece`` points."""
    finished_chunks = []
    is_within_limit = F.col("size") <= max(points_per_piece, 2)
    while True:
        points_with_stats = materialize(
            with_group_aggregates(
                points,
                _CHUNK_KEY,
                "point",
                first=min_agg("point"),
                last=max_agg("point"),
                size=count_agg(),
            )
        )
        finished_chunks.append(points_with_stats.where(is_within_limit))
        if points_with_stats.where(~is_within_limit).isEmpty():
            return reduce(DataFrame.unionByName, finished_chunks)
        points = _split_at_farthest_point(
            points_with_stats.where(~is_within_limit), tolerance
        )


def _split_at_farthest_point(
    points_with_stats: DataFrame, tolerance: float
) -> DataFrame:
    time = F.col("point.created_at")
    chunk_start = F.col("piece")
    farthest = F.col("farthest")
    distance_sort_key = F.struct(
        (-_distance_from_chord()).alias("nearness"), time.alias("time")
    )
    is_within_tolerance = -farthest.nearness <= tolerance
    is_endpoint = time.isin(F.col("first.created_at"), F.col("last.created_at"))
    new_chunk_starts = case_when(
        [
            (is_within_tolerance, F.when(is_endpoint, F.array(chunk_start))),
            (time < farthest.time, F.array(chunk_start)),
            (time > farthest.time, F.array(farthest.time)),
        ],
        otherwise=F.array(chunk_start, farthest.time),
    )
    return with_group_aggregates(
        points_with_stats,
        _CHUNK_KEY,
        "point",
        farthest=min_agg(F.when(~is_endpoint, distance_sort_key)),
    ).select("leg", F.explode(new_chunk_starts).alias("piece"), "point")


def _distance_from_chord() -> Column:
    point = F.col("point")
    first = F.col("first")
    last = F.col("last")
    x = point.lon - first.lon
    y = point.lat - first.lat
    end_x = last.lon - first.lon
    end_y = last.lat - first.lat
    projection = clamp(
        F.try_divide(x * end_x + y * end_y, end_x * end_x + end_y * end_y), 0.0, 1.0
    )
    return F.hypot(x - projection * end_x, y - projection * end_y)
