"""Hop search for ``untangle``: match each unassigned endpoint to its lowest-cost partner.

Endpoints are partitioned by address and time block, each block spanning a few search windows. An
endpoint is replicated to a second block only if its search window overlaps it. Searched grid cells
and candidate pairs far outnumber the endpoints, so they stay within a task and are never shuffled.
"""

import math
import sys
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.columns import is_finite
from flightpulse.operators.kernels import points_in_boxes, expand_ranges
from flightpulse.settings import MAX_GROUND_SPEED

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENDPOINTS_PER_TASK = 100_000

_BLOCK_WIDTH_IN_RADII = 4

# Course search: time slots per search window, and lateral margin as a fraction of distance flown.
_TIME_SLOTS = 6
_BEAM_WIDTH_RATIO = 0.2

# Deviations from steady flight that count as one unit of residual, and the maximum residual.
_POSITION_NOISE_KM = 0.3
_SPEED_NOISE_RATIO = 0.1
_COURSE_NOISE_RATIO = 0.15
_VELOCITY_NOISE = 10.0
_TYPICAL_ACCELERATION = 0.3
_ALTITUDE_NOISE_M = 100.0
_TYPICAL_CLIMB_RATE = 8.0
_MAX_MOTION_RESIDUAL = 3.0

_PARTNER_COLUMNS = ("place", "track_id", "label", "room")

_PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


class _Endpoints(NamedTuple):
    """One partition's endpoints as NumPy arrays. Missing numbers are NaN and missing labels are -1.

    ``group`` identifies the (address, block) pair. ``place`` and ``course`` have one row each for
    time in seconds, x, y and z. ``seeks`` is true only for unassigned endpoints in their own block.
    """

    group: np.ndarray
    block: np.ndarray
    fix: np.ndarray
    forward: np.ndarray
    is_loose: np.ndarray
    seeks: np.ndarray
    label: np.ndarray
    room: np.ndarray
    velocity: np.ndarray
    altitude: np.ndarray
    place: np.ndarray
    course: np.ndarray


def max_travel_km(seconds):
    """Return the maximum distance between two reports of one aircraft (scalar, array or Column)."""
    return seconds * (MAX_GROUND_SPEED / 1000) + _POSITION_NOISE_KM


def find_best_hops(endpoints: DataFrame, max_gap: float) -> DataFrame:
    """Return each unassigned endpoint's lowest-cost plausible hop within ``max_gap`` seconds.

    The hop leads to ``partner`` at ``partner_place``, with ties broken by the smaller fix. ``home``
    is set if the partner belongs to a labelled track.
    """
    second = F.col("place.second")
    block_seconds = _BLOCK_WIDTH_IN_RADII * max_gap
    horizon = second + F.when(F.col("forward"), 1).otherwise(-1) * F.least(
        "room", F.lit(max_gap)
    )
    own_block = F.floor(second / block_seconds)
    parallelism = endpoints.sparkSession.sparkContext.defaultParallelism
    partitioned_df = (
        endpoints.where(is_finite("place.x"))
        .withColumn(
            "block", F.explode(F.sequence(own_block, F.floor(horizon / block_seconds)))
        )
        .repartition(
            max(parallelism, math.ceil(endpoints.count() / ENDPOINTS_PER_TASK)),
            "icao24",
            "block",
        )
        .withColumn("is_loose", F.isnull("track_id"))
        .withColumn("seeks", F.col("is_loose") & (F.col("block") == own_block))
    )
    template_df = endpoints.select(
        "fix",
        "forward",
        F.col("fix").alias("partner"),
        *_PARTNER_COLUMNS,
        F.lit(0.0).alias("cost"),
    )
    output_names = template_df.columns

    def search_partition(batches):
        batches = list(batches)
        if batches:
            table = pa.Table.from_batches(batches).combine_chunks()
            a, b, cost = _select_best_partners(_to_endpoint_arrays(table), max_gap)
            left = table.select(["fix", "forward"])
            right = table.select(["fix", *_PARTNER_COLUMNS])
            columns = [*left.take(a).columns, *right.take(b).columns, pa.array(cost)]
            yield from pa.table(columns, output_names).to_batches()

    partner_track = F.when(
        F.isnotnull("track_id"), F.struct("cost", "track_id", "label", "room")
    )
    return partitioned_df.mapInArrow(
        search_partition, template_df.schema.toNullable()
    ).select(
        "fix",
        "forward",
        "partner",
        F.col("place").alias("partner_place"),
        partner_track.alias("home"),
    )


def _to_endpoint_arrays(table: pa.Table) -> _Endpoints:
    def dictionary_encode(name: str) -> np.ndarray:
        values = table[name]
        return pc.index_in(values, values.unique().drop_null()).fill_null(-1).to_numpy()

    def struct_to_array(name: str) -> np.ndarray:
        return np.array([field.to_numpy() for field in table[name].flatten()])

    blocks, block_codes = np.unique(table["block"].to_numpy(), return_inverse=True)
    scalar_cols = (
        "block",
        "fix",
        "forward",
        "is_loose",
        "seeks",
        "room",
        "velocity",
        "altitude",
    )
    group_keys = (
        dictionary_encode("icao24").astype(np.int64) * len(blocks) + block_codes
    )
    return _Endpoints(
        group=np.unique(group_keys, return_inverse=True)[1],
        label=dictionary_encode("label"),
        place=struct_to_array("place"),
        course=struct_to_array("on_course"),
        **{name: table[name].to_numpy() for name in scalar_cols},
    )


def _select_best_partners(
    endpoints: _Endpoints, max_gap: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return matched endpoint indices, partner indices and costs, keeping only a running best."""
    partner = np.full(len(endpoints.fix), -1)
    min_cost = np.full(len(endpoints.fix), np.inf)
    for pairs in chain(
        _find_pairs_by_radius(endpoints, max_gap),
        _find_pairs_by_course(endpoints, max_gap),
    ):
        a, b, cost = _score_plausible_hops(endpoints, *pairs, max_gap)
        order = np.lexsort((endpoints.fix[b], cost, a))
        best = order[np.unique(a[order], return_index=True)[1]]
        a, b, cost = a[best], b[best], cost[best]
        is_better = (cost < min_cost[a]) | (cost == min_cost[a]) & (
            endpoints.fix[b] < endpoints.fix[partner[a]]
        )
        partner[a[is_better]], min_cost[a[is_better]] = b[is_better], cost[is_better]
    matched = np.flatnonzero(partner >= 0)
    return matched, partner[matched], min_cost[matched]


def _cell_index(position: np.ndarray, width) -> np.ndarray:
    return np.floor(position / width).astype(np.int64)


def _vector_norm(components) -> np.ndarray:
    return np.sqrt(sum(component**2 for component in components))


def _find_pairs_by_radius(endpoints: _Endpoints, max_gap: float) -> _PairBatches:
    """Yield candidate pairs of nearby, opposite-direction endpoints that both lack a course."""
    no_course = np.flatnonzero(np.isnan(endpoints.course[0]))
    queries = no_course[endpoints.seeks[no_course]]
    second, *position = endpoints.place[:, queries]
    forward = endpoints.forward[queries]
    radius_km = max_travel_km(max_gap)

    def grid_keys(indices, direction, time, coords):
        period = (
            _cell_index(time, max_gap)
            - _BLOCK_WIDTH_IN_RADII * endpoints.block[indices]
        )
        return [
            endpoints.group[indices],
            direction,
            period,
            *_cell_index(coords, 2 * radius_km),
        ]

    points = grid_keys(
        no_course,
        endpoints.forward[no_course],
        endpoints.place[0, no_course],
        endpoints.place[1:, no_course],
    )
    lower = grid_keys(
        queries, ~forward, second - max_gap * ~forward, np.subtract(position, radius_km)
    )
    upper = grid_keys(
        queries, ~forward, second + max_gap * forward, np.add(position, radius_km)
    )
    for query_idx, target_idx in points_in_boxes(points, lower, upper):
        yield queries[query_idx], no_course[target_idx]


def _find_pairs_by_course(endpoints: _Endpoints, max_gap: float) -> _PairBatches:
    """Yield candidate pairs in which one endpoint lies near the other's extrapolated course."""
    slot_seconds = max_gap / _TIME_SLOTS
    cell_km = 2 * slot_seconds * MAX_GROUND_SPEED / 1000
    origins = np.flatnonzero(np.abs(endpoints.course[0] - endpoints.place[0]) > 0)
    second = endpoints.place[0, origins]
    search_seconds = np.minimum(endpoints.room[origins], max_gap)
    horizon = second + np.where(
        endpoints.forward[origins], search_seconds, -search_seconds
    )
    origin_idx, slot = expand_ranges(
        *_cell_index(np.sort([second, horizon], axis=0), slot_seconds)
    )
    origins = origins[origin_idx]

    position = endpoints.place[:, origins]
    step = endpoints.course[:, origins] - position
    time_offset = (slot + 0.5) * slot_seconds - position[0]
    velocity = step[1:] / step[0]
    spread_rate = _BEAM_WIDTH_RATIO * _vector_norm(step[1:]) / np.abs(step[0])
    lateral_km = (
        spread_rate * (np.abs(time_offset) + slot_seconds / 2) + _POSITION_NOISE_KM
    )
    centre = position[1:] + velocity * time_offset
    margin = np.abs(velocity) * slot_seconds / 2 + lateral_km

    def grid_keys(indices, direction, is_unassigned, slots, coords):
        local_slot = (
            slots - _TIME_SLOTS * _BLOCK_WIDTH_IN_RADII * endpoints.block[indices]
        )
        return [
            endpoints.group[indices],
            direction,
            is_unassigned,
            local_slot,
            *_cell_index(coords, cell_km),
        ]

    own_slot = _cell_index(endpoints.place[0], slot_seconds)
    target_direction = ~endpoints.forward[origins]
    points = grid_keys(
        slice(None),
        endpoints.forward,
        endpoints.is_loose,
        own_slot,
        endpoints.place[1:],
    )
    # Assigned endpoints match only unassigned ones; unassigned endpoints match both kinds.
    lower = grid_keys(
        origins, target_direction, ~endpoints.is_loose[origins], slot, centre - margin
    )
    upper = grid_keys(
        origins, target_direction, np.ones_like(origins), slot, centre + margin
    )
    for origin_idx, target_idx in points_in_boxes(points, lower, upper):
        for a, b in (
            (origins[origin_idx], target_idx),
            (target_idx, origins[origin_idx]),
        ):
            yield a[endpoints.seeks[a]], b[endpoints.seeks[a]]


def _score_plausible_hops(
    endpoints: _Endpoints, a: np.ndarray, b: np.ndarray, max_gap: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs whose hop from ``a`` to ``b`` is physically plausible, with their costs."""
    second = endpoints.place[0]
    seconds = np.where(endpoints.forward[a], 1, -1) * (second[b] - second[a])
    labels_agree = (
        (endpoints.label[a] == endpoints.label[b])
        | (endpoints.label[a] < 0)
        | (endpoints.label[b] < 0)
    )
    is_valid = (
        (seconds > 0)
        & (seconds <= max_gap)
        & (seconds < endpoints.room[b])
        & labels_agree
    )
    a, b, seconds = a[is_valid], b[is_valid], seconds[is_valid]
    km = _vector_norm(axis[b] - axis[a] for axis in endpoints.place[1:])
    residual = _compute_motion_residual(endpoints, a, b, seconds, km)
    is_valid = (km <= max_travel_km(seconds)) & (residual <= _MAX_MOTION_RESIDUAL)
    # Penalise longer hops, which are more likely to match an unrelated aircraft by chance.
    return a[is_valid], b[is_valid], residual[is_valid] + 3 * np.log(seconds[is_valid])


def _compute_motion_residual(
    endpoints: _Endpoints,
    a: np.ndarray,
    b: np.ndarray,
    seconds: np.ndarray,
    km: np.ndarray,
) -> np.ndarray:
    """Return each hop's deviation from steady flight. A term with a missing reading counts as 1."""
    velocities = endpoints.velocity[a], endpoints.velocity[b]
    expected_km = (np.fmin(*velocities) + np.fmax(*velocities)) / 2 * seconds / 1000
    hop = endpoints.place[:, a] - endpoints.place[:, b]
    step = endpoints.course[:, b] - endpoints.place[:, b]
    drift = hop[1:] - hop[0] / step[0] * step[1:]
    deviations = (
        (km - expected_km) / (_POSITION_NOISE_KM + _SPEED_NOISE_RATIO * expected_km),
        _vector_norm(drift) / (_POSITION_NOISE_KM + _COURSE_NOISE_RATIO * km),
        np.subtract(*velocities) / (_VELOCITY_NOISE + _TYPICAL_ACCELERATION * seconds),
        (endpoints.altitude[a] - endpoints.altitude[b])
        / (_ALTITUDE_NOISE_M + _TYPICAL_CLIMB_RATE * seconds),
    )
    # An identical position is a frozen report from the same aircraft, regardless of its velocity.
    residual = _vector_norm(
        np.where(np.isnan(deviation), 1.0, deviation) for deviation in deviations
    )
    return np.where(km == 0, 0.0, residual)
