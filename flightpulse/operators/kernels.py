"""The NumPy steps that run inside tasks, each on a piece of data whose size the caller bounds."""

import sys

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import cloudpickle

# The code travels with the task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_connected_components(
    ends_a: np.ndarray, ends_b: np.ndarray, node_count: int
) -> np.ndarray:
    """For each node from 0, the smallest node that the edges connect it with."""
    root = np.arange(node_count)
    while (apart := root[ends_a] != root[ends_b]).any():
        ends_a = root[ends_a[apart]]
        ends_b = root[ends_b[apart]]
        np.minimum.at(root, np.maximum(ends_a, ends_b), np.minimum(ends_a, ends_b))
        while (root[root] != root).any():
            root = root[root]
    return root


def resample_polylines(points: np.ndarray, lengths: np.ndarray, count: int):
    """``count`` points at equal distances along each line, and how long each line is.

    The lines lie end to end in the rows of ``points``, and ``lengths`` gives their numbers of rows.
    """
    last = np.cumsum(lengths) - 1
    first = last - lengths + 1
    along = np.append(0, np.linalg.norm(np.diff(points, axis=0), axis=1).cumsum())
    targets = np.linspace(along[first], along[last], count, axis=1)
    spaced = np.stack([np.interp(targets, along, axis) for axis in points.T], axis=-1)
    return spaced, along[last] - along[first]


def split_and_simplify_legs(
    lengths: np.ndarray,
    times: np.ndarray,
    ids: np.ndarray,
    lat: np.ndarray,
    lon: np.ndarray,
    gap: np.timedelta64,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut unsorted tracks, laid end to end with the given ``lengths``, into legs and simplify them.

    Returns how many points each track keeps, and for each kept point its index within the track,
    the index of its leg's first point, and its number within the leg.
    """
    track = np.repeat(np.arange(len(lengths)), lengths)
    order = np.lexsort((ids, times, track))
    is_last_of_its_time = (np.diff(track[order]) > 0) | (
        np.diff(times[order]) > np.timedelta64(0)
    )
    points = order[np.append(is_last_of_its_time, True)]
    starts_leg = np.append(
        True, (np.diff(track[points]) > 0) | (np.diff(times[points]) > gap)
    )
    leg_lengths = np.diff(np.flatnonzero(starts_leg), append=len(points))

    keep = douglas_peucker(lon[points], lat[points], leg_lengths, tolerance)
    kept, rank = points[keep], np.arange(keep.sum())
    first_rank = np.maximum.accumulate(np.where(starts_leg[keep], rank, 0))
    track_offset = (np.cumsum(lengths) - lengths)[track[kept]]
    return (
        np.bincount(track[kept]),
        kept - track_offset,
        kept[first_rank] - track_offset,
        rank - first_rank + 1,
    )


def douglas_peucker(
    x: np.ndarray, y: np.ndarray, lengths: np.ndarray, tolerance: float
):
    """Which points to keep of lines laid end to end, all lines being split in step."""
    last = np.cumsum(lengths) - 1
    first = last - lengths + 1
    keep = np.zeros(len(x), dtype=bool)
    keep[first] = keep[last] = True
    while (has_inner := last - first > 1).any():
        first, last = first[has_inner], last[has_inner]
        sizes = last - first - 1
        offsets = np.cumsum(sizes) - sizes
        a = np.repeat(first, sizes)
        b = np.repeat(last, sizes)
        inner = np.arange(sizes.sum()) + np.repeat(first + 1 - offsets, sizes)
        distance = _distance_to_segment(
            x[inner] - x[a], y[inner] - y[a], x[b] - x[a], y[b] - y[a]
        )
        greatest = np.maximum.reduceat(distance, offsets)
        is_farthest = distance == np.repeat(greatest, sizes)
        splits = greatest > tolerance
        farthest = np.minimum.reduceat(np.where(is_farthest, inner, len(x)), offsets)[
            splits
        ]
        keep[farthest] = True
        first = np.append(first[splits], farthest)
        last = np.append(farthest, last[splits])
    return keep


def _distance_to_segment(
    x: np.ndarray, y: np.ndarray, end_x: np.ndarray, end_y: np.ndarray
) -> np.ndarray:
    """Distance from the segment that runs from the origin to the end point."""
    squared_length = end_x * end_x + end_y * end_y
    along = np.clip(
        (x * end_x + y * end_y) / np.where(squared_length > 0, squared_length, 1), 0, 1
    )
    return np.hypot(x - along * end_x, y - along * end_y)


def expand_ranges(
    firsts: np.ndarray, lasts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every integer in the ranges from ``firsts`` to ``lasts``: its range, and itself."""
    counts = np.maximum(lasts - firsts + 1, 0)
    owners = np.repeat(np.arange(len(counts)), counts)
    return (
        owners,
        np.arange(len(owners)) + (firsts + counts - np.cumsum(counts))[owners],
    )


def points_in_boxes(
    points: Sequence[np.ndarray],
    lows: Sequence[np.ndarray],
    highs: Sequence[np.ndarray],
    pairs_at_once: int = 2**18,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every box with every point in it, edges included, as arrays of at most ``pairs_at_once``.

    Points and corners come as one array of integers per axis. The grid that spans the points must
    have fewer than 2 ** 63 cells.
    """
    if not len(points[0]):
        return
    boxes = np.arange(len(lows[0]))
    cells, probes = np.zeros(len(points[0]), np.int64), np.zeros(len(boxes), np.int64)
    for point, low, high in zip(points, lows, highs, strict=True):
        least = np.int64(point.min())
        most = np.int64(point.max())
        kept, crossed = expand_ranges(
            np.maximum(low[boxes], least), np.minimum(high[boxes], most)
        )
        cells = cells * (most - least + 1) + (point - least)
        boxes, probes = boxes[kept], probes[kept] * (most - least + 1) + (
            crossed - least
        )
    order = np.argsort(cells)
    starts, stops = (
        np.searchsorted(cells[order], probes, side) for side in ("left", "right")
    )
    so_far = np.cumsum(stops - starts)
    total = np.sum(stops - starts)
    for first in range(0, total, pairs_at_once):
        pairs = np.arange(first, min(first + pairs_at_once, total))
        probe = np.searchsorted(so_far, pairs, "right")
        yield boxes[probe], order[stops[probe] - (so_far[probe] - pairs)]
