"""Tests for the search that assigns a shared address's unmatched reports to tracks. All rows are synthetic."""

import numpy as np
import pytest

from flightpulse.analytics.untangle import split_shared_addresses
from flightpulse.operators.kernels import points_in_boxes
from tests.compare import assert_same_rows, rows_moved
from tests.frames import created_ago, create_history_df


def test_track_search_does_not_shuffle_traversed_cells(spark):
    """Ten aircraft fly parallel tracks for five hours. Every other report has a null callsign."""
    rows = [
        created_ago(seconds=300 * (60 - step))
        | {"callsign": None if step % 2 else f"QVM{aircraft}", "velocity": 222.0}
        | {"lat": 10 + 0.6 * step, "lon": 100.0 + 3 * aircraft, "altitude": 9000.0}
        for aircraft in range(10)
        for step in range(60)
    ]
    with rows_moved(spark) as row_metrics:
        tracks_df = split_shared_addresses(create_history_df(spark, rows))
        actual = tracks_df.select("id", "track_id", "track_callsign").collect()
    assert_same_rows(
        actual,
        [
            (row_id, row_id - row_id % 60, f"QVM{row_id // 60}")
            for row_id in range(len(rows))
        ],
    )
    assert row_metrics["shuffled"] < 25 * len(rows)


@pytest.mark.parametrize("pairs_at_once", [7, 10_000])
def test_points_in_boxes_yields_each_match_once_in_bounded_chunks(pairs_at_once):
    rng = np.random.default_rng(1)
    points = rng.integers(-4, 4, (3, 200))
    lower_bounds = rng.integers(-7, 6, (3, 80))
    upper_bounds = lower_bounds + rng.integers(-1, 5, lower_bounds.shape)
    in_bounds = (lower_bounds[:, :, None] <= points[:, None]) & (
        points[:, None] <= upper_bounds[:, :, None]
    )

    chunks = list(points_in_boxes(points, lower_bounds, upper_bounds, pairs_at_once))

    assert max(len(box_indices) for box_indices, _ in chunks) <= pairs_at_once
    assert (
        sorted(np.hstack(chunks).T.tolist())
        == np.argwhere(in_bounds.all(axis=0)).tolist()
    )
    assert not list(points_in_boxes(points[:, :0], lower_bounds, upper_bounds))
    assert not list(points_in_boxes(points, lower_bounds[:, :0], upper_bounds[:, :0]))
