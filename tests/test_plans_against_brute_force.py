"""Test plans with no SQL equivalent against brute-force Python or their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from itertools import product

import numpy as np
import pytest

from flightpulse.analytics.simplify import simplify_paths
from flightpulse.plans import flights, traffic
from flightpulse.sources.dataset import load
from tests import brute_force
from tests.brute_force import (
    get_grid_cell,
    group_rows_by,
    history,
    split_into_legs,
    filter_with_position,
)
from tests.compare import assert_same_rows, collect_rows


def brute_force_simplify_legs(data_dir):
    return [
        (
            point["id"],
            *leg,
            point_number,
            point["created_at"],
            point["lat"],
            point["lon"],
        )
        for leg, points in split_into_legs(history(data_dir)).items()
        for point_number, point in enumerate(
            brute_force.douglas_peucker(points, 0.01), start=1
        )
    ]


def test_simplified_paths_match_brute_force(spark, data_dir):
    assert_same_rows(
        flights.path_simplify(spark, data_dir), brute_force_simplify_legs(data_dir)
    )


def test_simplifying_long_leg_across_tasks_matches_brute_force(spark, awkward_dir):
    simplified_df = simplify_paths(
        load(spark, awkward_dir, "flight_logs"), points_per_piece=900
    )
    assert_same_rows(simplified_df, brute_force_simplify_legs(awkward_dir))


def test_linked_addresses_match_brute_force(spark, data_dir):
    def get_callsign_hour(row):
        return row["callsign"], row["created_at"].date(), row["created_at"].hour

    rows = [row for row in history(data_dir) if row["icao24"]]
    linkable_rows = [row for row in rows if row["callsign"] and row["created_at"]]
    rows_by_key = group_rows_by(linkable_rows, get_callsign_hour)
    addresses_by_key = {
        key: {row["icao24"] for row in group} for key, group in rows_by_key.items()
    }
    rows_by_address = group_rows_by(linkable_rows, lambda row: row["icao24"])
    components = brute_force.find_connected_components(
        (row["icao24"] for row in rows),
        lambda address: set().union(
            *(
                addresses_by_key[get_callsign_hour(row)]
                for row in rows_by_address[address]
            )
        ),
    )
    expected = [
        (address, min(component), len(component))
        for component in components
        for address in component
    ]
    assert_same_rows(flights.linked_addresses(spark, data_dir), expected)


def test_hotspots_match_brute_force(spark, data_dir):
    counts = Counter(
        get_grid_cell(row, 64) for row in filter_with_position(history(data_dir))
    )
    threshold = 2 * counts.total() / len(counts)
    hotspots = brute_force.find_connected_components(
        (cell for cell, count in counts.items() if count >= threshold),
        lambda cell: product(*(range(index - 1, index + 2) for index in cell)),
    )
    expected = []
    for hotspot in hotspots:
        summary = (*min(hotspot), len(hotspot), sum(counts[cell] for cell in hotspot))
        expected += [(*cell, counts[cell], *summary) for cell in hotspot]
    assert_same_rows(traffic.traffic_hotspots(spark, data_dir), expected)


def test_similar_path_matches_are_within_tolerance_of_best_match(spark, data_dir):
    cells_by_leg = {
        leg: cells
        for leg, points in split_into_legs(history(data_dir)).items()
        if len(cells := {get_grid_cell(point, 4) for point in points}) >= 5
    }

    def jaccard_similarity(leg_a, leg_b):
        intersection_size = len(cells_by_leg[leg_a] & cells_by_leg[leg_b])
        return intersection_size / (
            len(cells_by_leg[leg_a]) + len(cells_by_leg[leg_b]) - intersection_size
        )

    result = [tuple(row) for row in flights.similar_paths(spark, data_dir).collect()]
    assert Counter(row[:3] for row in result) == Counter(cells_by_leg.keys())
    for row in result:
        leg, cell_count, match, similarity = row[:3], row[3], row[4:7], row[7]
        assert cell_count == len(cells_by_leg[leg])
        if similarity is None:
            assert match == (None, None, None)
        else:
            assert match[0] != leg[0]
            assert similarity == pytest.approx(jaccard_similarity(leg, match))
        best_similarity = max(
            jaccard_similarity(leg, other)
            for other in cells_by_leg
            if other[0] != leg[0]
        )
        assert best_similarity < 0.5 or similarity >= best_similarity - 0.1


def test_similar_path_matches_are_within_tolerance_in_dense_traffic(
    spark, large_sample_dir
):
    cells_by_leg = {
        leg: cells
        for leg, points in split_into_legs(history(large_sample_dir)).items()
        if len(cells := {get_grid_cell(point, 4) for point in points}) >= 5
    }
    all_cells = list(set().union(*cells_by_leg.values()))
    incidence = np.array(
        [[cell in cells for cell in all_cells] for cells in cells_by_leg.values()], "f4"
    )
    addresses = np.array([leg[0] for leg in cells_by_leg])
    sizes = incidence.sum(axis=1)
    result = flights.similar_paths(spark, large_sample_dir).fillna(0, ["similarity"])
    similarity_by_leg = {row[:3]: row.similarity for row in result.collect()}

    within_tolerance = []
    for leg, size, intersection_sizes in zip(
        cells_by_leg, sizes, incidence @ incidence.T, strict=True
    ):
        best_similarity = (intersection_sizes / (size + sizes - intersection_sizes))[
            addresses != leg[0]
        ].max()
        within_tolerance += (
            [similarity_by_leg[leg] >= best_similarity - 0.1]
            if best_similarity >= 0.5
            else []
        )
    assert np.mean(within_tolerance) >= 0.99


def test_stratified_sample_has_expected_rows_and_weights_per_cell(spark, data_dir):
    rows = filter_with_position(history(data_dir))
    rows_by_id = {row["id"]: row for row in rows}
    cell_counts = Counter(get_grid_cell(row, 4) for row in rows)
    sample = collect_rows(traffic.map_sample(spark, data_dir))
    sample_by_cell = group_rows_by(
        sample, lambda row: (row["cell_row"], row["cell_col"])
    )

    assert sample_by_cell.keys() == cell_counts.keys()
    assert len({row["id"] for row in sample}) == len(sample)
    for cell, sampled_rows in sample_by_cell.items():
        assert sorted(row["slot"] for row in sampled_rows) == list(
            range(1, min(cell_counts[cell], 20) + 1)
        )
        assert all(
            get_grid_cell(rows_by_id[row["id"]], 4) == cell for row in sampled_rows
        )
        assert sum(row["weight"] for row in sampled_rows) == pytest.approx(
            cell_counts[cell]
        )

    estimated_fast_count = sum(
        row["weight"] for row in sample if (row["velocity"] or 0) >= 200
    )
    exact_fast_count = sum((row["velocity"] or 0) >= 200 for row in rows)
    assert estimated_fast_count / len(rows) == pytest.approx(
        exact_fast_count / len(rows), abs=0.05
    )
    assert_same_rows(
        traffic.map_sample(spark, data_dir), [row.values() for row in sample]
    )


def test_approx_aircraft_counts_are_within_five_percent(spark, data_dir):
    valid_rows = [
        row
        for row in history(data_dir)
        if row["icao24"] and row["airline"] is not None and row["created_at"]
    ]
    rows_by_airline_day = group_rows_by(
        valid_rows, lambda row: (row["airline"], row["created_at"].date())
    )
    result = traffic.approx_aircraft_counts(spark, data_dir).collect()

    assert Counter((row.airline, row.report_date) for row in result) == Counter(
        rows_by_airline_day.keys()
    )
    for airline, day, report_count, daily_estimate, weekly_estimate in result:
        assert report_count == len(rows_by_airline_day[airline, day])
        for estimate, window_days in ((daily_estimate, 1), (weekly_estimate, 7)):
            window = (
                rows_by_airline_day[airline, day - timedelta(days=offset)]
                for offset in range(window_days)
            )
            exact = len({row["icao24"] for rows in window for row in rows})
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = {
        (airline, measure): values
        for airline, rows in group_rows_by(
            history(data_dir), lambda row: row["airline"]
        ).items()
        for measure in ("velocity", "altitude")
        if (values := sorted(row[measure] for row in rows if row[measure] is not None))
    }
    result = traffic.approx_airline_quantiles(spark, data_dir).collect()

    assert Counter((row.airline, row.measure) for row in result) == Counter(
        groups.keys()
    )
    for airline, measure, count, *estimates in result:
        values = groups[airline, measure]
        assert count == len(values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * count + 1
            assert bisect_right(values, estimate) >= (quantile - 0.005) * count - 1
