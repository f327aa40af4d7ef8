"""Test the generic operators against plain Python, with hot keys and above and below their thresholds."""

import random
import statistics
from datetime import timedelta
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from flightpulse.analytics.flights import flight_legs
from flightpulse.analytics.paths import build_trajectories, build_trajectory_segments
from flightpulse.functions.measures import count_agg, min_agg
from flightpulse.operators import ordered, tracks
from flightpulse.operators.components import with_component
from flightpulse.operators.crowds import build_hot_key_condition
from flightpulse.operators.joins import broadcast_if_small, with_group_aggregates
from flightpulse.operators.keyed import latest_per_key, upsert
from flightpulse.operators.neighbours import find_candidate_pairs, nearest_neighbours
from flightpulse.plans import sql
from flightpulse.sources.dataset import load
from tests import brute_force
from tests.brute_force import group_rows_by
from tests.compare import (
    assert_same_result,
    assert_same_rows,
    get_explain_plan,
    run_sql,
)
from tests.frames import created_ago, create_df, create_history_df

SKEWED_SCHEMA = "key string, step int, value double"


@pytest.fixture(scope="module")
def skewed():
    """Return rows ordered by ``step``, with about half on one hot key and a quarter on the null key."""
    rng = random.Random(1)
    keys = (
        rng.choice(["hot", "hot", None, str(rng.randrange(300))]) for _ in range(20_000)
    )
    return [(key, step, float(rng.randrange(9000))) for step, key in enumerate(keys)]


def group_by_key(rows):
    return group_rows_by(rows, lambda row: row[0]).values()


def test_hot_key_is_split_across_blocks(spark, skewed):
    groups = ordered.OrderedGroups(
        create_df(spark, SKEWED_SCHEMA, skewed), ["key"], ["step"]
    )
    block_sizes = groups.rows.where("key = 'hot'").groupBy(ordered.BLOCK_COLUMN).count()
    assert block_sizes.agg(F.max("count") / F.sum("count")).first()[0] < 0.4


def test_rows_are_numbered_across_blocks(spark, skewed):
    numbered_df = ordered.with_row_number(
        create_df(spark, SKEWED_SCHEMA, skewed), ["key"], ["step"], "number"
    )
    expected = [
        (*row, n)
        for group in group_by_key(skewed)
        for n, row in enumerate(group, start=1)
    ]
    assert_same_rows(numbered_df, expected)


def test_previous_row_is_found_across_blocks(spark, skewed):
    df = ordered.with_previous(
        create_df(spark, SKEWED_SCHEMA, skewed), ["key"], ["step"], ["step"]
    )
    steps = ([None, *(step for _, step, _ in group)] for group in group_by_key(skewed))
    expected = [pair for group in steps for pair in pairwise(group)]
    assert_same_rows(df.select("previous.step", "step"), expected)


def test_medians_are_exact(spark, skewed):
    medians = ordered.exact_median(
        create_df(spark, SKEWED_SCHEMA, skewed), ["key"], "value", "median"
    )
    expected = [
        (rows[0][0], statistics.median(row[2] for row in rows))
        for rows in group_by_key(skewed)
    ]
    assert_same_rows(medians, expected)


def test_group_aggregates_are_added_to_every_row(spark, skewed):
    keyed_rows = [row for row in skewed if row[0]]
    result = with_group_aggregates(
        create_df(spark, SKEWED_SCHEMA, keyed_rows),
        ["key"],
        "step",
        size=count_agg(),
        first=min_agg("step"),
    )
    expected = [
        (*row, len(group), group[0][1])
        for group in group_by_key(keyed_rows)
        for row in group
    ]
    assert_same_rows(result, expected)


def test_latest_per_key_deduplicates_before_shuffle(spark, skewed):
    latest_df = latest_per_key(
        create_df(spark, SKEWED_SCHEMA, skewed), ["key"], ["step"]
    )
    assert "Partial" in get_explain_plan(latest_df)
    assert_same_rows(latest_df, [group[-1] for group in group_by_key(skewed)])


@pytest.mark.parametrize("max_named", [1, 1000])
def test_hot_key_condition_matches_only_hot_keys_whether_inlined_or_joined(
    spark, skewed, max_named
):
    df = create_df(spark, SKEWED_SCHEMA, skewed)
    assert build_hot_key_condition(df, ["key"], 15_000, max_named) is None
    is_hot_key = build_hot_key_condition(df, ["key"], 1000, max_named)
    hot_df = df.where(is_hot_key)
    remaining_df = df.where(~is_hot_key)
    assert_same_rows(hot_df.select("key").distinct(), [("hot",), (None,)])
    assert hot_df.count() + remaining_df.count() == len(skewed)
    assert "NestedLoop" not in get_explain_plan(remaining_df)


def test_broadcast_hint_is_applied_only_below_byte_limit(spark):
    lookup = create_df(spark, "text string", [("x" * 1000,)])
    assert broadcast_if_small(lookup, byte_limit=500) is lookup
    assert broadcast_if_small(lookup, byte_limit=5000) is not lookup


def test_upsert_overwrites_with_nulls_but_ignores_older_versions(spark):
    schema = "key string, version int, value string, made string"
    existing = [
        ("same", 1, "old", "then"),
        ("late", 2, "old", "then"),
        ("idle", 1, "old", "then"),
    ]
    updates = [
        ("same", 1, None, "now"),
        ("late", 1, "new", "now"),
        ("fresh", None, "new", "now"),
    ]
    input_dfs = create_df(spark, schema, existing), create_df(spark, schema, updates)
    assert_same_rows(
        upsert(*input_dfs, "key", preserve=["made"], version=["version"]),
        [
            ("same", 1, None, "then", "updated"),
            ("late", 2, "old", "then", "kept"),
            ("idle", 1, "old", "then", "kept"),
            ("fresh", None, "new", "now", "inserted"),
        ],
    )


@pytest.mark.parametrize("edges_per_task", [200, 10_000])
def test_connected_components_of_chain_star_and_disjoint_pairs(spark, edges_per_task):
    nodes = random.Random(1).sample(range(1000), 1000)
    chain = nodes[:400]
    star = nodes[400:700]
    pairs = nodes[700:900]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *list(pairwise(pairs))[::2],
    ]
    components = [
        chain,
        star,
        *list(pairwise(pairs))[::2],
        *([node] for node in nodes[900:]),
    ]

    labelled_df = with_component(
        create_df(spark, "node int", [(node,) for node in nodes]),
        "node",
        create_df(spark, "a int, b int", edges),
        edges_per_task,
    )
    assert_same_rows(
        labelled_df,
        [(node, min(component)) for component in components for node in component],
    )


def test_candidates_include_every_pair_in_range_exactly_once(spark):
    rng = random.Random(1)
    points = [
        (n, n % 2, rng.randrange(-40, 40), rng.randrange(-40, 40)) for n in range(300)
    ]
    df = create_df(spark, "n int, key int, x int, y int", points)
    candidates = find_candidate_pairs(
        df, df, ["key"], [(F.col("x"), 3), (F.col("y"), 2)]
    )
    pairs = [tuple(pair) for pair in candidates.select("a.n", "b.n").collect()]
    pairs_in_range = {
        (a[0], b[0])
        for a, b in product(points, points)
        if a[1] == b[1] and abs(a[2] - b[2]) <= 3 and abs(a[3] - b[3]) <= 2
    }
    assert pairs_in_range <= set(pairs)
    assert len(set(pairs)) == len(pairs) < len(points) ** 2 / 10


@pytest.mark.parametrize("size", [1, 3, 240])
def test_nearest_neighbours_of_sparse_coincident_and_clustered_points(spark, size):
    rng = random.Random(size)
    position_generators = [
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
        lambda: (36.0, 127.0),
        lambda: (rng.gauss(36, 0.001), rng.gauss(127, 0.001)),
    ]
    points = {f"{n:03}": position_generators[n % 3]() for n in range(size)}
    expected = []
    for name, position in points.items():
        others = points.keys() - {name}
        ranked = sorted(
            (brute_force.distance_km(*position, *points[key]), key) for key in others
        )
        expected += [
            (name, rank, key, km) for rank, (km, key) in enumerate(ranked[:3], start=1)
        ]

    rows = [(name, *position) for name, position in points.items()]
    result = nearest_neighbours(
        create_df(spark, "name string, lat double, lon double", rows), "name", 3
    )
    assert_same_rows(result, expected)


def test_gap_equal_to_threshold_does_not_split_leg(spark):
    logs = create_history_df(
        spark,
        [created_ago(minutes=30, microseconds=1), created_ago(minutes=15), {}, {}],
    )
    legs = flight_legs(logs).select("points", F.col("ended_at") - F.col("started_at"))
    assert_same_rows(legs, [(1, timedelta(0)), (2, timedelta(minutes=15))])


def test_unskewed_tracks_are_shuffled_once(spark, sample_dir):
    steps = tracks.build_leg_steps(load(spark, sample_dir, "flight_logs"), "lat", "lon")
    assert get_explain_plan(steps).count("hashpartitioning") == 1


def test_skewed_slices_produce_same_legs(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(tracks, "CROWDED_SLICE_ROWS", 100)
    legs = flight_legs(load(spark, awkward_dir, "flight_logs"))
    assert "WindowGroupLimit" in get_explain_plan(legs)
    assert_same_result(legs, run_sql(awkward_dir, sql.statement("flight_legs")))


def test_long_trajectory_is_built_and_segmented_in_order(spark):
    rng = random.Random(1)
    long_path_rows = [
        created_ago(seconds=rng.randrange(50)) | {"lat": float(n)} for n in range(8000)
    ]
    logs = create_history_df(spark, [*long_path_rows, {"icao24": "b2"}])
    paths = build_trajectories(logs, long_path_points=100)
    ordered_lats = [
        row["lat"] for row in sorted(long_path_rows, key=lambda row: row["created_at"])
    ]
    assert_same_rows(
        paths.select("icao24", "points", "path.lat"),
        [("a1", 8000, ordered_lats), ("b2", 1, [36.0])],
    )

    segments = build_trajectory_segments(logs, max_points=3000, long_path_points=100)
    expected = [
        ("a1", n + 1, ordered_lats[3000 * n : 3000 * (n + 1)]) for n in range(3)
    ]
    assert_same_rows(
        segments.select("icao24", "segment", "path.lat"), [*expected, ("b2", 1, [36.0])]
    )
