import math

import numpy as np
import pytest

from flightpulse.llm import queries
from flightpulse.llm.reference_sql import NEAREST_EMBEDDINGS_SQL
from flightpulse.llm.voronoi import (
    CellSummaries,
    select_candidate_cells,
    quantise_vector,
    top_inner_products,
)
from tests.compare import (
    assert_same_result,
    assert_same_rows,
    get_explain_plan,
    run_sql,
)
from tests.frames import create_df


def create_vectors_df(spark, rows):
    return create_df(spark, "vec_id long, vector array<double>", rows)


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(int(a) * int(b) for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("spread", [0, 3, 1000])
def test_clustered_tied_and_skewed_vectors_match_brute_force(spark, spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-500, 500, (8, 4))
    points = centres[rng.integers(0, 8, 900)] + rng.integers(
        -spread, spread + 1, (900, 4)
    )
    points[::3], points[7] = points[0], 0
    rows = list(enumerate(points.astype(float).tolist()))
    queries_df = create_vectors_df(spark, rows[::7])
    candidates_df = create_vectors_df(spark, rows)
    result = top_inner_products(queries_df, candidates_df, 5, block_values=30 * 4)
    assert_same_rows(result, brute_force_top_k(rows[::7], rows, 5))
    assert not any(
        operator in get_explain_plan(result) for operator in ("Cartesian", "NestedLoop")
    )


def test_prunes_cell_only_if_upper_bound_is_below_guaranteed_score():
    pivots = np.array([[100.0, 0], [90, 0], [89, 0], [500, 0]])
    summaries = CellSummaries(
        cells=np.arange(4),
        blocks=np.ones(4),
        pivots=pivots,
        radius=np.full(4, 5.0),
        longest=pivots[:, 0] + 5,
        reach=np.array([5, 5, 5, math.inf]),
    )
    assert select_candidate_cells(np.array([[1.0, 0]]), summaries).tolist() == [
        [True, True, False, True]
    ]


def test_invalid_rows_are_dropped_and_short_vectors_are_zero_padded(spark):
    rows = [
        (0, [1, 2]),
        (1, [3]),
        (1, [3]),
        (2, []),
        (3, [1, 1, 9]),
        (3, [0, 50]),
        (4, None),
        (5, [1, None]),
        (6, [math.nan, 1]),
        (7, [math.inf, 1]),
        (None, [9, 9]),
    ]
    vectors_df = create_vectors_df(spark, rows).selectExpr(
        "*", "'other' AS cell", "1 AS score"
    )
    result = top_inner_products(vectors_df.where("vec_id IN (0, 5)"), vectors_df)
    assert_same_rows(result, [(0, 1, 1, 3), (0, 2, 3, 3), (0, 3, 2, 0)])


def test_large_scores_are_exact_within_int64_range(spark):
    vectors_df = create_vectors_df(
        spark, [(0, [2**31, 1]), (1, [2**31, 1]), (2, [2**31, 2]), (3, [1e30, 0])]
    )
    assert_same_rows(
        top_inner_products(vectors_df.where("vec_id = 0"), vectors_df),
        [(0, 1, 3, 2**63 - 1), (0, 2, 2, 2**62 + 2), (0, 3, 1, 2**62 + 1)],
    )


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_row_df = create_vectors_df(spark, [(0, [1.0])])
    empty_df = create_vectors_df(spark, [])
    for inputs in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (empty_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(*inputs).collect() == []


def test_quantise_vector_rounds_down(spark):
    vectors_df = create_vectors_df(
        spark, [(0, [0.5, -0.0001, 0.9999, -1, 1.5 / 1024, 1e30, math.inf, None])]
    )
    expected = [512, -1, 1023, -1024, 1, 1024e30, math.inf, None]
    assert vectors_df.select(quantise_vector("vector", 1024)).first()[0] == expected


def test_sample_data_matches_reference_sql(spark, large_sample_dir):
    expected = run_sql(large_sample_dir, NEAREST_EMBEDDINGS_SQL)
    assert_same_result(queries.nearest_embeddings(spark, large_sample_dir), expected)
