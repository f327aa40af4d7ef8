import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from flightpulse.llm import jaccard, queries
from flightpulse.llm.jaccard import drop_near_copies, jaccard_components
from flightpulse.llm.reference_sql import SIMILAR_DOCUMENTS_SQL
from flightpulse.llm.shingles import (
    build_bitmap_signatures,
    intersection_size,
    compute_overlap_upper_bounds,
    shingle_sets,
)
from tests.compare import assert_same_result, assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_documents_df,
    replace_random_words,
    generate_text,
    create_documents_df_with_ids,
)


def get_shingles(text, size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, bool(words)))
    return {tuple(words[start : start + size]) for start in starts}


def brute_force_clusters(texts, size, similarity):
    sets, labels = [get_shingles(text, size) for text in texts], list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and b and len(a & b) >= Fraction(str(similarity)) * len(a | b):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [(len(shingles), label) for shingles, label in zip(sets, labels)]


def make_numbered_text(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def test_bitmaps_give_overlap_upper_bounds_and_prune_dissimilar_pairs():
    texts = [
        generate_text(1, 300),
        replace_random_words(generate_text(1, 300), 9, 0),
        generate_text(1, 250),
        generate_text(2, 300),
        "a b",
    ]
    sets = shingle_sets(pa.array(texts), 4)
    signatures = build_bitmap_signatures(sets).rows()
    shingles = sets.rows()
    for count in (4, 5):
        indices = np.arange(count)
        bounds = compute_overlap_upper_bounds(
            signatures[:count], sets.lengths, indices, indices
        )
        for i, j in combinations(indices, 2):
            overlap = len(get_shingles(texts[i], 4) & get_shingles(texts[j], 4))
            assert (
                intersection_size(shingles[i], shingles[j]) == overlap <= bounds[i, j]
            )
        assert count == 5 or bounds[0, 3] < 200


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    texts = [
        make_numbered_text(0, 100),
        make_numbered_text(0, 85),
        make_numbered_text(200, 300),
        make_numbered_text(200, 284),
    ]
    texts += [make_numbered_text(400 + shift, 500 + shift) for shift in (24, 16, 8, 0)]
    result = jaccard_components(
        create_documents_df(spark, texts), shingle_words=1, similarity=0.85
    )
    assert collect_ordered_by_id(result, "component_id") == [0, 0, 2, 3, 4, 4, 4, 4]


@pytest.mark.parametrize(
    ("size", "similarity", "settings"),
    [
        (4, 0.85, {}),
        (5, 0.8, {"block_documents": 4}),
        (2, 0.5, {"block_documents": 2, "counters": 1}),
        (3, 1.0, {}),
    ],
)
def test_near_duplicates_around_threshold_match_brute_force(
    spark, size, similarity, settings
):
    rng = random.Random(size)
    shared_passage = generate_text(99, 50)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\vwords",
        "É x",
        "é x",
        "a a a a a a a",
    ]
    for seed, length in enumerate((20, 60, 64, 130, 300)):
        base_text = generate_text(seed, length)
        max_replacements = round(length * (1 - similarity) / size) + 1
        texts += [
            replace_random_words(
                base_text, rng.randint(0, max_replacements), rng.random()
            )
            for _ in range(25)
        ]
        texts += [
            generate_text(seed, length - num_dropped)
            for num_dropped in range(0, length // 2, length // 10)
        ]
    texts += [
        f"{generate_text(seed + 0.5, seed)} {shared_passage}" for seed in range(30)
    ]
    rng.shuffle(texts)
    result = jaccard_components(
        create_documents_df(spark, texts), size, similarity, **settings
    )
    assert collect_ordered_by_id(
        result, "n_shingles", "component_id"
    ) == brute_force_clusters(texts, size, similarity)


def test_tile_count_is_linear_in_block_count_for_large_cluster(spark, monkeypatch):
    row_counts, original_stored = {}, jaccard.stored

    def store_and_count(df, name, folder=None):
        df = original_stored(df, name, folder)
        row_counts[name] = df.count()
        return df

    monkeypatch.setattr(jaccard, "stored", store_and_count)
    texts = [
        replace_random_words(generate_text(0, 200), 1, seed) for seed in range(1200)
    ]
    result = jaccard_components(create_documents_df(spark, texts), block_documents=10)
    assert set(collect_ordered_by_id(result, "component_id")) == {0}
    assert row_counts["tiles"] <= 4 * 120


def test_texts_exceeding_batch_size_are_not_truncated(spark):
    prefix = generate_text(0, 350_000)
    suffix_a = generate_text(1, 100_000)
    suffix_b = generate_text(2, 100_000)
    texts = [
        f"{prefix} {suffix_a}",
        f"{prefix} {suffix_b}",
        f"changed {prefix} {suffix_a}",
    ]
    assert collect_ordered_by_id(
        jaccard_components(create_documents_df(spark, texts)), "component_id"
    ) == [0, 1, 0]


def test_duplicate_ids_share_a_node_and_null_ids_are_not_clustered(spark):
    text_a = make_numbered_text(0, 50)
    text_b = make_numbered_text(100, 140)
    rows = [
        (1, text_a),
        (1, text_a),
        (5, text_a),
        (5, text_b),
        (7, text_b + " more"),
        (None, text_a),
    ]
    assert_same_rows(
        jaccard_components(create_documents_df_with_ids(spark, rows)),
        [(1, 46, 1), (1, 46, 1), (5, 46, 1), (5, 36, 1), (7, 37, 1), (None, 46, None)],
    )
    assert_same_rows(
        drop_near_copies(create_documents_df_with_ids(spark, rows)),
        [(1, text_a), (None, text_a)],
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, SIMILAR_DOCUMENTS_SQL)
    assert_same_result(queries.similar_documents(spark, sample_dir), expected)
