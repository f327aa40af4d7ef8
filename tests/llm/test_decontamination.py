import random

import pytest

from flightpulse.llm import queries
from flightpulse.llm.decontamination import PieceIndex, drop_leaks, find_leaks
from tests.compare import assert_same_rows, get_explain_plan
from tests.frames import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_documents_df,
    generate_text,
    create_documents_df_with_ids,
)

# Synthetic benchmark question. It has 60 characters, so the maximum edit distance is 6.
BENCHMARK_ITEM = "which river flows through the old town of zorbia in the east"


def create_benchmark_df(spark, rows):
    return create_df(spark, "item_id long, text string", rows)


def min_substring_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(text, num_edits, rng, alphabet):
    for _ in range(num_edits):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", *alphabet])
            + text[index + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("error_rate", [0, 0.01, 0.1, 0.25])
@pytest.mark.parametrize("letters", ["ab", "abcié語"])
def test_index_search_matches_dynamic_programming(error_rate, letters):
    rng = random.Random(0)

    def generate_noise(max_length):
        return "".join(rng.choices(letters, k=rng.randint(0, max_length)))

    items = [
        (length, "".join(rng.choices(letters, k=length))) for length in (9, 40, 64, 130)
    ]
    texts = [
        generate_noise(pad)
        + apply_random_edits(
            text, rng.randint(0, round(size * error_rate * 3) + 1), rng, letters
        )
        for size, text in items
        for pad in (0, 0, 5, 30) * 4
    ]
    texts += [
        "",
        items[3][1][:65],
        items[3][1][65:],
        texts[20] + generate_noise(9) + items[1][1],
    ]
    for text, matches in zip(
        texts, PieceIndex(items, error_rate).search(texts), strict=True
    ):
        distances = {
            size: min_substring_edit_distance(item, text) for size, item in items
        }
        assert dict(matches) == {
            size: d for size, d in distances.items() if d <= size * error_rate
        }


def test_ignores_case_and_punctuation_and_enforces_max_edit_distance(spark):
    def inject_errors(count):
        return "".join(
            "x" if i in range(2, 8 * count, 8) else c
            for i, c in enumerate(BENCHMARK_ITEM)
        )

    texts = [
        BENCHMARK_ITEM.upper().replace(" ", "!!\n"),
        inject_errors(6),
        inject_errors(7),
        *EDGE_CASE_TEXTS,
    ]
    texts.append(generate_text(0, 400_000) + BENCHMARK_ITEM)
    result = find_leaks(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, [(3, BENCHMARK_ITEM)]),
    )
    exact_match, fuzzy_match = (
        (True, [{"item_id": 3, "distance": distance}]) for distance in (0, 6)
    )
    clean_rows = [(False, [])] * (1 + len(EDGE_CASE_TEXTS))
    assert collect_ordered_by_id(result, "contaminated", "leaks") == [
        exact_match,
        fuzzy_match,
        *clean_rows,
        exact_match,
    ]


@pytest.mark.parametrize("block_chars", [50, 10**6])
def test_handles_edge_case_items_in_single_or_multiple_blocks(spark, block_chars):
    other_text = generate_text(1, 12)
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (None, other_text),
        (4, None),
        (5, ""),
        (6, "the"),
    ]
    docs_df = create_documents_df(spark, [f"{BENCHMARK_ITEM} {other_text}", "the"])
    result = find_leaks(
        docs_df, create_benchmark_df(spark, items), block_chars=block_chars
    )
    assert collect_ordered_by_id(
        result.select("doc_id", "leaks.item_id"), "item_id"
    ) == [[None, 1, 2], []]


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_leaks(
            create_documents_df(spark, [BENCHMARK_ITEM]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )


@pytest.mark.parametrize("operator", [find_leaks, drop_leaks])
def test_single_block_plan_has_one_udf_and_no_shuffle(spark, operator):
    result = operator(
        create_documents_df(spark, [BENCHMARK_ITEM]),
        create_benchmark_df(spark, [(0, BENCHMARK_ITEM)]),
    )
    plan_tree = get_explain_plan(result).partition("\n\n")[0]
    assert plan_tree.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan_tree


@pytest.mark.parametrize("block_chars", [20, 10**6])
def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark, block_chars):
    clean_rows = [(1, "clean"), (1, "clean"), (None, "clean"), (2, None)]
    docs_df = create_documents_df_with_ids(
        spark, [*clean_rows, (1, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)]
    )
    benchmark_df = create_benchmark_df(spark, [(0, BENCHMARK_ITEM)])
    assert_same_rows(
        drop_leaks(docs_df, benchmark_df, block_chars=block_chars), clean_rows
    )
    contaminated_df = find_leaks(docs_df, benchmark_df, block_chars=block_chars).where(
        "contaminated"
    )
    assert_same_rows(
        contaminated_df.select("doc_id", "text"),
        [(1, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)],
    )


def test_sample_leaks_match_substring_search(spark, sample_dir):
    def normalize(text):
        return " ".join(text.lower().split())

    rows = queries.read_table(spark, sample_dir, "benchmark").collect()
    items = [normalize(row.text) for row in rows]
    texts = map(
        normalize,
        collect_ordered_by_id(
            queries.read_table(spark, sample_dir, "documents"), "text"
        ),
    )
    expected = [any(item in text for item in items) for text in texts]
    assert (
        collect_ordered_by_id(
            queries.benchmark_leaks(spark, sample_dir), "contaminated"
        )
        == expected
    )
