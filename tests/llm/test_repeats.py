import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flightpulse.llm import bwt, queries, repeats
from flightpulse.llm.arrays import from_binary
from flightpulse.llm.fragments import find_fragments
from flightpulse.llm.repeats import remove_repeats
from tests.compare import assert_same_rows, get_explain_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_documents_df,
    replace_random_words,
    generate_text,
    create_documents_df_with_ids,
)


def brute_force_remove_repeats(texts, window):
    """Yield (total byte count, removed byte count, removed spans, kept bytes) for each text."""
    encoded_texts = [(text or "").encode() for text in texts]

    def sliding_windows(content):
        return (content[pos : pos + window] for pos in range(len(content) - window + 1))

    counts = Counter(
        substring for content in encoded_texts for substring in sliding_windows(content)
    )
    for content in encoded_texts:
        removed_mask = np.zeros(len(content) + 1, bool)
        for pos, substring in enumerate(sliding_windows(content)):
            if counts[substring] > 1:
                removed_mask[pos : pos + window] = True
        bounds = np.flatnonzero(np.diff(removed_mask, prepend=False)).reshape(-1, 2)
        spans = [{"start": start, "end": end} for start, end in bounds.tolist()]
        kept_bytes = np.frombuffer(content, np.uint8)[~removed_mask[:-1]].tobytes()
        yield len(content), int(removed_mask.sum()), spans, kept_bytes


def assert_matches_brute_force(spark, texts, window, **options):
    result = remove_repeats(create_documents_df(spark, texts), window, **options)
    expected = list(brute_force_remove_repeats(texts, window))
    assert (
        collect_ordered_by_id(result, "n_bytes", "n_removed", "spans", "kept")
        == expected
    )


@pytest.mark.parametrize("seed", range(20))
def test_bwt_merge_returns_suffix_order_and_lcp_array(seed):
    rng, depth = random.Random(seed), 6
    shards = [
        [
            [*rng.choices((1, 2), k=rng.randint(0, 15)), bwt.END_SYMBOL]
            for _ in range(rng.randint(0, 4))
        ]
        for _ in range(3)
    ]
    transforms, suffixes = [], []
    for strings in shards:
        shard_suffixes = [
            string[pos:-1][:depth] for string in strings for pos in range(len(string))
        ]
        transformed, suffix_array = bwt.transform(np.array(sum(strings, []), np.uint8))
        transforms.append(transformed)
        suffixes += [shard_suffixes[pos] for pos in suffix_array]

    interleave, lcp = bwt.merge(transforms, depth)
    merged = [suffixes[row] for row in interleave]
    assert sorted(interleave) == list(range(len(suffixes)))
    assert merged == sorted(suffixes)
    for previous, suffix, length in zip(merged, merged[1:], lcp[1:]):
        assert length == sum(
            previous[:end] == suffix[:end] for end in range(1, len(previous) + 1)
        )


def test_fragments_cover_each_window_once_and_identical_windows_share_anchor():
    texts = [
        generate_text(1, 9000),
        "",
        "short",
        generate_text(2, 30) + generate_text(1, 9000)[777:],
        "ab" * 300,
    ]
    fragments = find_fragments(from_binary(pa.array(texts)), 200)
    encoded_texts = [text.encode() for text in texts]
    anchor_by_window = {}
    covered_windows = []
    for row, start, length, offset, anchor in zip(
        *(column.tolist() for column in fragments)
    ):
        for pos in range(start, start + length - 199):
            covered_windows.append((row, pos))
            anchor_and_offset = (anchor, start + offset - pos)
            assert (
                anchor_by_window.setdefault(
                    encoded_texts[row][pos : pos + 200], anchor_and_offset
                )
                == anchor_and_offset
            )
    assert covered_windows == [
        (row, pos)
        for row, text in enumerate(encoded_texts)
        for pos in range(len(text) - 199)
    ]


def test_repeats_require_min_length_and_do_not_span_documents(spark):
    at_threshold, below_threshold, split_text = (
        generate_text(size, 99, "abcdefgh")[:size] for size in (200, 199, 300)
    )
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        split_text[:150],
        split_text[150:],
        split_text,
    ]
    removed_counts = collect_ordered_by_id(
        remove_repeats(create_documents_df(spark, texts)), "n_removed"
    )
    assert removed_counts == [200, 200, 0, 0, 0, 0, 0]


@pytest.mark.parametrize("group_fragments", [2, 2048])
def test_duplicates_shared_passages_and_periodic_text_match_brute_force(
    spark, group_fragments
):
    base_text = generate_text(0, 400)
    passage = generate_text(1, 70)
    texts = [
        *EDGE_CASE_TEXTS,
        base_text,
        base_text,
        *(replace_random_words(base_text, 6, seed) for seed in range(5)),
        *(
            generate_text(seed, seed) + passage + generate_text(-seed - 0.5, 40)
            for seed in range(2, 40)
        ),
        "a" * 200,
        "b" * 201,
        "start" + "xyz" * 500 + "end",
        generate_text(50, 50) + " and " + generate_text(50, 50),
        generate_text(51, 300),
    ]
    assert_matches_brute_force(spark, texts, 200, group_fragments=group_fragments)


@pytest.mark.parametrize(
    ("window", "group_fragments"), [(16, 3), (17, 2048), (20, 5), (24, 2048)]
)
def test_random_two_letter_texts_match_brute_force(spark, window, group_fragments):
    rng = random.Random(window)
    texts = ["".join(rng.choices("aab", k=rng.randint(0, 400))) for _ in range(40)]
    assert_matches_brute_force(spark, texts, window, group_fragments=group_fragments)


def test_finds_repeat_at_end_of_text_longer_than_batch(spark):
    suffix = generate_text(1, 50)
    result = remove_repeats(
        create_documents_df(spark, [f"{generate_text(0, 400_000)}|{suffix}", suffix])
    )
    assert collect_ordered_by_id(result, "n_removed") == [len(suffix.encode())] * 2


def test_whole_characters_preserves_valid_utf8(spark):
    passage = generate_text(0, 60)
    # In UTF-8, the leading characters share their last byte and the trailing ones share their first.
    docs_df = create_documents_df(spark, [f"é{passage}ü", f"©{passage}ä"])
    assert collect_ordered_by_id(remove_repeats(docs_df), "kept") == [
        b"\xc3\xbc",
        b"\xc2\xa4",
    ]
    kept_bytes = collect_ordered_by_id(
        remove_repeats(docs_df, whole_characters=True), "kept"
    )
    assert [text.decode() for text in kept_bytes] == ["éü", "©ä"]


def test_duplicate_rows_are_repeats_and_shared_or_null_ids_stay_separate(spark):
    duplicate_text, shared_id_text, null_id_text = (
        generate_text(seed, 60) for seed in range(3)
    )
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, shared_id_text),
        (None, duplicate_text),
        (None, null_id_text),
    ]
    expected = [
        (1, b""),
        (1, b""),
        (1, shared_id_text.encode()),
        (None, b""),
        (None, null_id_text.encode()),
    ]
    assert_same_rows(
        remove_repeats(create_documents_df_with_ids(spark, rows)).select(
            "doc_id", "kept"
        ),
        expected,
    )


def test_ranges_per_row_do_not_grow_with_duplicate_count(spark, monkeypatch):
    captured_dfs = []
    original_repeated_ranges = repeats._repeated_ranges

    def spy_repeated_ranges(*args):
        captured_dfs.append(original_repeated_ranges(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(repeats, "_repeated_ranges", spy_repeated_ranges)
    result = remove_repeats(
        create_documents_df_with_ids(spark, [(None, generate_text(0, 60))] * 3000)
    )
    assert_same_rows(result.groupBy("kept").count(), [(b"", 3000)])
    assert len(captured_dfs[0].first().ranges) < len(generate_text(0, 60))


def test_sample_data_matches_brute_force(spark, small_dir):
    result = queries.repeated_passages(spark, small_dir)
    texts = collect_ordered_by_id(
        queries.read_table(spark, small_dir, "documents"), "text"
    )
    assert collect_ordered_by_id(result, *result.columns[1:]) == [
        (n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for n_bytes, n_removed, spans, kept_bytes in brute_force_remove_repeats(
            texts, 200
        )
    ]
    assert "BatchEvalPython" not in get_explain_plan(result)
