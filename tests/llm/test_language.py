import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightpulse.llm import queries
from flightpulse.llm.language import (
    SuffixAutomaton,
    identify_language,
    build_reference_texts,
)
from tests.frames import create_df
from tests.llm.corpus import (
    SYLLABLES,
    collect_ordered_by_id,
    create_documents_df,
    generate_text,
)

# Two synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": ("sch", "wu", "org", "ka", "ff", "iq", "ho", "ßy"),
}


def create_labelled_df(spark, rows):
    return create_df(spark, "lang string, text string", rows)


@pytest.fixture(scope="module")
def references(spark):
    rows = [("aa", generate_text(n)) for n in range(300)]
    rows += [
        ("bb", generate_text(n, 60, SYLLABLES_BY_LANGUAGE["bb"])) for n in range(5)
    ]
    return build_reference_texts(
        create_labelled_df(spark, [*rows, (None, "lost"), ("cc", None), ("dd", "1 2")])
    )


def parse_greedy_phrases(text, reference):
    num_phrases = 0
    while text:
        match_lengths = [
            end for end in range(1, len(text) + 1) if text[:end] in reference
        ]
        text, num_phrases = text[max(match_lengths, default=1) :], num_phrases + 1
    return num_phrases


@pytest.mark.parametrize("seed", range(10))
def test_automaton_phrase_counts_match_greedy_parse(seed):
    rng = random.Random(seed)
    reference = bytes(rng.choices(b"abc", k=rng.randint(1, 200)))
    texts = [bytes(rng.choices(b"aaabbbcccd", k=40)) for _ in range(50)]
    columns = np.array([list(text) for text in texts], np.uint8).T
    phrase_counts = SuffixAutomaton(reference).count_phrases(columns)
    assert phrase_counts.tolist() == [
        parse_greedy_phrases(text, reference) for text in texts
    ]


def test_learns_rare_language_and_skips_rows_without_label_or_letters(
    spark, references
):
    assert sorted(references) == ["aa", "bb"]
    texts = [
        generate_text(900, 15, syllables)
        for syllables in SYLLABLES_BY_LANGUAGE.values()
    ]
    result = identify_language(
        create_documents_df(spark, [*texts, texts[0].upper()]), references
    )
    assert collect_ordered_by_id(result, "lang_pred") == ["aa", "bb", "aa"]
    assert all(0.9 < score <= 1 for score in collect_ordered_by_id(result, "score"))


def test_texts_without_letters_are_undetermined(spark, references):
    result = identify_language(
        create_documents_df(spark, [None, "", " 12 -!", "🙂", "語"]), references
    )
    *no_letter_rows, unseen_script_row = collect_ordered_by_id(
        result, "lang_pred", "score", "cross_entropy"
    )
    assert no_letter_rows == [("und", 0.0, None)] * 4
    assert unseen_script_row[0] in references


def test_long_text_is_not_truncated(spark, references):
    text = generate_text(0, 100_000) + generate_text(
        1, 500_000, SYLLABLES_BY_LANGUAGE["bb"]
    )
    assert collect_ordered_by_id(
        identify_language(create_documents_df(spark, [text]), references), "lang_pred"
    ) == ["bb"]


def test_ties_are_broken_alphabetically(spark):
    result = identify_language(
        create_documents_df(spark, ["same"]), {"zz": b"same", "yy": b"same"}
    )
    assert collect_ordered_by_id(result, "lang_pred", "score") == [("yy", 0.5)]


def test_empty_training_set_predicts_undetermined(spark):
    empty_references = build_reference_texts(create_labelled_df(spark, []))
    assert collect_ordered_by_id(
        identify_language(create_documents_df(spark, ["text"]), empty_references),
        "lang_pred",
    ) == ["und"]


def test_reference_texts_are_size_limited_and_deduplicated(spark):
    rows = [("aa", generate_text(n)) for n in range(100)] + [("bb", "one text")] * 100
    references = build_reference_texts(
        create_labelled_df(spark, rows), sample_chars=1024
    )
    assert 400 < len(references["aa"].decode()) <= 512 + 3
    assert references["bb"] == b"one text"


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    ground_truth_df = queries.read_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .where("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )
