from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightpulse.llm import queries, toxicity
from flightpulse.llm.subwords import hash_subwords
from tests.frames import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_documents_df,
    generate_text,
    create_documents_df_with_ids,
)

# Made-up words that stand in for real insults.
INSULTS = ("grobwhistle", "snarfhound")


def labels(spark, rows):
    return create_df(spark, "doc_id long, toxic int", rows)


def generate_toxic_text(seed, insult):
    return f"{generate_text(seed, 20)} {insult} {generate_text(seed + 0.5, 20)}"


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        generate_toxic_text(n, INSULTS[n % 2]) if n % 5 == 0 else generate_text(n, 40)
        for n in range(400)
    ]
    return create_documents_df(spark, texts), labels(
        spark, [(n, int(n % 5 == 0)) for n in range(400)]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.train(*labelled)


def test_subword_hashes_include_whole_word_and_character_ngrams():
    short_hashes, word_hashes, misspelt_hashes = hash_subwords(
        pa.array(["é", "house", "housse"], pa.large_binary())
    ).rows()
    assert (len(short_hashes), len(word_hashes)) == (1 + 1, 1 + 5 + 4 + 3 + 2)
    assert len(set(word_hashes) & set(misspelt_hashes)) == len(
        "<ho hou ous se> <hou hous <hous".split()
    )


def test_flags_unseen_misspelt_insults_but_not_unseen_clean_text(spark, model):
    spellings = ("GROBWHISTLE!", "grobwhistel", "snarfhounds", "ssnarfhound")
    texts = [generate_toxic_text(1000, word) for word in spellings] + [
        generate_text(n) for n in range(1001, 1021)
    ]
    assert (
        collect_ordered_by_id(
            toxicity.score(create_documents_df(spark, texts), model), "predicted"
        )
        == [1] * 4 + [0] * 20
    )


def test_edge_case_texts_score_low_and_long_text_is_not_truncated(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 300_000) + " snarfhound" * 10_000]
    scores = collect_ordered_by_id(
        toxicity.score(create_documents_df(spark, texts), model), "score"
    )
    assert scores[0] == scores[1]
    assert all(0 <= score < 0.3 for score in scores[:-1]) and 0.3 <= scores[-1] <= 1


def test_training_sample_is_capped_and_reweighted_to_class_counts(labelled):
    with mock.patch.object(toxicity, "fit") as mock_fit:
        toxicity.train(*labelled, sample_documents=20)
        toxicity.train(*labelled, sample_bytes=3000)
    (texts, targets, sample_weights), (byte_capped_texts, _, _) = (
        call.args for call in mock_fit.call_args_list
    )
    assert (len(texts), targets.sum()) == (20, 10)
    assert (sample_weights.sum(), sample_weights @ targets) == (400, 80)
    assert (
        2000 < sum(len(text.encode()) for text in byte_capped_texts.to_pylist()) <= 3000
    )


@pytest.mark.parametrize(
    ("marks", "predicted"),
    [
        ([], 0),
        ([(1, None), (None, 1), (2, 1), (1, 7)], 0),
        ([(1, 0)], 0),
        ([(1, 0), (1, 1)], 1),
    ],
)
def test_handles_missing_invalid_and_single_class_labels(spark, marks, predicted):
    docs_df = create_documents_df_with_ids(
        spark, [(1, "some words"), (1, "some words"), (2, None), (None, "")]
    )
    scored_df = toxicity.score(docs_df, toxicity.train(docs_df, labels(spark, marks)))
    assert [row.predicted for row in scored_df.collect()] == [predicted] * 4


def test_held_out_precision_and_recall_meet_threshold(spark, large_sample_dir):
    labels_df = queries.read_table(spark, large_sample_dir, "labels")
    held_out_df = queries.toxicity_scores(spark, large_sample_dir).where("held_out")
    true_positives, predicted_positives, actual_positives = (
        held_out_df.join(labels_df, "doc_id")
        .agg(
            F.sum(F.col("predicted") * F.col("toxic")),
            F.sum("predicted"),
            F.sum("toxic"),
        )
        .first()
    )
    assert (
        true_positives >= 0.9 * actual_positives
        and true_positives >= 0.9 * predicted_positives
    )
