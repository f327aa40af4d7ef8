"""Contract tests for all document operators: empty input, duplicate rows and extra columns."""

import pytest
from pyspark.sql import functions as F

from flightpulse.llm import (
    decontamination,
    jaccard,
    language,
    licenses,
    repeats,
    sentence_pieces,
    toxicity,
    wordpiece,
)
from flightpulse.llm.queries import get_sentencepiece_model_path
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, create_documents_df_with_ids

ROWS = [
    (1, generate_text(1)),
    (1, generate_text(1)),
    (2, None),
    (None, ""),
    (3, generate_text(3)),
]

# Names that collide with output or intermediate columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    *"score predicted n_tokens ids kept spans leaks contaminated license dice lang_pred".split(),
    *"key anchors ranges column_0 document row id text_hash size words toxic draw count".split(),
    *("N_WORDS", "component_id", "a.b", "back`tick"),
)


def create_benchmark_df(docs_df):
    return (
        docs_df.sparkSession.range(1)
        .toDF("item_id")
        .withColumn("text", F.lit(generate_text(3)))
    )


def create_labels_df(docs_df):
    return docs_df.sparkSession.range(4).selectExpr(
        "id AS doc_id", "int(id = 3) AS toxic"
    )


OPERATORS = {
    "remove_repeats": repeats.remove_repeats,
    "count_tokens": lambda df: wordpiece.count_tokens(df, ["ka", "##lo"]),
    "jaccard_components": jaccard.jaccard_components,
    "drop_near_copies": jaccard.drop_near_copies,
    "encode": lambda df: sentence_pieces.encode(df, get_sentencepiece_model_path()),
    "score": lambda df: toxicity.score(df, toxicity.train(df, create_labels_df(df))),
    "identify_language": lambda df: language.identify_language(df, {"aa": b"ka lo"}),
    "find_leaks": lambda df: decontamination.find_leaks(df, create_benchmark_df(df)),
    "drop_leaks": lambda df: decontamination.drop_leaks(df, create_benchmark_df(df)),
    "scan_licenses": licenses.scan_licenses,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name](create_documents_df_with_ids(spark, [])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_without_affecting_results(spark, name):
    docs_df = create_documents_df_with_ids(spark, ROWS)
    baseline_df = OPERATORS[name](docs_df)
    with_extra_columns_df = OPERATORS[name](
        docs_df.select(*(F.lit("own").alias(c) for c in CONFLICTING_COLUMNS), "*")
    )
    rows = with_extra_columns_df.collect()
    assert_same_rows(
        ([row[column] for column in baseline_df.columns] for row in rows), baseline_df
    )
    assert len(rows) == len(ROWS) - name.startswith("drop")

    passthrough_columns = [
        column
        for column in CONFLICTING_COLUMNS
        if column.lower() not in baseline_df.columns
    ]
    expected = [] if name == "jaccard_components" else passthrough_columns
    assert sorted(with_extra_columns_df.columns) == sorted(
        baseline_df.columns + expected
    )
    assert all(row[column] == "own" for row in rows for column in expected)
