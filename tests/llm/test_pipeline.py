import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from flightpulse.llm.frames import stored
from flightpulse.llm.queries import read_table
from flightpulse.llm.sentence_pieces import load_model
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import replace_random_words, generate_text

CLEAN_DOCS = {doc_id: generate_text(doc_id, 80) for doc_id in range(100)}
# The insult and the benchmark item are synthetic test data.
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 40)} grobwhistle" for doc_id in range(100, 130)
}
BENCHMARK_ITEM = "which river flows through the old town of zorbia in the east"
REPEATED_PASSAGE = generate_text(500, 55)
EDGE_CASE_DOCS = {
    200: CLEAN_DOCS[0],
    201: replace_random_words(CLEAN_DOCS[1], 1, 0),
    202: f"{generate_text(202)} é{REPEATED_PASSAGE}",
    203: f"{REPEATED_PASSAGE}# {generate_text(203)}",
    204: REPEATED_PASSAGE,
    205: f"{generate_text(205)} {BENCHMARK_ITEM.upper()}",
    206: None,
    207: "",
    208: generate_text(208, 350_000),
    None: generate_text(209),
}

# Input column names that collide with the stages' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "kept",
    "n_removed",
    "others",
    "count",
    "ids",
    "n_tokens",
)


def write_tables(folder, rows):
    ids = [doc_id for doc_id, _ in rows]
    texts = [text for _, text in rows]
    documents = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
        **{name: pa.repeat("own", len(rows)) for name in CONFLICTING_COLUMNS},
    }
    labelled_ids = range(50, 120)
    tables = {
        "documents": documents,
        "labels": {
            "doc_id": labelled_ids,
            "toxic": [int(doc_id in TOXIC_DOCS) for doc_id in labelled_ids],
        },
        "benchmark": {"item_id": [0], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input rows followed by the output rows of each pipeline stage."""
    rows = [*(CLEAN_DOCS | TOXIC_DOCS | EDGE_CASE_DOCS).items(), (2, CLEAN_DOCS[2])]
    folder = write_tables(tmp_path_factory.mktemp("corpus"), rows)
    stage_dfs = [read_table(spark, folder, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], folder), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [collect_rows(df) for df in stage_dfs]


def test_each_stage_drops_only_expected_documents(stages):
    ids_by_stage = [{row["doc_id"] for row in rows} for rows in stages]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [set(TOXIC_DOCS), {200, 201}, {204}, {205}, set()]
    assert len(stages[-1]) == len(ids_by_stage[-1])


def test_removes_only_repeated_passage_and_preserves_other_columns(stages):
    expected = (
        CLEAN_DOCS
        | EDGE_CASE_DOCS
        | {202: f"{generate_text(202)} é", 203: f"# {generate_text(203)}"}
    )
    for row in stages[-2]:
        text = expected[row["doc_id"]]
        assert (row["text"], row["n_chars"]) == (
            text,
            None if text is None else len(text),
        )
        assert all(row[name] == "own" for name in CONFLICTING_COLUMNS)


def test_token_ids_decode_to_cleaned_texts(stages, model_path):
    model = load_model(model_path)
    assert_same_rows(
        ((row["doc_id"], model.decode(row["ids"])) for row in stages[-1]),
        ((row["doc_id"], row["text"] or "") for row in stages[-2]),
    )
    assert all(
        row["is_lossless"] and row["n_tokens"] == len(row["ids"]) for row in stages[-1]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
