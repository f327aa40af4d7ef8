"""Corpus preprocessing pipeline: chain the ``flightpulse.llm`` operators from raw text to token ids.

    spark-submit corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER

The input folder contains ``documents``, ``labels`` and ``benchmark`` as ``NAME.parquet``. Each stage
is checkpointed as Parquet in the shared folder and read back by the next, so losing an executor
only requires rerunning its tasks from the current stage.

Every stage processes texts of any length without truncation and accepts empty input. All but the
last preserve the input columns, regardless of their names or null values.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightpulse.llm import decontamination, jaccard, repeats, sentence_pieces, toxicity
from flightpulse.llm.frames import columns_except, stored
from flightpulse.llm.queries import get_sentencepiece_model_path, read_table
from flightpulse.session import build_session


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Pack non-text columns into an ``others`` struct to avoid name collisions with operator output."""
    return docs.select(
        "doc_id", "text", F.struct(*columns_except(docs, "text")).alias("others")
    )


def _unpack_extra_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select("text", "others.*").select(*columns_except(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents scoring 0.3 or more.

    Scores depend only on the text, so duplicate rows are all kept or all dropped. Null and empty
    texts are dropped only if the model classifies a text with no informative words as toxic.
    """
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return _unpack_extra_columns(
        toxicity.score(_pack_extra_columns(docs), model).where(F.col("predicted") == 0),
        docs,
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per cluster.

    Documents are linked by a Jaccard similarity of at least 0.8 over five-word shingles. Documents
    with no words or no id are not clustered and are always kept.
    """
    return jaccard.drop_near_copies(docs, shingle_words=5, similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of any duplicated substring of 200 bytes or more.

    Modified documents have ``n_chars`` recomputed and are dropped if only whitespace remains. All
    others, including null and empty texts, are unchanged. Text in duplicate rows counts as duplicated.
    """
    deduplicated_df = repeats.remove_repeats(
        _pack_extra_columns(docs), min_bytes=200, whole_characters=True
    )
    remaining_text = F.col("kept").cast("string")
    is_unchanged = F.col("n_removed") == 0
    column_updates = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(remaining_text)
    }
    if "n_chars" in docs.columns:
        length = F.when(is_unchanged, F.col("others.n_chars")).otherwise(
            F.length(remaining_text)
        )
        column_updates["others"] = F.col("others").withField("n_chars", length)
    return _unpack_extra_columns(
        deduplicated_df.where(is_unchanged | remaining_text.rlike(r"\S")).withColumns(
            column_updates
        ),
        docs,
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows containing a benchmark item, including duplicates. Keep null and empty texts."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the text, replacing it with token ``ids``, a token count and a lossless round-trip flag.

    Null text is encoded as an empty string, and duplicate rows are preserved. Existing columns with
    the same names as the output columns are overwritten.
    """
    encoded_df = sentence_pieces.encode(
        docs, get_sentencepiece_model_path(), round_trip=True
    )
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    output_columns = {
        "n_tokens": F.size("ids").cast("long"),
        "is_lossless": is_lossless,
    }
    return encoded_df.withColumns(output_columns).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ``STAGES`` in order on the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    table_folder, output_folder = sys.argv[1:]
    run(build_session("corpus-pipeline"), table_folder).write.parquet(output_folder)
