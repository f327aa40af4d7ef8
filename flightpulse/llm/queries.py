"""Predefined queries that run the corpus operators on a directory of ``NAME.parquet`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightpulse.llm import (
    decontamination,
    jaccard,
    language,
    licenses,
    repeats,
    sentence_pieces,
    toxicity,
    voronoi,
    wordpiece,
)

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_sentencepiece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the SentencePiece model path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns the row to ``fold``. Null if the id is null."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's coverage by 200-byte repeats and a digest of the remaining bytes."""
    return repeats.remove_repeats(
        _read_document_texts(spark, data_dir), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    vocabulary = wordpiece.load_wordpiece_vocabulary(
        get_sentencepiece_model_path(tokenizer_dir)
    )
    return wordpiece.count_tokens(
        _read_document_texts(spark, data_dir), vocabulary
    ).drop("text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.85 over four-word shingles."""
    return jaccard.jaccard_components(
        _read_document_texts(spark, data_dir), shingle_words=4, similarity=0.85
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner products for each id divisible by 100, quantising to 1/1024."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", voronoi.quantise_vector("embedding", 1024).alias("vector")
    )
    return voronoi.top_inner_products(
        vectors_df.where(F.col("vec_id") % 100 == 0), vectors_df, k=10
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model_path = get_sentencepiece_model_path(tokenizer_dir)
    return sentence_pieces.encode(
        _read_document_texts(spark, data_dir), model_path, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 75% of the labels."""
    docs = _read_document_texts(spark, data_dir)
    is_held_out = _in_fold(4, 2)
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return toxicity.score(
        docs.withColumn("held_out", is_held_out), model, threshold=0.3
    ).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using references built from an 80% training split."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(5, 0)
    )
    references = language.build_reference_texts(docs.where(~F.col("held_out")))
    unlabelled_df = docs.select("doc_id", "held_out", "text")
    return language.identify_language(unlabelled_df, references).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and their similarity."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return decontamination.find_leaks(
        _read_document_texts(spark, data_dir), benchmark_df
    ).select("doc_id", "contaminated", F.size("leaks").alias("n_leaks"), "leaks")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return licenses.scan_licenses(_read_document_texts(spark, data_dir)).drop("text")
