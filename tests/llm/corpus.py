"""Helpers for building small synthetic text corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.compare import collect_rows
from tests.frames import create_df

SYLLABLES = ("ka", "lo", "mi", "ter", "su", "né", "pra", "vo", "zü", "din", "ek", "ba")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t",
    "x",
    " lead and trail ",
    "tabs\tand\r\nlines",
    "日本語 🙂 ß",
    "\0",
]


def generate_words(seed, num_words: int, syllables=SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed, num_words: int = 60, syllables=SYLLABLES) -> str:
    return " ".join(generate_words(seed, num_words, syllables))


def replace_random_words(text: str, num_replacements: int, seed) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.getrandbits(32)}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_documents_df_with_ids(spark, enumerate(texts))


def create_documents_df_with_ids(
    spark: SparkSession, rows: Iterable[tuple]
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def collect_ordered_by_id(df: DataFrame, *columns: str) -> list:
    """Collect values ordered by ``doc_id``: scalars for one column, tuples for several."""
    rows = sorted(collect_rows(df), key=lambda row: row["doc_id"])
    values = [tuple(row[name] for name in columns) for row in rows]
    return values if len(columns) > 1 else [value for (value,) in values]
