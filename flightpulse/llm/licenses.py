"""Detect licences by Dice similarity over word bigrams, using only built-in Spark SQL functions.

The Dice coefficient of sets of sizes a and b is at most 2 min(a, b) / (a + b). Each template is
indexed by every passage size that could reach the threshold, so candidate pairs can be generated
with an equi-join on size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.columns import prevent_inlining
from flightpulse.llm.frames import columns_except, sanitised_text
from flightpulse.llm.license_templates import load_default_templates

MIN_DICE = 0.8

# Broadcast threshold for the size index, in bigram hashes (eight bytes each).
MAX_BROADCAST_BIGRAMS = 4_000_000


def _normalised_text() -> Column:
    """Lowercase the text and replace everything but letters, digits and newlines with spaces."""
    return F.regexp_replace(F.lower(sanitised_text()), r"[^ a-z\n\p{L}\p{N}]+", " ")


def _with_bigrams(df: DataFrame, passage: Column, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols``, the passage's distinct hashed ``bigrams`` and their ``size``."""
    words = F.col("words")
    num_bigrams = F.size("words") - 1
    bigrams = F.zip_with(
        F.slice(words, 1, num_bigrams),
        F.slice(words, 2, num_bigrams),
        lambda x, y: F.xxhash64(x, y),
    )
    return (
        df.select(
            *keep_cols,
            prevent_inlining(F.array_remove(F.split(passage, " "), "")).alias("words"),
        )
        .where(num_bigrams > 0)
        .select(
            *keep_cols, prevent_inlining(F.array_distinct(bigrams)).alias("bigrams")
        )
        .withColumn("size", F.size("bigrams"))
    )


def _replace_newlines(text: Column) -> Column:
    return F.replace(text, F.lit("\n"), F.lit(" "))


def _build_size_index(templates: DataFrame, min_dice: float) -> DataFrame:
    ratio = min_dice / (2 - min_dice)
    min_size = F.floor(F.col("size") * ratio)
    max_size = F.ceil(F.col("size") / ratio)
    valid_df = templates.where(F.col("license").isNotNull())
    index_df = _with_bigrams(
        valid_df, _replace_newlines(_normalised_text()), "license"
    ).select(
        "license",
        F.col("bigrams").alias("template"),
        F.explode(F.sequence(min_size.cast("int"), max_size.cast("int"))).alias("size"),
    )
    total_bigrams = index_df.agg(F.sum(F.size("template"))).first()[0] or 0
    return F.broadcast(index_df) if total_bigrams <= MAX_BROADCAST_BIGRAMS else index_df


def _find_best_matches(
    docs: DataFrame, templates: DataFrame, min_dice: float
) -> DataFrame:
    """Return the ``document`` key and best ``license`` and ``dice`` for each matching passage."""
    text = F.col("text")
    passages = F.concat(F.split(text, "\n"), F.split(text, "\n *\n"), F.array(text))
    passages_df = docs.select(
        "document", prevent_inlining(_normalised_text()).alias("text")
    ).select(
        "document", F.posexplode(F.array_distinct(passages)).alias("place", "passage")
    )
    intersection_size = F.size(F.array_intersect("bigrams", "template"))
    dice = 2 * intersection_size / (F.col("size") + F.size("template"))
    return (
        _with_bigrams(
            passages_df, _replace_newlines(F.col("passage")), "document", "place"
        )
        .join(_build_size_index(templates, min_dice), "size")
        .select("document", "place", "license", dice.alias("dice"))
        .where(F.col("dice") >= min_dice)
        .groupBy("document", "place")
        .agg(*_best_license_aggs())
    )


def _best_license_aggs() -> tuple[Column, Column]:
    best_license = F.min_by("license", F.struct(-F.col("dice"), "license"))
    return best_license.alias("license"), F.max("dice").alias("dice")


def scan_licenses(
    docs: DataFrame, templates: DataFrame | None = None, min_dice: float = MIN_DICE
) -> DataFrame:
    """Add the best matching ``license``, its ``dice`` coefficient, and all ``licenses`` found.

    Each line, each paragraph and the full untruncated text is compared as a passage, which detects
    both one-line notices and complete licence files. A passage matches its most similar template
    if the coefficient is at least ``min_dice``; ties are broken by licence sort order.
    ``templates`` has the columns ``license`` and ``text``. Templates with a null licence or fewer
    than two words are ignored.

    Unmatched documents, including null or empty ones, get a null licence and coefficient and an
    empty list. Duplicate rows and rows with null or duplicate ids are each matched on their own
    text. Empty input returns no rows. Other columns are passed through unless an output column has
    the same name.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    if templates is None:
        templates = load_default_templates(docs.sparkSession)
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias(
        "document"
    )
    matches_df = (
        _find_best_matches(docs.select(doc_key, "text"), templates, min_dice)
        .groupBy("document")
        .agg(
            *_best_license_aggs(),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
    )
    passthrough_cols = F.struct(*columns_except(docs, "license", "dice", "licenses"))
    return (
        docs.select(doc_key, passthrough_cols.alias("row"))
        .join(matches_df, "document", "left")
        .select(
            "row.*",
            "license",
            "dice",
            F.coalesce("licenses", F.array()).alias("licenses"),
        )
    )
