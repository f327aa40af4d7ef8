"""Format preference pairs for training, using only built-in Spark SQL functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Conversations are paginated into rows of this many turn numbers to bound the row size.
TURNS_PER_PAGE = 1024

UNKNOWN_ROLE = "unknown"

VERSIONS = ("chosen", "rejected")

_SPANS_SCHEMA = "array<struct<start int, end int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, role, ``after_role``, text, ``closing`` and ``between``."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    between: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn.role, F.lit(self.after_role))

    def render(self, turns: Column) -> Column:
        suffix = F.lit(self.closing + self.between)
        rendered = F.transform(
            turns, lambda turn: F.concat(self.header(turn), turn.text, suffix)
        )
        return F.array_join(rendered, "")

    def trained_spans(self, turns: Column) -> Column:
        """Return loss mask spans over the rendered text and ``closing`` of each trained turn."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc.length + F.length(self.header(turn))
            end = start + F.length(turn.text) + len(self.closing)
            appended = F.array_append(
                acc.spans, F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn.role.isin(*self.trained_roles), appended).otherwise(
                acc.spans
            )
            return F.struct(
                (end + len(self.between)).alias("length"), spans.alias("spans")
            )

        initial = F.struct(
            F.lit(0).alias("length"), F.array().cast(_SPANS_SCHEMA).alias("spans")
        )
        return F.aggregate(turns, initial, accumulate_spans).spans


def format_preference_pairs(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    page_turns: int = TURNS_PER_PAGE,
) -> DataFrame:
    """Render each conversation as a shared prompt plus chosen and rejected completions.

    ``turns_df`` has ``conv_id``, ``version`` (chosen or rejected), ``turn``, ``role`` and ``text``.
    The versions diverge at the first turn number where they differ. This is found by comparing
    digests, so the texts are shuffled only once. The output has one row per ``conv_id`` and
    ``page``, with:

    * ``prompt`` and ``n_prompt_turns``: the common prefix, which is excluded from the loss;
    * ``chosen`` and ``rejected``: the two completions;
    * ``chosen_mask`` and ``rejected_mask``: the loss mask of each completion, as zero-based,
      end-exclusive character spans.

    Page 0 holds turns in ``[0, page_turns)``, so a typical conversation fits in one row. For longer
    conversations, concatenate the pages in order. Turns are never truncated.

    Identical versions produce only a prompt. A conversation with a single version has an empty
    prompt and one empty completion. Null texts are treated as empty and null roles as ``unknown``.
    Rows with a null ``conv_id``, a null ``turn`` or an invalid ``version`` are dropped. Duplicate
    rows are removed, and distinct rows with the same turn number are ordered by role and text.
    Empty input returns no rows, and other columns are ignored.
    """
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat_ws(" ", "turn", F.length(role), role, text), 256))
    valid_df = (
        turns_df.dropna(subset=["conv_id", "turn"])
        .where(F.col("version").isin(*VERSIONS))
        .withColumns({"role": role, "text": text, "digest": digest})
        .withColumn("page", F.floor(F.col("turn") / page_turns))
    )
    pages_df = valid_df.groupBy("conv_id", "page").agg(
        F.sort_array(F.collect_set(F.struct("turn", "role", "text", "digest"))).alias(
            "turns"
        ),
        *(
            _collect_set_for_version(version, F.col("digest")).alias(f"in_{version}")
            for version in VERSIONS
        ),
    )

    def get_completion(version: str) -> Column:
        def is_completion_turn(turn: Column) -> Column:
            return (turn.turn >= F.col("fork")) & F.array_contains(
                f"in_{version}", turn.digest
            )

        return F.filter("turns", is_completion_turn)

    prompt_turns = F.filter(
        "turns", lambda turn: F.col("fork").isNull() | (turn.turn < F.col("fork"))
    )
    return pages_df.join(_find_divergence_turns(valid_df), ["conv_id", "page"]).select(
        "conv_id",
        "page",
        F.size(prompt_turns).alias("n_prompt_turns"),
        template.render(prompt_turns).alias("prompt"),
        *(template.render(get_completion(name)).alias(name) for name in VERSIONS),
        *(
            template.trained_spans(get_completion(name)).alias(f"{name}_mask")
            for name in VERSIONS
        ),
    )


def _collect_set_for_version(version: str, value: Column) -> Column:
    return F.collect_set(F.when(F.col("version") == version, value))


def _find_divergence_turns(turns_df: DataFrame) -> DataFrame:
    """Return each page with ``fork``, the first turn where its conversation's versions differ."""
    chosen, rejected = (
        _collect_set_for_version(version, F.struct("turn", "digest"))
        for version in VERSIONS
    )
    symmetric_diff = F.concat(
        F.array_except(chosen, rejected), F.array_except(rejected, chosen)
    )
    pages_df = turns_df.groupBy("conv_id", "page").agg(
        F.array_min(symmetric_diff["turn"]).alias("fork")
    )
    # Window partitions stay small because they hold only one value per page.
    return pages_df.withColumn(
        "fork", F.min("fork").over(Window.partitionBy("conv_id"))
    )
