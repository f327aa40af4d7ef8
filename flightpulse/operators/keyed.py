"""Per-key operators: top-N selection, deduplication and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.functions.columns import ColumnOrName, case_when


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit in every input task before the shuffle, so a hot key shuffles at most
    ``n`` rows per task regardless of its size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key; nulls count as smallest."""
    newest_first = [F.desc_nulls_last(column) for column in order_by]
    return top_n_per_key(df, keys, newest_first, 1, "_rank").drop("_rank")


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    key: str,
    *,
    preserve: Sequence[str] = (),
    version: Sequence[str] = (),
) -> DataFrame:
    """Merge ``updates_df`` into ``target_df`` and add an ``outcome`` column.

    Both inputs must have unique, non-null keys. The outcome is inserted, updated or kept. An update
    overwrites every column except those in ``preserve``, even with nulls. An update whose
    ``version`` columns sort before the target row's (nulls first) is stale and is ignored.
    """
    value_cols = [column for column in target_df.columns if column != key]
    old, new = F.col("_old"), F.col("_new")
    old_version, new_version = (
        F.struct(*(row[name] for name in version)) for row in (old, new)
    )
    skip_update = new.isNull() | (new_version < old_version)
    outcome = case_when([(old.isNull(), "inserted"), (skip_update, "kept")], "updated")

    def merge_column(column: str) -> Column:
        keep_old = old.isNotNull() if column in preserve else F.col("outcome") == "kept"
        return F.when(keep_old, old[column]).otherwise(new[column]).alias(column)

    return (
        target_df.select(key, F.struct(*value_cols).alias("_old"))
        .join(updates_df.select(key, F.struct(*value_cols).alias("_new")), key, "full")
        .withColumn("outcome", outcome)
        .select(key, *map(merge_column, value_cols), "outcome")
    )
