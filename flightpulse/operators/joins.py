"""Helpers for size-aware broadcasts, null-safe joins and salted group aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.functions.columns import salt
from flightpulse.functions.measures import TwoStageAggregate

BROADCAST_BYTE_LIMIT = 32 * 2**20


def broadcast_if_small(
    lookup: DataFrame, byte_limit: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """Add a broadcast hint if a table without nested columns measures at most ``byte_limit``.

    A larger table is returned unchanged and uses a shuffle join, where adaptive query execution
    splits skewed partitions.
    """
    variable_width_columns = [
        name for name, data_type in lookup.dtypes if data_type in ("string", "binary")
    ]
    row_bytes = 8 * (len(lookup.columns) + 1) + F.octet_length(
        F.concat_ws("", *variable_width_columns)
    )
    [(total_bytes,)] = lookup.agg(F.sum(row_bytes)).collect()
    return F.broadcast(lookup) if (total_bytes or 0) <= byte_limit else lookup


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: TwoStageAggregate
) -> DataFrame:
    """Add each group's aggregates to its rows, like a window function. Keys must be non-null.

    Groups are salted on ``salt_by``. Only one partial aggregate per salt is merged, so a hot key's
    rows are never shuffled to a single task.
    """
    salted = df.withColumn("_salt", salt(salt_by))
    window = Window.partitionBy(*keys)
    aggregates_by_salt = (
        salted.groupBy(*keys, "_salt")
        .agg(*(agg.partial.alias(name) for name, agg in aggregates.items()))
        .withColumns(
            {name: agg.merge(name).over(window) for name, agg in aggregates.items()}
        )
    )
    return salted.join(aggregates_by_salt, [*keys, "_salt"]).drop("_salt")
