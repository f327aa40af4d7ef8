"""Detect hot keys too large for one task, so that only they pay the cost of skew handling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.columns import ColumnOrName
from flightpulse.operators.joins import broadcast_if_small
from flightpulse.session import materialize

MAX_LISTED_HOT_KEYS = 1000


def build_hot_key_condition(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    max_rows: int,
    max_listed_keys: int = MAX_LISTED_HOT_KEYS,
) -> Column | None:
    """Return a predicate matching keys with more than ``max_rows`` rows, or None if there are none.

    Only the key columns are read, and counts are pre-aggregated before the shuffle. Up to
    ``max_listed_keys`` hot keys are inlined in an IN list; beyond that, an EXISTS subquery is used.
    """
    key_hash = F.xxhash64(*keys)
    counts = df.groupBy(key_hash.alias("_crowd")).count()
    hot_keys = counts.where(F.col("count") > max_rows).select("_crowd")
    hot_hashes = [
        hot_hash for (hot_hash,) in hot_keys.orderBy("_crowd").take(max_listed_keys + 1)
    ]
    if len(hot_hashes) <= max_listed_keys:
        return key_hash.isin(hot_hashes) if hot_hashes else None
    return (
        broadcast_if_small(materialize(hot_keys))
        .where(F.col("_crowd") == key_hash.outer())
        .exists()
    )
