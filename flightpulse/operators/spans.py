"""Sessionization over pre-aggregated time spans, which avoids sorting the underlying rows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.functions.times import period_number


def aggregate_spans_per_period(
    df: DataFrame, keys: Sequence[str], time_col: str, max_gap: timedelta
) -> DataFrame:
    """Compute ``first_seen``, ``last_seen`` and ``reports`` per key and ``period``.

    Each period is ``max_gap`` long, so its rows always belong to one session and even a hot key
    reduces to one row per period.
    """
    return df.groupBy(*keys, period_number(time_col, max_gap).alias("period")).agg(
        F.min(time_col).alias("first_seen"),
        F.max(time_col).alias("last_seen"),
        F.count("*").alias("reports"),
    )


def with_session_start(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Add ``started_at``, shared by spans that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_seen", "last_seen")
    previous_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = F.col("first_seen") <= previous_end + F.lit(max_gap)
    return spans.withColumn(
        "started_at", F.when(continues_session, None).otherwise(F.col("first_seen"))
    ).withColumn("started_at", F.max("started_at").over(window))


def sessionize(spans: DataFrame, keys: Sequence[str], max_gap: timedelta) -> DataFrame:
    """Merge spans that overlap or are at most ``max_gap`` apart into sessions."""
    return (
        with_session_start(spans, keys, max_gap)
        .groupBy(*keys, F.col("started_at").alias("first_seen"))
        .agg(F.max("last_seen").alias("last_seen"), F.sum("reports").alias("reports"))
    )
