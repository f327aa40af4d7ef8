"""Reconcile stored tables against the report history and monitor feed freshness."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.functions.columns import case_when
from flightpulse.functions.times import (
    HOUR,
    timestamp_lit,
    period_number,
    seconds_between,
    start_of_day,
    utc_date,
    is_between,
)
from flightpulse.operators.current_state import state_from_history
from flightpulse.operators.spans import aggregate_spans_per_period
from flightpulse.schemas import REPORT_COLUMNS
from flightpulse.settings import STATE_TTL

CHECK_INTERVAL = timedelta(minutes=10)


def audit_active_flights(state: DataFrame, logs: DataFrame, now: datetime) -> DataFrame:
    """Compare each aircraft's stored state with the expected state derived from the history.

    ``status`` is missing (a lost insert), expired (a missed expiry), orphan (no recent history),
    behind (a lost update), ahead, differs (same timestamp, different values) or ok.
    """

    def prepare_join_side(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            "icao24",
            F.col("updated_at").alias(f"{name}_at"),
            F.struct(*REPORT_COLUMNS).alias(name),
        )

    stored = F.col("stored")
    expected = F.col("expected")
    stored_at = F.col("stored_at")
    expected_at = F.col("expected_at")
    status = case_when(
        [
            (stored.isNull(), "missing"),
            (
                expected.isNull() & (stored_at < timestamp_lit(now - STATE_TTL)),
                "expired",
            ),
            (expected.isNull(), "orphan"),
            (stored_at.isNull() | (stored_at < expected_at), "behind"),
            (stored_at > expected_at, "ahead"),
            (stored != expected, "differs"),
        ],
        otherwise="ok",
    )
    return (
        prepare_join_side(state, "stored")
        .join(
            prepare_join_side(state_from_history(logs, now), "expected"),
            "icao24",
            "full",
        )
        .select("icao24", "stored_at", "expected_at", status.alias("status"))
    )


def audit_daily_stats(
    daily_stats: DataFrame, logs: DataFrame, now: datetime
) -> DataFrame:
    """Compare the history row count for each completed day with the stored total."""
    history_counts = (
        logs.where(F.col("created_at") < timestamp_lit(start_of_day(now)))
        .groupBy(utc_date("created_at").alias("summary_date"))
        .agg(
            F.count("*").alias("log_rows"),
            F.count_distinct(period_number("created_at", HOUR)).alias("hours_covered"),
        )
    )
    stored_totals = daily_stats.select(
        "summary_date",
        F.col("total_flights").alias("stored_total"),
        F.lit(True).alias("is_stored"),
    )
    status = case_when(
        [(F.isnull("is_stored"), "missing"), (F.col("shortfall") == 0, "ok")],
        otherwise="differs",
    )
    return (
        history_counts.join(stored_totals, "summary_date", "left")
        .withColumn("shortfall", F.col("log_rows") - F.col("stored_total"))
        .withColumn("status", status)
        .drop("is_stored")
    )


def check_feed_freshness(
    logs: DataFrame,
    since: datetime,
    now: datetime,
    interval: timedelta = CHECK_INTERVAL,
) -> DataFrame:
    """Return a freshness check per full ``interval`` from ``since`` to ``now``, including empty ones.

    Each row has the interval's report count and the age of the latest report at the end of it.
    """
    check_count = (now - since) // interval
    elapsed_intervals = (
        seconds_between(timestamp_lit(since), "created_at") / interval.total_seconds()
    )
    # Reports before the first interval are assigned to check 0, which only seeds ``last_report``.
    bucketed_reports = logs.where(
        F.col("created_at") < timestamp_lit(since + check_count * interval)
    ).select(
        F.greatest(F.floor(elapsed_intervals) + 1, F.lit(0)).alias("check"),
        "created_at",
    )
    checks = logs.sparkSession.range(1, check_count + 1, numPartitions=1).toDF("check")
    # An unpartitioned window is safe: it has one row per check, regardless of history size.
    last_report = F.max("newest").over(Window.orderBy("check"))
    return (
        bucketed_reports.unionByName(checks, allowMissingColumns=True)
        .groupBy("check")
        .agg(
            F.count("created_at").alias("reports"), F.max("created_at").alias("newest")
        )
        .withColumn("last_report", last_report)
        .where(F.col("check") > 0)
        .withColumn(
            "check_time", timestamp_lit(since) + F.lit(interval) * F.col("check")
        )
        .select(
            "check_time",
            "reports",
            (F.col("reports") == 0).alias("silent"),
            "last_report",
            F.floor(seconds_between("last_report", "check_time")).alias(
                "stale_seconds"
            ),
        )
    )


def find_feed_outages(
    logs: DataFrame,
    since: datetime,
    now: datetime,
    gap_threshold: timedelta = CHECK_INTERVAL,
) -> DataFrame:
    """Return gaps longer than ``gap_threshold`` between consecutive reports from ``since`` to ``now``.

    These are the ranges to replay from the topic. ``since`` and ``now`` also act as gap boundaries.
    """
    boundaries = logs.sparkSession.range(1).select(
        F.explode(F.array(timestamp_lit(since), timestamp_lit(now))).alias("created_at")
    )
    timestamps = (
        logs.where(is_between("created_at", since, now))
        .select("created_at")
        .union(boundaries)
    )
    # An unpartitioned window is safe: it has one row per period, regardless of history size.
    next_first_seen = F.lead("first_seen").over(Window.orderBy("period"))
    return (
        aggregate_spans_per_period(timestamps, [], "created_at", gap_threshold)
        .select(
            F.col("last_seen").alias("silent_from"),
            next_first_seen.alias("silent_until"),
        )
        .withColumn("silent_seconds", seconds_between("silent_from", "silent_until"))
        .where(F.col("silent_seconds") > gap_threshold.total_seconds())
    )
