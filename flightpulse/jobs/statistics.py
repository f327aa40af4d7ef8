"""Populate the daily and hourly statistics tables, which are retained longer than the history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.analytics.estimates import build_daily_aircraft_sketches
from flightpulse.analytics.traffic import (
    compute_daily_stats,
    compute_stats_for_days,
    aggregate_hourly_by_airline,
    compute_hourly_stats,
)
from flightpulse.functions.times import (
    previous_day_bounds,
    timestamp_lit,
    start_of_day,
    is_between,
)
from flightpulse.operators.keyed import upsert
from flightpulse.session import materialize
from flightpulse.sources.table import Table
from flightpulse.sources.warehouse import Warehouse


def upsert_stats(
    table: Table,
    stats_df: DataFrame,
    run_time: datetime,
    never_lower: Sequence[str] = (),
) -> DataFrame:
    """Upsert using the table's first column as the key, and return each row with its outcome.

    Inserted rows get ``run_time`` as their ``created_at``; existing rows keep their original value.
    Updates that would decrease the ``never_lower`` columns are ignored.
    """
    snapshot = table.snapshot()
    updates_df = stats_df.withColumn("created_at", timestamp_lit(run_time))
    key = table.schema.names[0]
    merged_df = upsert(
        snapshot.read(), updates_df, key, preserve=["created_at"], version=never_lower
    )
    table.replace(snapshot, merged_df)
    return merged_df


def compute_yesterday_stats(logs_df: DataFrame, run_time: datetime) -> DataFrame:
    """Return one statistics row for the day before ``run_time``, even if it has no reports."""
    start, end = previous_day_bounds(run_time)
    return compute_stats_for_days(
        logs_df.where(is_between("created_at", start, end)), [start.date()]
    )


def summarise_yesterday(
    logs_df: DataFrame, daily_table: Table, run_time: datetime
) -> None:
    """Run the daily job, which upserts the statistics for the day before ``run_time``."""
    upsert_stats(daily_table, compute_yesterday_stats(logs_df, run_time), run_time)


def backfill_days(
    logs_df: DataFrame, daily_table: Table, run_time: datetime
) -> DataFrame:
    """Recompute every completed day in the history. Return the table with each row's outcome."""
    completed_days_df = logs_df.where(
        F.col("created_at") < timestamp_lit(start_of_day(run_time))
    )
    return upsert_stats(
        daily_table, materialize(compute_daily_stats(completed_days_df)), run_time
    )


def summarise_hours(
    logs_df: DataFrame, hourly_table: Table, run_time: datetime
) -> None:
    """Upsert the statistics for every hour in ``logs_df``."""
    upsert_stats(
        hourly_table,
        compute_hourly_stats(aggregate_hourly_by_airline(logs_df, "created_at")),
        run_time,
    )


def get_sketch_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "aircraft_sketches",
        "airline string, report_date date, reports bigint, addresses binary",
    )


def store_aircraft_sketches(logs_df: DataFrame, sketch_table: Table) -> None:
    """Merge HyperLogLog sketches built from the history into the stored sketches.

    Sketches are unioned and the higher report count is kept, so reprocessing a day that retention
    has partly deleted loses no data.
    """
    snapshot = sketch_table.snapshot()
    merged_df = (
        snapshot.read()
        .unionByName(build_daily_aircraft_sketches(logs_df))
        .groupBy("airline", "report_date")
        .agg(
            F.max("reports").alias("reports"),
            F.hll_union_agg("addresses").alias("addresses"),
        )
    )
    sketch_table.replace(snapshot, merged_df)
