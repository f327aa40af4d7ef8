"""Table maintenance and audit jobs, each run on a copy of the exported dataset."""

from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightpulse.analytics import audits
from flightpulse.functions.times import previous_day_bounds, start_of_day, utc_date
from flightpulse.jobs import repair, retention, state, statistics
from flightpulse.jobs.restore import create_scratch_warehouse
from flightpulse.plans.defaults import DAILY_RUNS, NOW
from flightpulse.plans.feed import home_box_reports
from flightpulse.schemas import HISTORY_SCHEMA
from flightpulse.session import materialize
from flightpulse.settings import STATE_TTL
from flightpulse.sources.database import Database
from flightpulse.sources.database_tables import DAILY, DatabaseTables
from flightpulse.sources.dataset import load, load_history
from flightpulse.sources.partitioning import TimePartitioning
from flightpulse.sources.topic import ARRIVAL_ORDER_COLUMNS
from flightpulse.sources.warehouse import Warehouse


def active_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the whole topic into the state table in one batch and return each row's outcome."""
    state_table = create_scratch_warehouse(spark, data_dir, "active_flights").state
    return state.merge_backlog(state_table, home_box_reports(spark, data_dir)).drop(
        *ARRIVAL_ORDER_COLUMNS
    )


def active_expire(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Expire idle aircraft from the state table and return the remaining rows."""
    state_table = create_scratch_warehouse(spark, data_dir, "active_flights").state
    state.expire_idle(state_table, now)
    return state_table.read().drop(*ARRIVAL_ORDER_COLUMNS)


def active_rebuild(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Rebuild the state table from the history and return it."""
    state_table = Warehouse.scratch(spark, "rebuild").state
    state.rebuild_state(
        state_table, load_history(spark, data_dir, now - STATE_TTL, now), now
    )
    return state_table.read().drop(*ARRIVAL_ORDER_COLUMNS)


def active_audit(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the mismatches between the state table and the history."""
    logs = load_history(spark, data_dir, now - STATE_TTL, now)
    return audits.audit_active_flights(
        load(spark, data_dir, "active_flights"), logs, now
    )


def daily_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job at each of ``DAILY_RUNS`` and return the daily stats table."""
    daily_table = create_scratch_warehouse(spark, data_dir, "daily_stats").daily
    for run_time in DAILY_RUNS:
        logs = load_history(spark, data_dir, *previous_day_bounds(run_time))
        statistics.summarise_yesterday(logs, daily_table, run_time)
    return daily_table.read()


def daily_stats_backfill(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Backfill every completed day and return the daily stats table with each row's outcome."""
    daily_table = create_scratch_warehouse(spark, data_dir, "daily_stats").daily
    return statistics.backfill_days(
        load(spark, data_dir, "flight_logs"), daily_table, now
    )


def daily_stats_audit(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the mismatches between the stored daily counts and the history."""
    return audits.audit_daily_stats(
        load(spark, data_dir, "daily_stats"), load(spark, data_dir, "flight_logs"), now
    )


def hourly_mart(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Populate the hourly stats table from the history and return it."""
    hourly_table = Warehouse.scratch(spark, "hourly").hourly
    statistics.summarise_hours(load(spark, data_dir, "flight_logs"), hourly_table, now)
    return hourly_table.read()


def log_retention(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Delete history rows older than three days and return the remaining rows."""
    history_table = create_scratch_warehouse(spark, data_dir, "flight_logs").history
    retention.delete_old_rows(history_table, now)
    return history_table.read()


def nightly_maintenance(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run last midnight's job and return the daily stats with deleted and remaining row counts."""
    warehouse = create_scratch_warehouse(spark, data_dir, "flight_logs", "daily_stats")
    deleted_counts = retention.nightly_maintenance(
        warehouse.history, warehouse.daily, start_of_day(now)
    )
    daily_df = warehouse.daily.read().drop("created_at")
    return _with_row_counts(daily_df, deleted_counts, warehouse.history.read())


def nightly_database_maintenance(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run last midnight's job on a copy in an embedded database and return its daily stats.

    The embedded database is visible only to this process, so this plan requires local mode. On a
    cluster, run the job against a database that the executors can reach.
    """
    with Database.embedded(spark) as database:
        tables = DatabaseTables(database)
        tables.append_history(load(spark, data_dir, "flight_logs"), batch_key=0)
        tables.upsert_days(load(spark, data_dir, "daily_stats"))
        deleted_counts = retention.nightly_database_maintenance(
            database, start_of_day(now)
        )
        history_df = tables.read_history(tables.history_ids())
        return materialize(
            _with_row_counts(tables.read(DAILY), deleted_counts, history_df)
        )


def log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history, recording each row's original occurrence count in ``copies``."""
    deduplicated_table = Warehouse.scratch(spark, "dedup").table(
        "flight_logs",
        f"{HISTORY_SCHEMA}, copies bigint",
        TimePartitioning("created_at"),
    )
    repair.deduplicate_history(
        deduplicated_table, source=load(spark, data_dir, "flight_logs")
    )
    return deduplicated_table.read()


def airline_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current airline code lookup to the history and return the labels that changed."""
    history_table = create_scratch_warehouse(spark, data_dir, "flight_logs").history
    return repair.relabel_airlines(
        history_table, load(spark, data_dir, "airline_codes")
    )


def callsign_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing callsigns and airlines from the same flight and return each outcome."""
    return repair.fill_callsigns(
        create_scratch_warehouse(spark, data_dir, "flight_logs").history
    )


def local_time_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert reports mistakenly stored in local time to UTC and return them."""
    return repair.correct_local_times(
        create_scratch_warehouse(spark, data_dir, "flight_logs").history
    )


def replay_missed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic reports that are missing from the history and return them."""
    history_table = create_scratch_warehouse(spark, data_dir, "flight_logs").history
    return repair.append_missing_reports(
        history_table, home_box_reports(spark, data_dir)
    ).select(
        "icao24",
        "callsign",
        "created_at",
        "lat",
        "lon",
        "velocity",
        "altitude",
        "airline",
    )


def _with_row_counts(
    daily_df: DataFrame, deleted_counts: dict[date, int], history_df: DataFrame
) -> DataFrame:
    days = pa.array(deleted_counts.keys(), pa.date32())
    counts = pa.array(deleted_counts.values(), pa.int64())
    deleted_per_day = pa.table({"summary_date": days, "rows_deleted": counts})
    remaining_per_day = history_df.groupBy(
        utc_date("created_at").alias("summary_date")
    ).agg(F.count("*").alias("rows_left"))
    return (
        daily_df.join(
            daily_df.sparkSession.createDataFrame(deleted_per_day),
            "summary_date",
            "left",
        )
        .join(remaining_per_day, "summary_date", "left")
        .fillna(0, ["rows_deleted", "rows_left"])
    )
