"""Repair the history table after outages, retried batches, clock errors and new airline codes."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.analytics.clocks import find_local_time_points
from flightpulse.analytics.naming import find_callsign_donors
from flightpulse.functions.geo import has_position
from flightpulse.operators.airlines import with_airline
from flightpulse.operators.joins import broadcast_if_small, join_null_safe
from flightpulse.operators.keyed import latest_per_key
from flightpulse.operators.tracks import TRACK_KEYS
from flightpulse.schemas import REPORT_COLUMNS
from flightpulse.session import materialize
from flightpulse.settings import LOCAL_TIME_OFFSET
from flightpulse.sources.messages import to_history_rows, is_trackable
from flightpulse.sources.table import Table
from flightpulse.sources.topic import ARRIVAL_ORDER_COLUMNS

log = logging.getLogger(__name__)


def append_missing_reports(history: Table, reports_df: DataFrame) -> DataFrame:
    """Append the airline-labelled reports missing from the history, and return them.

    Reports are matched on ICAO address, callsign and timestamp. Only the date partitions covered
    by the reports are read.
    """
    join_keys = ["created_at", "icao24", "callsign"]
    deduplicated_df = latest_per_key(
        reports_df.where(is_trackable()),
        ["report_time", "icao24", "callsign"],
        ARRIVAL_ORDER_COLUMNS,
    )
    replayed_df = materialize(to_history_rows(deduplicated_df))
    existing_df = (
        history.snapshot().only(history.partitioning.partitions_of(replayed_df)).read()
    )
    existing_keys_df = existing_df.select(*join_keys).distinct()
    missing_df = materialize(
        join_null_safe(replayed_df, existing_keys_df, join_keys, "left_anti")
    )
    log.info("added %d missed reports", history.append(missing_df))
    return missing_df


def deduplicate_history(history: Table, source: DataFrame | None = None) -> int:
    """Deduplicate rows that differ only by id, keeping the smallest. Return the number removed.

    If ``source`` is given, its deduplicated rows replace the table's contents. If the table has a
    ``copies`` column, it is set to the number of input rows in each duplicate group.
    """
    snapshot = history.snapshot()
    logs_df = snapshot.read() if source is None else source
    deduplicated_df = logs_df.groupBy(*REPORT_COLUMNS, "created_at").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    removed_count = logs_df.count() - history.replace(snapshot, deduplicated_df)
    log.info("removed %d copies", removed_count)
    return removed_count


def relabel_airlines(history: Table, airline_codes_df: DataFrame) -> DataFrame:
    """Recompute each row's airline from its callsign, rewriting only the affected partitions.

    Returns the changed rows with their old and new airline.
    """
    snapshot = history.snapshot()
    changes_df = materialize(
        with_airline(snapshot.read(), airline_codes_df, into="new_airline")
        .withColumnRenamed("airline", "old_airline")
        .where(~F.col("old_airline").eqNullSafe(F.col("new_airline")))
        .select("id", "callsign", "old_airline", "new_airline", "created_at")
    )
    affected_snapshot = snapshot.only(history.partitioning.partitions_of(changes_df))
    if affected_snapshot.folders:
        history.replace(
            affected_snapshot, with_airline(affected_snapshot.read(), airline_codes_df)
        )
    return changes_df.drop("created_at")


def fill_callsigns(history: Table) -> DataFrame:
    """Impute missing callsigns and their airlines from donor rows.

    Only the affected partitions are rewritten. Returns the current version of every row that had
    no callsign, with its ``outcome`` and ``donor_id`` (see ``find_callsign_donors``). An imputed
    row can be a donor in a later run.
    """
    snapshot = history.snapshot()
    donor_results_df = materialize(find_callsign_donors(snapshot.read()))
    matched_df = donor_results_df.where(F.isnotnull("donor"))
    affected_snapshot = snapshot.only(history.partitioning.partitions_of(matched_df))
    if affected_snapshot.folders:
        label_cols = ("callsign", "airline")
        updates_df = matched_df.select(
            "id", *(F.col("donor")[name].alias(f"new_{name}") for name in label_cols)
        )
        updated_cols = {
            name: F.nvl2("new_callsign", f"new_{name}", name) for name in label_cols
        }
        joined_df = affected_snapshot.read().join(
            broadcast_if_small(updates_df), "id", "left"
        )
        history.replace(affected_snapshot, joined_df.withColumns(updated_cols))
    outcomes_df = donor_results_df.select(
        "id", "outcome", F.col("donor.id").alias("donor_id")
    )
    current_df = history.read().select(
        "id", "icao24", "created_at", "callsign", "airline"
    )
    return current_df.join(broadcast_if_small(outcomes_df), "id")


def correct_local_times(
    history: Table, offset: timedelta = LOCAL_TIME_OFFSET
) -> DataFrame:
    """Convert reports stored in local time to UTC, rewriting only the affected partitions.

    Returns the corrected rows with their original and corrected timestamps.
    """
    snapshot = history.snapshot()
    join_keys = [*TRACK_KEYS, "created_at"]
    local_time_df = materialize(find_local_time_points(snapshot.read(), offset))
    affected_snapshot = snapshot.only(history.partitioning.partitions_of(local_time_df))
    corrections_df = local_time_df.withColumn(
        "in_utc", F.col("created_at") - F.lit(offset)
    )
    updated_df = (
        join_null_safe(
            affected_snapshot.read(),
            broadcast_if_small(corrections_df),
            join_keys,
            "left",
        )
        .withColumnRenamed("created_at", "stored_at")
        .withColumn("corrected_at", F.when(has_position(), F.col("in_utc")))
        .withColumn("created_at", F.coalesce("corrected_at", "stored_at"))
    )
    if affected_snapshot.folders:
        history.replace(affected_snapshot, updated_df)
    return updated_df.dropna(subset="corrected_at").select(
        "id", *TRACK_KEYS, "stored_at", "corrected_at"
    )
