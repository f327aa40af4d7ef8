"""Maintain the current state table: the latest report per aircraft, expired after a TTL."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.text import is_non_empty
from flightpulse.functions.times import is_retained, is_between
from flightpulse.operators.keyed import latest_per_key, upsert
from flightpulse.schemas import REPORT_COLUMNS
from flightpulse.settings import STATE_TTL
from flightpulse.sources.messages import is_trackable
from flightpulse.sources.topic import ARRIVAL_ORDER_COLUMNS


def state_from_reports(reports: DataFrame) -> DataFrame:
    """Return the latest labelled report for each aircraft as a state row."""
    trackable_reports = reports.where(is_trackable())
    return latest_per_key(
        trackable_reports, ["icao24"], ["report_time", *ARRIVAL_ORDER_COLUMNS]
    ).select(
        *REPORT_COLUMNS,
        F.col("report_time").alias("updated_at"),
        *ARRIVAL_ORDER_COLUMNS
    )


def state_from_history(logs: DataFrame, now: datetime) -> DataFrame:
    """Rebuild the state as of ``now``, which requires only the last two hours of history."""
    recent_logs = logs.where(
        is_non_empty("icao24") & is_between("created_at", now - STATE_TTL, now)
    )
    return latest_per_key(recent_logs, ["icao24"], ["created_at", "id"]).select(
        *REPORT_COLUMNS, F.col("created_at").alias("updated_at")
    )


def with_null_message_metadata(state: DataFrame) -> DataFrame:
    """Add null arrival-order columns to match the state schema. Rows from messages win any tie."""
    return state.withColumns(dict.fromkeys(ARRIVAL_ORDER_COLUMNS, F.lit(None)))


def merge_reports(state: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert reports into the state and add each row's ``outcome``. Stale reports are ignored."""
    version_columns = ["updated_at", *ARRIVAL_ORDER_COLUMNS]
    return upsert(state, state_from_reports(reports), "icao24", version=version_columns)


def drop_expired(state: DataFrame, now: datetime) -> DataFrame:
    """Drop rows more than two hours old, keeping those with a null ``updated_at``."""
    return state.where(is_retained("updated_at", now - STATE_TTL))
