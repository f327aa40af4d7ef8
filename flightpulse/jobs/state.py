"""Batch maintenance of the current-state table."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from flightpulse.operators.current_state import (
    merge_reports,
    state_from_history,
    drop_expired,
    with_null_message_metadata,
)
from flightpulse.session import materialize
from flightpulse.sources.table import Table

log = logging.getLogger(__name__)


def merge_backlog(state: Table, reports_df: DataFrame) -> DataFrame:
    """Upsert airline-labelled reports in one batch without expiring any rows.

    Returns each row with its merge outcome.
    """
    snapshot = state.snapshot()
    merged_df = materialize(merge_reports(snapshot.read(), reports_df))
    state.replace(snapshot, merged_df)
    return merged_df


def expire_idle(state: Table, now: datetime) -> int:
    """Delete aircraft that have not reported for over two hours, and return the number deleted.

    The stream expires rows on every micro-batch; this job covers periods when no batch arrives.
    """
    snapshot = state.snapshot()
    deleted_count = snapshot.read().count() - state.replace(
        snapshot, drop_expired(snapshot.read(), now)
    )
    log.info("expired %d aircraft", deleted_count)
    return deleted_count


def rebuild_state(state: Table, logs_df: DataFrame, now: datetime) -> int:
    """Rebuild a lost or corrupted state table from the history, and return its row count."""
    return state.overwrite(with_null_message_metadata(state_from_history(logs_df, now)))
