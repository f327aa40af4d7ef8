"""Run the full pipeline: publish snapshots, ingest history and state, and update daily stats."""

from datetime import datetime

from pyspark.sql import DataFrame

from flightpulse.analytics.traffic import compute_daily_stats
from flightpulse.jobs.snapshots import publish_snapshots
from flightpulse.jobs.statistics import upsert_stats
from flightpulse.sources.warehouse import Warehouse
from flightpulse.streaming.ingest import Ingest


def process_polls(
    polls_df: DataFrame,
    warehouse: Warehouse,
    airline_codes_df: DataFrame,
    now: datetime,
) -> None:
    """Update the warehouse from ``polls_df``, including today's partial statistics.

    Every stage is idempotent, so reprocessing a poll has no effect. A day whose history has been
    partly deleted by retention keeps its existing statistics.
    """
    publish_snapshots(polls_df, warehouse.topic)
    Ingest(warehouse, airline_codes_df, now).catch_up(warehouse.topic.stream())
    stats_df = compute_daily_stats(warehouse.history.read())
    upsert_stats(warehouse.daily, stats_df, now, never_lower=["total_flights"])
