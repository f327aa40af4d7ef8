"""Read tables by name from an export directory or from a warehouse maintained by the jobs.

An export stores each table as a Parquet file or directory named ``NAME.parquet``.
"""

import logging
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flightpulse import schemas
from flightpulse.functions.times import is_between
from flightpulse.sources.airline_lists import (
    default_airline_codes,
    default_carrier_classes,
)
from flightpulse.sources.files import Folder, read_parquet, stream_parquet
from flightpulse.sources.table import Table, is_table
from flightpulse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SCHEMAS = {
    "flight_logs": schemas.HISTORY_SCHEMA,
    "flight_messages": schemas.MESSAGES_SCHEMA,
    "feed_snapshots": schemas.POLLS_SCHEMA,
    "active_flights": schemas.STATE_SCHEMA,
    "daily_stats": schemas.DAILY_STATS_SCHEMA,
    "hourly_flight_stats": schemas.HOURLY_STATS_SCHEMA,
    "airline_codes": schemas.AIRLINE_CODES_SCHEMA,
    "carrier_classes": schemas.CARRIER_CLASSES_SCHEMA,
    "watch_boxes": schemas.WATCH_BOXES_SCHEMA,
    "dashboard_views": schemas.DASHBOARD_VIEWS_SCHEMA,
}

_MAIN_TABLES = ("flight_logs", "active_flights", "daily_stats")

_DEFAULT_TABLE_BUILDERS = {
    "airline_codes": default_airline_codes,
    "carrier_classes": default_carrier_classes,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table listed in ``SCHEMAS``. Missing airline lookups fall back to the built-in ones.

    A warehouse's main tables are empty until their jobs first write them.
    """
    export = Folder(spark, f"{data_dir}/{name}.parquet")
    if not export.exists():
        tables_to_check = _MAIN_TABLES if name in _MAIN_TABLES else [name]
        if any(is_table(spark, f"{data_dir}/{table}") for table in tables_to_check):
            return Table(spark, f"{data_dir}/{name}", SCHEMAS[name]).read()
        if name in _DEFAULT_TABLE_BUILDERS:
            log.info("%s has no %s; using the built-in list", data_dir, name)
            return _DEFAULT_TABLE_BUILDERS[name](spark)
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    return read_parquet(spark, SCHEMAS[name], export.path)


def load_history(
    spark: SparkSession, data_dir: str, start: datetime, end: datetime
) -> DataFrame:
    """Load the history from ``start`` to ``end``.

    In a warehouse, partitions for other days are pruned before their files are listed.
    """
    if is_table(spark, f"{data_dir}/flight_logs"):
        return Warehouse(spark, data_dir).history.read_range(start, end)
    return load(spark, data_dir, "flight_logs").where(
        is_between("created_at", start, end)
    )


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each available table as a temporary view of the same name for ``spark.sql``."""
    for name in SCHEMAS:
        with suppress(FileNotFoundError):
            load(spark, data_dir, name).createOrReplaceTempView(name)


def stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table as a streaming DataFrame."""
    return stream_parquet(spark, SCHEMAS[name], f"{data_dir}/{name}.parquet")
