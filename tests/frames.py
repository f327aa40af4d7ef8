"""Helpers for building small test DataFrames and simulating failures."""

from collections.abc import Iterable
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightpulse import schemas
from flightpulse.plans.defaults import NOW


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_history_df(
    spark: SparkSession, rows: Iterable[dict], first_id: int = 0
) -> DataFrame:
    """Create position reports with sequential ids, using each dict to override the defaults."""
    defaults = {
        "icao24": "a1",
        "callsign": "QVM1",
        "lat": 36.0,
        "lon": 127.0,
        "created_at": NOW,
    }
    records = (
        defaults | {"id": row_id} | row for row_id, row in enumerate(rows, first_id)
    )
    return create_df(spark, schemas.HISTORY_SCHEMA, records)


def messages(
    spark: SparkSession, values: Iterable[str | None], first_offset: int = 0
) -> DataFrame:
    rows = (
        (offset, 0, None, None if value is None else value.encode(), NOW)
        for offset, value in enumerate(values, first_offset)
    )
    return create_df(spark, schemas.MESSAGES_SCHEMA, rows)


def created_ago(**duration: float) -> dict:
    return {"created_at": NOW - timedelta(**duration)}


def fail(*_arguments, **_options):
    raise OSError("failure made up for the test")
