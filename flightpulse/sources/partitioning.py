"""Time-based table partitioning."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.times import (
    DAY,
    HOUR,
    floor_time,
    valid_timestamp_or_null,
    period_number,
    utc_date,
)

# A partition is identified by its start time, or by None for the null partition.
Partition = datetime | None

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class TimePartitioning(NamedTuple):
    """Partitioning with one directory per UTC day or hour of ``column``.

    Rows whose time is null or outside the years 1 to 9999 go to a separate null partition.
    """

    column: str
    length: timedelta = DAY

    def folder_columns(self) -> dict[str, Column]:
        """Return the partition column expressions that make up a row's directory path."""
        day = {"day": utc_date(self._time())}
        hour = {"hour": F.pmod(period_number(self._time(), HOUR), 24)}
        return {DAY: day, HOUR: day | hour}[self.length]

    def start(self) -> Column:
        """Return the start time of each row's partition."""
        return floor_time(self._time(), self.length)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partitions of the rows in ``df``."""
        return {start for (start,) in df.select(self.start()).distinct().collect()}

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to write fewer files; Spark splits oversized partitions."""
        return (
            df.withColumn("_start", self.start())
            .hint("rebalance", "_start")
            .drop("_start")
        )

    def _time(self) -> Column:
        return valid_timestamp_or_null(self.column)


def partition_of_folder(folder: str) -> Partition:
    """Parse the partition from a directory path such as ``<write>/day=2025-11-02/hour=7``."""
    partition_values = dict(part.split("=") for part in folder.split("/")[1:])
    if partition_values["day"] == _NULL_PARTITION_VALUE:
        return None
    return (
        datetime.fromisoformat(partition_values["day"])
        + int(partition_values.get("hour", 0)) * HOUR
    )
