"""The tables maintained by the jobs, stored under a single root folder."""

from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from flightpulse import schemas
from flightpulse.session import new_scratch_path
from flightpulse.sources.minutes import MinuteTable
from flightpulse.sources.partitioning import TimePartitioning
from flightpulse.sources.table import DataFrameTransform, Table
from flightpulse.sources.topic import FolderTopic


class Warehouse:
    """Defines the paths of tables, the folder topic and streaming checkpoints under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Warehouse":
        """Create an empty scratch warehouse in the cluster's shared folder."""
        return cls(spark, new_scratch_path(spark, purpose))

    def table(
        self,
        name: str,
        schema: str | StructType,
        partitioning: TimePartitioning | None = None,
        fold: DataFrameTransform | None = None,
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, partitioning, fold=fold)

    def minute_table(self, name: str, schema: str, time_column: str) -> MinuteTable:
        return MinuteTable(self.spark, f"{self.root}/{name}", schema, time_column)

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/checkpoints/{job_name}"

    @cached_property
    def topic(self) -> FolderTopic:
        """The folder-backed topic used when there is no Kafka broker."""
        return FolderTopic(self.spark, f"{self.root}/flight_messages.parquet")

    @cached_property
    def history(self) -> Table:
        """All stored reports, partitioned by day."""
        return self.table(
            "flight_logs", schemas.HISTORY_SCHEMA, TimePartitioning("created_at")
        )

    @cached_property
    def state(self) -> Table:
        """The latest report of each recently seen aircraft."""
        return self.table("active_flights", schemas.STATE_TABLE_SCHEMA)

    @cached_property
    def daily(self) -> Table:
        """Report count and mean altitude per day."""
        return self.table("daily_stats", schemas.DAILY_STATS_SCHEMA)

    @cached_property
    def hourly(self) -> Table:
        """Report count, mean velocity and top airline per hour."""
        return self.table("hourly_flight_stats", schemas.HOURLY_STATS_SCHEMA)
