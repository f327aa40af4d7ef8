"""The report topic, backed by Kafka or by a folder of Parquet files.

Both implementations return ``schemas.MESSAGES_SCHEMA``, so every job can run on either.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightpulse import schemas
from flightpulse.functions.times import MICROSECOND, period_start
from flightpulse.sources.files import Folder, read_parquet, stream_parquet

# Tie-breakers for ordering messages with the same report time.
ARRIVAL_ORDER_COLUMNS = ("msg_offset", "topic_partition")

# Maximum messages per cluster core in a micro-batch. Bounds batch size when processing a backlog.
BATCH_MESSAGES_PER_CORE = 2_000_000


class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed to the connector and override this class's defaults.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": bootstrap_servers} | (options or {})

    def read_options(self) -> dict[str, str]:
        """Return the Kafka read options.

        ``minPartitions`` splits a partition skewed by a high-volume producer into offset ranges.
        """
        cores = self.spark.sparkContext.defaultParallelism
        return {"subscribe": self.name, "minPartitions": str(cores)} | self.options

    def stream_options(self) -> dict[str, str]:
        """Return the Kafka streaming options.

        A job's first run starts at the latest offsets; later runs resume from its checkpoint.
        """
        batch_size = (
            BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        defaults = {
            "startingOffsets": "latest",
            "maxOffsetsPerTrigger": str(batch_size),
        }
        return defaults | self.read_options()

    def read(self) -> DataFrame:
        """Read all messages that the topic still retains."""
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.read_options())
        )

    def stream(self) -> DataFrame:
        records = self.spark.readStream.load(format="kafka", **self.stream_options())
        return from_kafka_records(records)

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Publish messages at least once, ignoring ``label``. A failed delivery fails the job."""
        to_kafka_records(messages).write.save(
            format="kafka", topic=self.name, **self.options
        )


class FolderTopic:
    """A topic backed by a Parquet folder, for running without a Kafka broker."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def read(self, schema: str = schemas.MESSAGES_SCHEMA) -> DataFrame:
        """Read all messages published so far."""
        paths = [self.folder.path] if self.folder.exists() else []
        return read_parquet(self.spark, schema, *paths)

    def stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream all messages from the beginning. The topic may still be empty at startup."""
        if not self.folder.exists():
            self.folder.create()
        return stream_parquet(
            self.spark, schemas.MESSAGES_SCHEMA, self.folder.path, max_files_per_trigger
        )

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Publish messages atomically. Publishing again with the same ``label`` is a no-op."""
        self.folder.publish(
            f"segment-{label or uuid.uuid4().hex}", messages.write.parquet
        )


Topic = KafkaTopic | FolderTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        period_start(F.unix_micros("timestamp"), MICROSECOND).alias("received_at"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )
