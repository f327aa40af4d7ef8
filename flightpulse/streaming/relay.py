"""Streaming producer that publishes polled snapshots as they are archived."""

from pyspark.sql import DataFrame

from flightpulse.jobs.snapshots import build_snapshot_messages
from flightpulse.sources.table import MicroBatch
from flightpulse.sources.topic import Topic
from flightpulse.sources.warehouse import Warehouse
from flightpulse.streaming.job import StreamJob


class SnapshotRelayJob(StreamJob):
    """Publish one keyed message to ``topic`` for each aircraft state in a stream of polls.

    Polls are deduplicated by ID in Spark's state store (a few thousand IDs per day), so a poll that
    is archived twice is only published once.
    """

    name = "snapshot_relay"

    def __init__(self, warehouse: Warehouse, topic: Topic):
        super().__init__(warehouse)
        self.topic = topic

    def transform(self, polls: DataFrame) -> DataFrame:
        return build_snapshot_messages(polls)

    def store(self, rows: DataFrame, batch: MicroBatch) -> None:
        self.topic.publish(rows, label=f"{batch.stream}-{batch.number}")

    def read(self) -> DataFrame:
        return self.topic.read()
