"""Publish polled snapshots to the topic as messages and archive them as typed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.times import from_epoch_seconds
from flightpulse.operators.joins import broadcast_if_small
from flightpulse.sources.messages import encode_message
from flightpulse.sources.partitioning import TimePartitioning
from flightpulse.sources.snapshots import STATE_FIELDS, parse_aircraft_states
from flightpulse.sources.table import Table
from flightpulse.sources.topic import FolderTopic
from flightpulse.sources.warehouse import Warehouse

TOPIC_PARTITIONS = 12

# The low bits of a folder topic's offset encode the state's index within its poll.
_STATE_INDEX_BITS = 18


def build_snapshot_messages(polls_df: DataFrame) -> DataFrame:
    """Build one message per aircraft state, tagged with its source ``poll_id``.

    Partition, offset and arrival time matter only for a folder topic; a broker assigns its own.
    """
    return parse_aircraft_states(polls_df).select(
        (F.shiftleft("poll_id", _STATE_INDEX_BITS) + F.col("state_index")).alias(
            "msg_offset"
        ),
        F.pmod(F.hash("icao24"), TOPIC_PARTITIONS).alias("topic_partition"),
        *encode_message(),
        F.col("fetched_at").alias("received_at"),
        "poll_id",
    )


def publish_snapshots(polls_df: DataFrame, topic: FolderTopic) -> None:
    """Publish the polls that are not already in the topic."""
    topic.publish(
        build_snapshot_messages(
            _exclude_processed_polls(polls_df, topic.read("poll_id bigint"))
        )
    )


def get_archive_table(warehouse: Warehouse) -> Table:
    fields = ", ".join(
        f"{name} {data_type}" for name, data_type in STATE_FIELDS.items()
    )
    return warehouse.table(
        "aircraft_states",
        f"poll_id bigint, state_index int, snapshot_time timestamp_ntz, {fields}",
        TimePartitioning("snapshot_time"),
    )


def archive_snapshots(polls_df: DataFrame, archive: Table) -> int:
    """Append the full aircraft states of polls not yet archived. Return the appended row count."""
    states_df = parse_aircraft_states(
        _exclude_processed_polls(polls_df, archive.read())
    )
    return archive.append(
        states_df.withColumn("snapshot_time", from_epoch_seconds("timestamp"))
    )


def _exclude_processed_polls(polls_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    return polls_df.join(
        broadcast_if_small(processed_df.select("poll_id").distinct()),
        "poll_id",
        "left_anti",
    )
