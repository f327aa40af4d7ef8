"""Plans for publishing polled snapshots, decoding messages and checking their data quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightpulse import schemas
from flightpulse.analytics import (
    audits,
    callsigns,
    feed_quality,
    history_quality,
    schema_drift,
)
from flightpulse.functions.times import utc_date
from flightpulse.jobs import snapshots
from flightpulse.jobs.end_to_end import process_polls
from flightpulse.jobs.quarantine import validate_messages
from flightpulse.plans.defaults import HISTORY_START, NOW
from flightpulse.sources import messages
from flightpulse.sources.airline_lists import default_airline_codes
from flightpulse.sources.dataset import load, stream
from flightpulse.sources.topic import FolderTopic
from flightpulse.sources.warehouse import Warehouse
from flightpulse.streaming.ingest import labelled_reports
from flightpulse.streaming.relay import SnapshotRelayJob


def publish_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one message per polled aircraft and read them back."""
    topic = Warehouse.scratch(spark, "publish").topic
    snapshots.publish_snapshots(load(spark, data_dir, "feed_snapshots"), topic)
    return _parse_published_messages(topic)


def stream_publish_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the polls with a resumable streaming job and read the messages back."""
    warehouse = Warehouse.scratch(spark, "relay")
    SnapshotRelayJob(warehouse, warehouse.topic).catch_up(
        stream(spark, data_dir, "feed_snapshots")
    )
    return _parse_published_messages(warehouse.topic)


def snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every polled aircraft state with a fully typed schema."""
    archive = snapshots.get_archive_table(Warehouse.scratch(spark, "archive"))
    snapshots.archive_snapshots(load(spark, data_dir, "feed_snapshots"), archive)
    return archive.read()


def snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise failed or unusable polls and invalid aircraft states per hour."""
    return feed_quality.summarise_snapshot_health(
        load(spark, data_dir, "feed_snapshots")
    )


def feed_to_daily_stats(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run the pipeline from snapshots to daily stats and add each day's still-active aircraft."""
    warehouse = Warehouse.scratch(spark, "end-to-end")
    polls = load(spark, data_dir, "feed_snapshots")
    process_polls(polls, warehouse, default_airline_codes(spark), now)
    active_counts = (
        warehouse.state.read()
        .groupBy(utc_date("updated_at").alias("summary_date"))
        .agg(F.count("*").alias("active_aircraft"))
    )
    daily_stats = warehouse.daily.read().drop("created_at")
    return daily_stats.join(active_counts, "summary_date", "left").fillna(
        0, ["active_aircraft"]
    )


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message into its eight typed fields."""
    decoded = messages.decode(load(spark, data_dir, "flight_messages"))
    fields = decoded.select("topic_partition", "msg_offset", *schemas.REPORT_FIELDS)
    return fields.withColumnRenamed("timestamp", "epoch_seconds")


def home_box_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports the ingest job would store: those in the bounding box, with airlines."""
    return labelled_reports(
        load(spark, data_dir, "flight_messages"), load(spark, data_dir, "airline_codes")
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each message and return its validation result."""
    warehouse = Warehouse.scratch(spark, "quarantine")
    return validate_messages(
        load(spark, data_dir, "flight_messages"), warehouse
    ).verdicts


def airline_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the code, airline and carrier class of every callsign on the topic."""
    return callsigns.build_airline_lookup(
        messages.decode(load(spark, data_dir, "flight_messages"), "callsign"),
        load(spark, data_dir, "airline_codes"),
        load(spark, data_dir, "carrier_classes"),
    )


def delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure message latency and out-of-order delivery per topic partition and hour."""
    return feed_quality.compute_delivery_delay(load(spark, data_dir, "flight_messages"))


def topic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each topic partition for missing offsets, invalid keys and flooding senders."""
    return feed_quality.audit_topic_partitioning(
        load(spark, data_dir, "flight_messages")
    )


def feed_watchdog(
    spark: SparkSession,
    data_dir: str,
    since: datetime = HISTORY_START,
    now: datetime = NOW,
) -> DataFrame:
    """Check the history for new reports and staleness in each ten-minute interval."""
    return audits.check_feed_freshness(load(spark, data_dir, "flight_logs"), since, now)


def feed_outages(
    spark: SparkSession,
    data_dir: str,
    since: datetime = HISTORY_START,
    now: datetime = NOW,
) -> DataFrame:
    """Find gaps of more than ten minutes in the report history."""
    return audits.find_feed_outages(load(spark, data_dir, "flight_logs"), since, now)


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the topic's fields and JSON types per hour, including undeclared fields."""
    return schema_drift.profile_hourly_field_types(
        load(spark, data_dir, "flight_messages")
    )


def history_faults(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count missing and invalid values in the history per day."""
    return history_quality.count_daily_quality_issues(
        load(spark, data_dir, "flight_logs"), now
    )


def reception_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how reliably reports are received, by location and altitude."""
    return history_quality.compute_reception_coverage(
        load(spark, data_dir, "flight_logs")
    )


def _parse_published_messages(topic: FolderTopic) -> DataFrame:
    """Parse each message's key and fields, preserving the precision they were published with."""
    report = F.from_json("value_text", schemas.REPORT_SCHEMA.replace("float", "double"))
    return (
        messages.decode_as_text(topic.read())
        .select(F.col("key_text").alias("msg_key"), F.inline(F.array(report)))
        .withColumnRenamed("timestamp", "epoch_seconds")
    )
