"""Tests that streaming output is unaffected by batch boundaries, arrival order and crashes."""

import json
import logging
import time
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from flightpulse import schemas
from flightpulse.functions.times import EPOCH, HOUR, SECOND, utc_now
from flightpulse.jobs.compaction import compact
from flightpulse.jobs.restore import restore
from flightpulse.jobs.snapshots import build_snapshot_messages
from flightpulse.plans import sql
from flightpulse.plans.defaults import NOW
from flightpulse.sources.airline_lists import default_airline_codes
from flightpulse.sources.dataset import load
from flightpulse.sources.files import stream_parquet
from flightpulse.sources.table import Snapshot
from flightpulse.streaming.dedup import WatermarkDedupJob, TableDedupJob
from flightpulse.streaming.job import run_with_restarts
from flightpulse.streaming.relay import SnapshotRelayJob
from flightpulse.streaming.tap import stream_to_parquet
from tests.compare import assert_same_result, assert_same_rows
from tests.frames import fail, messages


def make_report_json(**overrides):
    position = {"latitude": 36, "longitude": 127}
    return json.dumps(
        {"timestamp": (NOW - EPOCH) // SECOND, "icao24": "a1"} | position | overrides
    )


def run_with_crashes(job, last_table, messages_df):
    """Run three out-of-order batches, failing the second before and then after its final write."""
    topic = job.warehouse.topic
    original_store = job.store
    crash_patches = [
        patch.multiple(last_table, append=fail, replace=fail),
        patch.object(job, "store", lambda df, batch: fail(original_store(df, batch))),
    ]
    for batch_index, batch_df in enumerate(messages_df.randomSplit([1.0] * 3, seed=1)):
        topic.publish(batch_df)
        for crash_patch in crash_patches if batch_index == 1 else ():
            with crash_patch, pytest.raises(StreamingQueryException, match="made up"):
                job.catch_up(topic.stream())
        job.catch_up(topic.stream())
    return job


def test_job_raises_after_exceeding_max_restarts(spark, warehouse):
    warehouse.topic.publish(messages(spark, [make_report_json()]))
    job = TableDedupJob(warehouse)

    def run_supervised():
        return run_with_restarts(
            lambda: job.start(warehouse.topic.stream()), 1, pause=timedelta(0)
        )

    with patch.object(
        job, "store", side_effect=[OSError("made up")] * 3 + [None]
    ) as mock_store:
        with pytest.raises(StreamingQueryException):
            run_supervised()
        assert mock_store.call_count == 2
        assert run_supervised() == 1


def test_deduplicates_recent_reports_without_reading_table(spark, warehouse):
    recent_report = make_report_json(timestamp=(utc_now() - EPOCH) // SECOND)
    job = WatermarkDedupJob(warehouse)
    with patch.object(Snapshot, "paths", return_value=[]):
        for _ in range(2):
            warehouse.topic.publish(messages(spark, [recent_report, recent_report]))
            job.catch_up(warehouse.topic.stream())
    assert job.read().count() == 1


def test_relay_does_not_republish_duplicate_polls(
    spark, warehouse, awkward_dir, tmp_path
):
    polls_df = load(spark, awkward_dir, "feed_snapshots")
    archive_dir = str(tmp_path / "polls")
    for batch_df in (polls_df.where("poll_id < 40"), polls_df.where("poll_id > 20")):
        batch_df.write.parquet(archive_dir, mode="append")
        relay = SnapshotRelayJob(warehouse, warehouse.topic)
        relay.catch_up(stream_parquet(spark, schemas.POLLS_SCHEMA, archive_dir))
    assert_same_result(relay.read(), build_snapshot_messages(polls_df).drop("poll_id"))


def test_stream_to_parquet_resumes_from_checkpoint(spark, warehouse, tmp_path):
    output_dir = str(tmp_path / "text")
    for payload in ("first\nline", "x" * 50_000):
        warehouse.topic.publish(messages(spark, [payload]))
        query = stream_to_parquet(
            warehouse.topic.stream(), warehouse.checkpoint("tap"), output_dir
        )
        query.awaitTermination()
    assert_same_rows(
        spark.read.parquet(output_dir).select(F.length("value_text")),
        [(10,), (50_000,)],
    )
