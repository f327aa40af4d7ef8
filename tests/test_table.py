"""Tests that table commits are atomic under concurrent writes and failures."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flightpulse import schemas
from flightpulse.functions.times import HOUR
from flightpulse.session import run_concurrently
from flightpulse.sources.partitioning import TimePartitioning
from flightpulse.sources.table import (
    MicroBatch,
    ConcurrentWriteError,
    RowCountMismatchError,
    Table,
)
from tests.frames import created_ago, create_history_df


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that opens a new handle to the same table, simulating separate jobs."""
    return partial(Table, spark, tmp_path / "a table", schemas.HISTORY_SCHEMA)


def ids(df):
    return sorted(row.id for row in df.collect())


def create_single_row_df(spark, row_id):
    return create_history_df(spark, [{"id": row_id}])


def test_table_is_empty_until_rows_are_written(spark, open_table):
    table = open_table()
    assert table.append(create_history_df(spark, [])) == 0
    assert table.snapshot().version == 0
    assert table.read().schema == table.schema
    assert ids(table.read()) == []


def test_append_is_idempotent_per_stream_and_batch(spark, open_table):
    batches = [
        MicroBatch("one", 0),
        MicroBatch("one", 0),
        MicroBatch("other", 0),
        MicroBatch("one", 1),
    ]
    appended_counts = [
        open_table().append(create_single_row_df(spark, n), batch)
        for n, batch in enumerate(batches)
    ]
    assert appended_counts == [1, 0, 1, 1]
    assert ids(open_table().read()) == [0, 2, 3]


def test_replace_preserves_snapshot_isolation_and_concurrent_append(spark, open_table):
    table = open_table()
    table.append(create_single_row_df(spark, 1))
    old_snapshot = table.snapshot()
    open_table().append(create_single_row_df(spark, 2))
    table.replace(old_snapshot, create_single_row_df(spark, 3))

    assert ids(old_snapshot.read()) == [1]
    assert ids(table.read()) == [2, 3]


def test_conflicting_replace_raises_concurrent_write_error(spark, open_table):
    table = open_table()
    old_snapshot = table.snapshot()
    open_table().replace(old_snapshot, create_single_row_df(spark, 1))
    with pytest.raises(ConcurrentWriteError):
        table.replace(old_snapshot, create_single_row_df(spark, 2))
    assert ids(table.read()) == [1]


def test_concurrent_appends_all_commit(spark, open_table):
    run_concurrently(
        spark,
        *(
            partial(open_table().append, create_single_row_df(spark, n))
            for n in range(8)
        )
    )
    assert ids(open_table().read()) == list(range(8))


def test_failed_write_or_row_count_mismatch_leaves_table_unchanged(spark, open_table):
    table = open_table()
    table.append(create_single_row_df(spark, 1))
    with pytest.raises(PySparkException):
        table.overwrite(
            table.read().withColumn("id", F.raise_error("made up").cast("bigint"))
        )
    with pytest.raises(RowCountMismatchError):
        table.replace(table.snapshot(), create_single_row_df(spark, 2), expected_rows=2)
    assert ids(open_table().read()) == [1]


def test_partitions_rows_by_hour(spark, open_table):
    table = open_table(TimePartitioning("created_at", HOUR))
    table.append(
        create_history_df(
            spark,
            [
                {},
                created_ago(microseconds=1),
                created_ago(hours=1),
                {"created_at": None},
            ],
        )
    )
    eight_am = datetime(2025, 11, 3, 8)
    nine_am = datetime(2025, 11, 3, 9)

    assert table.snapshot().partitions() == {eight_am, nine_am, None}
    assert ids(table.snapshot().only([None]).read()) == [3]
    assert ids(table.snapshot().covering(first=nine_am).read()) == [0]
    assert ids(table.read_range(eight_am + timedelta(minutes=1), nine_am)) == [0, 1]


def test_cleanup_deletes_only_folders_written_by_same_job(spark, open_table):
    earlier_job_table = open_table()
    earlier_job_table.overwrite(create_single_row_df(spark, 1))
    [earlier_job_path] = earlier_job_table.snapshot().paths()
    table = open_table(longest_job=timedelta(0))
    table.overwrite(create_single_row_df(spark, 2))
    [current_job_path] = table.snapshot().paths()
    for row_id in (3, 4):
        table.overwrite(create_single_row_df(spark, row_id))

    assert Path(earlier_job_path).exists()
    assert not Path(current_job_path).exists()
    assert earlier_job_path in table.unused_folders()
    assert set(table.snapshot().paths()).isdisjoint(table.unused_folders())
    assert earlier_job_table.unused_folders() == []
