"""Tests for batch job results, idempotency and failure safety."""

from datetime import date, datetime, timedelta

import pytest

from flightpulse.jobs import compaction, repair, snapshots, state, statistics
from flightpulse.jobs.end_to_end import process_polls
from flightpulse.jobs.panels import refresh_dashboard
from flightpulse.jobs.quarantine import validate_messages
from flightpulse.jobs.restore import RESTORABLE_TABLES, restore
from flightpulse.plans.defaults import NOW
from flightpulse.plans.feed import home_box_reports
from flightpulse.sources.dataset import load
from flightpulse.sources.table import RowCountMismatchError
from tests.compare import assert_same_result, assert_same_rows, rows_moved
from tests.frames import created_ago, fail, create_history_df

MIDNIGHT = datetime(2025, 11, 3)


@pytest.fixture
def export(spark, awkward_dir):
    return lambda name: load(spark, awkward_dir, name)


@pytest.fixture
def filled(warehouse, awkward_dir):
    restore(warehouse, awkward_dir, *RESTORABLE_TABLES)
    return warehouse


def assert_idempotent(job, *tables):
    """Run ``job`` twice, assert that the rerun leaves ``tables`` unchanged, and return both results."""
    first = job()
    contents = [table.read().toArrow() for table in tables]
    second = job()
    for table, expected in zip(tables, contents, strict=True):
        assert expected.num_rows > 0
        assert_same_result(table.read(), expected)
    return first, second


def test_daily_summary_update_preserves_creation_time(spark, warehouse):
    logs = create_history_df(
        spark,
        [created_ago(days=1) | {"altitude": altitude} for altitude in (1.0, 3.0, None)],
    )
    statistics.summarise_yesterday(logs.where("false"), warehouse.daily, MIDNIGHT)
    assert_same_rows(warehouse.daily.read(), [(date(2025, 11, 2), 0, None, MIDNIGHT)])
    statistics.summarise_yesterday(logs, warehouse.daily, NOW)
    assert_same_rows(warehouse.daily.read(), [(date(2025, 11, 2), 3, 2.0, MIDNIGHT)])


def test_statistics_jobs_are_idempotent(filled):
    logs = filled.history.read()
    assert_idempotent(
        lambda: statistics.backfill_days(logs, filled.daily, NOW), filled.daily
    )
    assert_idempotent(
        lambda: statistics.summarise_hours(logs, filled.hourly, NOW), filled.hourly
    )


def test_state_maintenance_is_idempotent(spark, filled, awkward_dir):
    backlog = home_box_reports(spark, awkward_dir)
    assert_idempotent(lambda: state.merge_backlog(filled.state, backlog), filled.state)
    count_before = filled.state.read().count()
    first, second = assert_idempotent(
        lambda: state.expire_idle(filled.state, NOW), filled.state
    )
    assert first == count_before - filled.state.read().count() > second == 0


def test_deduplication_returns_removed_row_count(filled, export):
    logs = export("flight_logs")
    removed_counts = assert_idempotent(
        lambda: repair.deduplicate_history(filled.history), filled.history
    )
    assert removed_counts == (logs.count() - logs.drop("id").distinct().count(), 0)


def test_relabelling_changes_only_airline_column(filled, export):
    history = filled.history
    codes = export("airline_codes")
    first, second = assert_idempotent(
        lambda: repair.relabel_airlines(history, codes), history
    )
    changed_df = history.read().exceptAll(export("flight_logs"))

    assert second.isEmpty()
    assert_same_rows(
        changed_df.select("id", "airline"), first.select("id", "new_airline")
    )
    assert_same_result(
        history.read().drop("airline"), export("flight_logs").drop("airline")
    )


def test_replay_is_append_only(spark, filled, export, awkward_dir):
    history = filled.history
    reports = home_box_reports(spark, awkward_dir)
    first, second = assert_idempotent(
        lambda: repair.append_missing_reports(history, reports), history
    )
    assert second.isEmpty()
    assert_same_result(history.read(), export("flight_logs").unionByName(first))


def test_local_time_is_corrected_only_when_consistent_with_flight(spark, warehouse):
    history = warehouse.history
    local_time = created_ago(hours=-9, seconds=30)
    history.append(create_history_df(spark, [created_ago(minutes=1), {}, local_time]))
    inconsistent_rows = [{"icao24": "b2"}, local_time | {"icao24": "b2", "lat": 38.0}]
    history.append(create_history_df(spark, inconsistent_rows, first_id=3))

    first, second = assert_idempotent(
        lambda: repair.correct_local_times(history), history
    )

    assert_same_rows(first.select("id"), [(2,)])
    assert second.isEmpty()
    assert history.read().where("id = 2").first().created_at == NOW - timedelta(
        seconds=30
    )


def test_compaction_writes_one_file_per_partition_and_preserves_rows(filled, export):
    history = filled.history
    history.append(export("flight_logs").repartition(3))
    expected = history.read().toArrow()
    file_counts = compaction.count_files_per_partition(history)

    files_saved = assert_idempotent(lambda: compaction.compact(history), history)

    assert files_saved == (file_counts.total() - len(file_counts), 0)
    assert compaction.count_files_per_partition(history) == dict.fromkeys(
        file_counts, 1
    )
    assert_same_result(history.read(), expected)


def test_large_partition_is_compacted_by_multiple_tasks(spark, warehouse):
    history = warehouse.history
    history.append(create_history_df(spark, [{}] * 1200).repartition(12))
    [size] = compaction.get_folder_sizes(history.snapshot()).values()
    compaction.compact(history, target_bytes=size.bytes // 3 + 1)
    assert compaction.count_files_per_partition(history) == {MIDNIGHT: 3}


def test_compaction_limits_rows_sorted_per_task(spark, warehouse, monkeypatch):
    monkeypatch.setattr(compaction, "ALWAYS_MERGED_BYTES", 0)
    history = warehouse.history
    df = create_history_df(
        spark, [created_ago(seconds=offset) for offset in range(1200)]
    )
    history.append(df.repartition(12))
    assert compaction.compact(history, max_rows=350) == 8
    assert_same_result(history.read(), df)
    for file in history.read().inputFiles():
        timestamps = [row.created_at for row in spark.read.parquet(file).collect()]
        assert timestamps == sorted(timestamps)
        assert len(timestamps) <= 350

    [compacted_folder] = history.snapshot().folders
    for late_id in (1200, 1201):
        history.append(create_history_df(spark, [{}], first_id=late_id))
    assert compaction.compact(history, max_rows=350) == 1
    assert compacted_folder in history.snapshot().folders


def test_compaction_reduces_small_partition_file_count_despite_row_limit(
    spark, warehouse
):
    history = warehouse.history
    history.append(create_history_df(spark, [{}] * 300).repartition(3))
    assert compaction.compact(history, max_rows=10) == 1
    assert compaction.count_files_per_partition(history) == {MIDNIGHT: 2}


def test_compaction_counts_rows_in_old_files_once(spark, warehouse):
    history = warehouse.history
    row_count = history.append(create_history_df(spark, [{}] * 300).repartition(3))
    listing = compaction.get_folder_sizes(history.snapshot())
    with rows_moved(spark) as metrics:
        assert compaction.count_files_per_partition(history, listing) == {MIDNIGHT: 3}
        assert compaction.compact(history, listing=listing) == 2
    # Three scans: count the old rows, rewrite them, and count the new rows.
    assert metrics["read"] == 3 * row_count


def test_compaction_keeps_old_files_on_row_count_mismatch(
    spark, warehouse, monkeypatch
):
    history = warehouse.history
    history.append(create_history_df(spark, [{}] * 30).repartition(3))
    snapshot_before = history.snapshot()
    original_write = history._write
    monkeypatch.setattr(
        history, "_write", lambda df, sort: original_write(df.where("id > 0"), sort)
    )
    with pytest.raises(RowCountMismatchError, match="29 rows, not 30"):
        compaction.compact(history)
    assert history.snapshot() == snapshot_before


def test_compaction_preserves_nulls_duplicate_ids_and_skipped_partitions(
    spark, warehouse
):
    history = warehouse.history
    assert compaction.compact(history) == 0
    nulls_df = create_history_df(
        spark, [{}, {"id": None}, {"created_at": None}, {"icao24": None}]
    )
    single_file_df = create_history_df(spark, [created_ago(days=2)])
    for df in (nulls_df, nulls_df, single_file_df):
        history.append(df)
    compaction.compact(history)
    assert list(compaction.count_files_per_partition(history).values()) == [1, 1, 1]
    assert_same_result(history.read(), nulls_df.union(nulls_df).union(single_file_df))


def test_compaction_with_stale_listing_does_not_lose_or_duplicate_rows(
    spark, warehouse
):
    history = warehouse.history
    history.append(create_history_df(spark, [{}] * 30).repartition(3))
    listing = compaction.get_folder_sizes(history.snapshot())
    history.append(create_history_df(spark, [{}], first_id=30))
    files_saved = assert_idempotent(
        lambda: compaction.compact(history, listing=listing), history
    )
    assert files_saved == (2, 0)
    assert_same_result(history.read(), create_history_df(spark, [{}] * 31))


def test_invalid_messages_are_quarantined_with_raw_payload(warehouse, export):
    messages = export("flight_messages")
    verdicts, counts, accepted, quarantine = validate_messages(messages, warehouse)
    invalid_df = verdicts.where("verdict NOT IN ('ok', 'outside_box')")

    assert sum(counts.values()) == messages.count()
    assert accepted.read().count() == counts["ok"]
    assert_same_result(
        quarantine.read(), messages.join(invalid_df, ["msg_offset", "topic_partition"])
    )


def test_polls_are_archived_once(warehouse, export):
    polls = export("feed_snapshots")
    archive = snapshots.get_archive_table(warehouse)
    initial_count = snapshots.archive_snapshots(polls.where("poll_id < 30"), archive)
    incremental_count, rerun_count = assert_idempotent(
        lambda: snapshots.archive_snapshots(polls, archive), archive
    )
    assert rerun_count == 0
    assert (
        initial_count + incremental_count
        == archive.read().select("poll_id", "state_index").distinct().count()
    )


def test_refresh_scans_past_partitions_once(spark, filled, tmp_path):
    with rows_moved(spark) as metrics_before:
        refresh_dashboard(spark, filled.root, tmp_path, NOW)
    filled.history.append(create_history_df(spark, [created_ago(days=2)] * 1000))
    with rows_moved(spark) as metrics_after:
        refresh_dashboard(spark, filled.root, tmp_path, NOW)
    assert metrics_after["read"] - metrics_before["read"] == pytest.approx(1000, abs=20)


def test_refresh_overwrites_previous_panels(spark, awkward_dir, tmp_path):
    panels_before = refresh_dashboard(spark, awkward_dir, tmp_path, NOW)
    row_counts = {panel: table.read().count() for panel, table in panels_before.items()}
    panels_after = refresh_dashboard(
        spark, awkward_dir, tmp_path, NOW + timedelta(days=30)
    )

    assert all(row_counts.values())
    empty_counts = dict.fromkeys(["flight_path", "velocity_map", "airline_map"], 0)
    assert {
        panel: table.read().count() for panel, table in panels_after.items()
    } == row_counts | empty_counts
