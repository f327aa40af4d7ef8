"""End-to-end tests for the CLI commands."""

import pyarrow.parquet as pq
import pytest

from flightpulse.cli.main import main
from flightpulse.plans import sql
from flightpulse.plans.catalog import PLANS
from tests.compare import assert_same_result, assert_same_rows, run_sql
from tests.frames import created_ago, create_history_df, messages

NOW_ARG = "--now=2025-11-03T18:00+09:00"


@pytest.fixture
def run(warehouse, capsys):
    """Return a function that runs a CLI command against the warehouse and returns its stdout."""

    def run_command(command, *options):
        main([*command.split(" ", 1), warehouse.root, *options])
        return capsys.readouterr().out.strip()

    return run_command


@pytest.fixture
def topic(awkward_dir):
    return f"--messages={awkward_dir}/flight_messages.parquet"


@pytest.fixture
def lookups(awkward_dir):
    return f"--lookups={awkward_dir}"


@pytest.fixture
def expected(awkward_dir):
    return lambda plan: run_sql(awkward_dir, sql.statement(plan))


def test_plans_command_lists_every_plan_with_description(capsys):
    main(["plans"])
    descriptions = dict(
        line.split(None, 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(PLANS)


def test_end_to_end_from_snapshots_to_dashboard(run, warehouse, awkward_dir, expected):
    polls_arg = f"--polls={awkward_dir}/feed_snapshots.parquet"
    run("publish", polls_arg)
    run("tap")
    run("ingest", NOW_ARG)
    run("daily-stats", NOW_ARG)
    assert warehouse.daily.read().count() == 1
    run("process-polls", polls_arg, NOW_ARG)
    run("dashboard", NOW_ARG)

    panel_table = warehouse.table(
        "dashboard/total_flights", "summary_date date, total_flights bigint"
    )
    assert_same_result(
        panel_table.read(), expected("feed_to_daily_stats").select([0, 1])
    )
    assert (
        run("archive", polls_arg)
        == f"archived {expected('snapshot_archive').num_rows} states"
    )


def test_maintenance_commands_print_summaries(
    run, warehouse, awkward_dir, topic, lookups, expected
):
    def expected_row_count(plan):
        return expected(plan).num_rows

    run("import-tables", f"--export={awkward_dir}")
    expired_count = warehouse.state.read().count() - expected_row_count("active_expire")
    assert run("expire", NOW_ARG) == f"expired {expired_count} aircraft"
    assert (
        run("rebuild-state", NOW_ARG)
        == f"{expected_row_count('active_rebuild')} aircraft are active"
    )
    run("backfill", NOW_ARG)
    assert_same_result(warehouse.hourly.read(), expected("hourly_mart"))
    assert (
        run("relabel", lookups)
        == f"relabelled {expected_row_count('airline_relabel')} reports"
    )
    assert (
        run("replay", topic, lookups)
        == f"added {expected_row_count('replay_missed_reports')} reports"
    )
    assert run("compact") != run("compact") == "0 fewer files"
    assert run("remove-copies") != run("remove-copies") == "removed 0 copies"
    assert run("nightly", NOW_ARG) != run("delete-old", NOW_ARG) == "deleted 0 reports"
    assert "filled: " in run("fill-callsigns")
    assert run("correct-local-times").startswith("moved")
    assert "malformed: " in run("screen", topic)
    assert run("unused-folders") == ""


def test_watchdog_fails_only_when_data_is_stale(run, awkward_dir):
    run("import-tables", f"--export={awkward_dir}")
    run("watchdog", "--now=2025-11-03T08:35")
    with pytest.raises(SystemExit, match="no report since 2025-12-01 00:00:00"):
        run("watchdog", "--now=2025-12-01T00:10")


def test_query_and_sql_commands_read_from_warehouse(
    run, awkward_dir, expected, tmp_path
):
    run("import-tables", f"--export={awkward_dir}")
    airline_args = ["--airlines", "Velmoran Air", "T'ollo Air", "Unknown"]
    run("query flight_path", NOW_ARG, f"--output={tmp_path}/path", *airline_args)

    assert_same_result(pq.read_table(tmp_path / "path"), expected("flight_path"))
    assert "2025-11-01" in run("sql SELECT max(summary_date) FROM daily_stats")
    with pytest.raises(SystemExit, match="takes no --now"):
        run("query hourly_volume", NOW_ARG)


def test_dashboard_applies_time_range_grain_and_airline_filter(spark, run, warehouse):
    def read_panel(name, schema):
        return warehouse.table(f"dashboard/{name}", schema).read()

    timestamps = [
        created_ago(hours=6),
        created_ago(hours=6, seconds=1),
        created_ago(hours=1),
    ]
    rows = [
        {"airline": "Korean Air", "callsign": "KAL1"} | timestamp
        for timestamp in timestamps
    ]
    warehouse.history.append(
        create_history_df(spark, [*rows, {"airline": "Z"} | timestamps[0]])
    )
    run("rebuild-state", NOW_ARG)
    run(
        "dashboard",
        NOW_ARG,
        "--time-range=6h",
        "--grain=1d",
        "--airlines",
        "Korean Air",
    )

    path_df = read_panel("flight_path", "report_time timestamp_ntz")
    assert_same_rows(path_df, [timestamps[0].values(), timestamps[2].values()])
    assert_same_rows(read_panel("hourly_volume", "reports bigint"), [(4,)])
    assert_same_rows(
        read_panel("airlines", "airline string"), [("Korean Air",), ("Z",)]
    )
    assert_same_rows(read_panel("callsigns", "callsign string"), [("KAL1",)])
    assert_same_rows(
        read_panel("airline_map", "carrier_class string"), [("Korean FCO",)]
    )
    assert "KAL1" not in run("query velocity_map", NOW_ARG)
    assert "KAL1" in run("query velocity_map", NOW_ARG, "--time-range=60m")


def test_any_table_can_be_compacted_by_name(spark, run, warehouse):
    for _ in range(2):
        warehouse.topic.publish(messages(spark, ["broken"]))
        run("stream live_quarantine")
    assert run("compact", "--tables", "flight_logs") == "0 fewer files"
    assert run("compact", "--tables", "live_quarantine") == "1 fewer files"
    with pytest.raises(SystemExit, match="no table absent"):
        run("compact", "--tables", "absent")


def test_view_applies_time_range_and_filters_and_overwrites_previous_view(
    spark, run, warehouse
):
    def read_panel(name, schema):
        return warehouse.table(f"view/{name}", schema).read()

    base_row = {"icao24": "b2", "airline": "Korean Air", "callsign": "KAL1"}
    rows = [
        base_row | created_ago(hours=1),
        base_row | created_ago(hours=11),
        base_row | {"callsign": None},
        {"airline": "Z"},
    ]
    warehouse.history.append(create_history_df(spark, rows))
    run("rebuild-state", NOW_ARG)
    time_range_args = ["--time-from=2025-11-02T23:00", "--time-to=2025-11-03T09:00"]
    run("view", *time_range_args)
    assert_same_rows(read_panel("flight_path", "id bigint"), [(0,), (3,)])

    run(
        "view", *time_range_args, "--grain=1d", "--airlines", "Korean Air", "Korean Air"
    )
    assert_same_rows(read_panel("flight_path", "id bigint"), [(0,)])
    assert_same_rows(
        read_panel("callsigns", "callsign string, reports long"),
        [("KAL1", 2), (None, 1)],
    )
    assert_same_rows(
        read_panel("volume", "grain_seconds long, reports long"),
        [(86400, 1), (86400, 3)],
    )
    assert_same_rows(
        read_panel("airline_map", "frame string, carrier_class string"),
        [
            (frame, carrier_class)
            for frame in "AB"
            for carrier_class in ("Korean FCO", "Z")
        ],
    )


def test_saved_views_command_writes_flight_paths(run, warehouse, awkward_dir, expected):
    run("import-tables", f"--export={awkward_dir}")
    run("saved-views", f"--lookups={awkward_dir}")
    points_df = warehouse.table(
        "saved_views/flight_path", "view_id bigint, id bigint"
    ).read()
    assert_same_result(
        points_df, expected("saved_view_paths").select(["view_id", "id"])
    )
