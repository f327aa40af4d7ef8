"""CLI commands. Each function's name and first docstring line become the command name and help."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from flightpulse import schemas
from flightpulse.analytics.audits import CHECK_INTERVAL
from flightpulse.cli.options import (
    DATABASE_OPTIONS,
    TRIGGER_OPTIONS,
    LOOKUP_OPTIONS,
    NOW_OPTIONS,
    POLL_OPTIONS,
    TABLE_FOLDER_OPTIONS,
    TOPIC_OPTIONS,
    VIEW_OPTIONS,
    WAREHOUSE,
    Run,
    iso_time,
)
from flightpulse.functions.times import previous_day_bounds
from flightpulse.jobs import (
    compaction,
    end_to_end,
    export,
    panels,
    quarantine,
    repair,
    restore,
    retention,
    snapshots,
    state,
    statistics,
)
from flightpulse.plans.catalog import PLANS, get_docstring_summary
from flightpulse.session import new_scratch_path
from flightpulse.settings import STATE_TTL
from flightpulse.sources.database_tables import DatabaseTables
from flightpulse.sources.dataset import register_views
from flightpulse.sources.files import stream_parquet
from flightpulse.sources.table import Table
from flightpulse.streaming.aircraft import (
    BoxCrossingsJob,
    LastKnownStateJob,
    PresenceSessionsJob,
)
from flightpulse.streaming.arrivals import ArrivalRateJob
from flightpulse.streaming.database_ingest import DatabaseIngest
from flightpulse.streaming.dedup import WatermarkDedupJob, TableDedupJob
from flightpulse.streaming.ingest import Ingest, labelled_reports
from flightpulse.streaming.job import StreamJob, run_with_restarts
from flightpulse.streaming.relay import SnapshotRelayJob
from flightpulse.streaming.screening import QuarantineJob
from flightpulse.streaming.tap import stream_to_console
from flightpulse.streaming.traffic import (
    AirlineStatusJob,
    BoxTrafficJob,
    HourlyMartJob,
    HourlyVolumeJob,
)

Command = Callable[[Run], None]

# Registry mapping each command to its argument definitions.
COMMANDS: dict[Command, dict[str, dict]] = {}

# Jobs available to the ``stream`` command, each with the lookup tables it requires.
_STREAM_JOBS = {
    job_class.name: (job_class, lookup_names)
    for job_class, *lookup_names in (
        (QuarantineJob,),
        (TableDedupJob,),
        (WatermarkDedupJob,),
        (ArrivalRateJob,),
        (HourlyVolumeJob,),
        (HourlyMartJob, "airline_codes"),
        (AirlineStatusJob, "airline_codes"),
        (BoxTrafficJob, "watch_boxes"),
        (LastKnownStateJob,),
        (PresenceSessionsJob,),
        (BoxCrossingsJob,),
    )
}

_PLAN_PARAMETERS = {
    **NOW_OPTIONS,
    **VIEW_OPTIONS,
    "--since": {"type": iso_time, "help": "where the feed checks start"},
    "--training-end": {"type": iso_time, "help": "models learn from what came before"},
    "--day": {"type": iso_time, "help": "the day to forecast"},
}

_TIME_RANGE_OPTIONS = {
    "--time-from": {
        "type": iso_time,
        "required": True,
        "help": "the first moment to show",
    },
    "--time-to": {
        "type": iso_time,
        "required": True,
        "help": "the last moment to show",
    },
}

_VIEW_CONTROL_OPTIONS = {
    name: VIEW_OPTIONS[name] for name in ("--grain", "--airlines", "--callsigns")
}

_TABLE_SELECTION_OPTIONS = {
    "--tables": {"nargs": "+", "help": "only these of the warehouse's tables"}
}

_OUTPUT_OPTIONS = {"--output": {"help": "write the result to this new Parquet folder"}}


def command(*option_groups: dict[str, dict]) -> Callable[[Command], Command]:
    def register(function: Command) -> Command:
        COMMANDS[function] = {
            name: group[name] for group in option_groups for name in group
        }
        return function

    return register


@command(WAREHOUSE, POLL_OPTIONS, TOPIC_OPTIONS, TRIGGER_OPTIONS)
def publish(run: Run) -> None:
    """Publish one message per aircraft of each newly archived snapshot."""
    polls = stream_parquet(run.spark, schemas.POLLS_SCHEMA, run.options.polls)
    _run_stream(run, SnapshotRelayJob(run.warehouse, run.topic), polls)


@command(
    WAREHOUSE,
    TOPIC_OPTIONS,
    DATABASE_OPTIONS,
    LOOKUP_OPTIONS,
    TRIGGER_OPTIONS,
    NOW_OPTIONS,
)
def ingest(run: Run) -> None:
    """Stream the topic into the history and the current state."""
    airline_codes = run.lookup("airline_codes")
    now = run.options.now
    if run.database:
        job = DatabaseIngest(
            run.warehouse, DatabaseTables(run.database), airline_codes, now
        )
    else:
        job = Ingest(run.warehouse, airline_codes, now)
    _run_stream(run, job, run.topic.stream())


@command(
    {"job": {"choices": _STREAM_JOBS}},
    WAREHOUSE,
    TOPIC_OPTIONS,
    LOOKUP_OPTIONS,
    TRIGGER_OPTIONS,
)
def stream(run: Run) -> None:
    """Run a streaming job that updates a derived table from the topic."""
    job_class, lookup_names = _STREAM_JOBS[run.options.job]
    _run_stream(
        run,
        job_class(run.warehouse, *map(run.lookup, lookup_names)),
        run.topic.stream(),
    )


@command(WAREHOUSE, TOPIC_OPTIONS, TRIGGER_OPTIONS)
def tap(run: Run) -> None:
    """Print the first messages of each micro-batch from the topic."""
    checkpoint_path = new_scratch_path(run.spark, "tap")
    stream_to_console(
        run.topic.stream(), checkpoint_path, run.options.every
    ).awaitTermination()


@command(WAREHOUSE, POLL_OPTIONS, LOOKUP_OPTIONS, NOW_OPTIONS)
def process_polls(run: Run) -> None:
    """Process snapshots end to end: topic, history, current state and daily stats."""
    end_to_end.process_polls(
        run.polls, run.warehouse, run.lookup("airline_codes"), run.now
    )


@command(WAREHOUSE, POLL_OPTIONS)
def archive(run: Run) -> None:
    """Archive the snapshots' aircraft states with all their fields."""
    num_archived = snapshots.archive_snapshots(
        run.polls, snapshots.get_archive_table(run.warehouse)
    )
    print(f"archived {num_archived} states")


@command(WAREHOUSE, TOPIC_OPTIONS)
def screen(run: Run) -> None:
    """Validate the topic's messages and quarantine the invalid ones."""
    counts = quarantine.validate_messages(run.topic.read(), run.warehouse).counts
    for status, count in sorted(counts.items()):
        print(f"{status}: {count}")


@command(WAREHOUSE, DATABASE_OPTIONS, NOW_OPTIONS)
def nightly(run: Run) -> None:
    """Compute yesterday's stats before deleting old history."""
    if run.database:
        deleted_per_day = retention.nightly_database_maintenance(run.database, run.now)
    else:
        deleted_per_day = retention.nightly_maintenance(
            run.warehouse.history, run.warehouse.daily, run.now
        )
    print(f"deleted {sum(deleted_per_day.values())} reports")


@command(WAREHOUSE, DATABASE_OPTIONS, NOW_OPTIONS)
def export_history(run: Run) -> None:
    """Archive a database's new history rows by day before deleting its old rows."""
    if not run.database:
        raise SystemExit("export-history needs --jdbc-url")
    result = export.export_history(
        run.database, export.history_archive(run.warehouse), run.now
    )
    print(f"exported {result.exported} reports and deleted {result.deleted}")


@command(WAREHOUSE, NOW_OPTIONS)
def daily_stats(run: Run) -> None:
    """Upsert yesterday's daily stats, hourly stats and aircraft sketches."""
    logs = run.warehouse.history.read_range(*previous_day_bounds(run.now))
    statistics.summarise_yesterday(logs, run.warehouse.daily, run.now)
    statistics.summarise_hours(logs, run.warehouse.hourly, run.now)
    statistics.store_aircraft_sketches(logs, statistics.get_sketch_table(run.warehouse))


@command(WAREHOUSE, NOW_OPTIONS)
def backfill(run: Run) -> None:
    """Recompute the daily and hourly stats from all retained history."""
    logs = run.warehouse.history.read()
    statistics.backfill_days(logs, run.warehouse.daily, run.now)
    statistics.summarise_hours(logs, run.warehouse.hourly, run.now)


@command(WAREHOUSE, NOW_OPTIONS)
def delete_old(run: Run) -> None:
    """Delete history rows that are more than three days old."""
    deleted_per_day = retention.delete_old_rows(run.warehouse.history, run.now)
    print(f"deleted {sum(deleted_per_day.values())} reports")


@command(WAREHOUSE, NOW_OPTIONS)
def expire(run: Run) -> None:
    """Remove idle aircraft from the current state."""
    print(f"expired {state.expire_idle(run.warehouse.state, run.now)} aircraft")


@command(WAREHOUSE, NOW_OPTIONS)
def rebuild_state(run: Run) -> None:
    """Rebuild the current state from the history."""
    logs = run.warehouse.history.read_range(run.now - STATE_TTL, run.now)
    print(
        f"{state.rebuild_state(run.warehouse.state, logs, run.now)} aircraft are active"
    )


@command(WAREHOUSE, _TABLE_SELECTION_OPTIONS)
def compact(run: Run) -> None:
    """Compact small files and partial results in the history and streaming tables."""
    partitioned_tables = (
        table for table in _get_selected_tables(run) if table.partitioning
    )
    print(f"{sum(map(compaction.compact, partitioned_tables))} fewer files")


@command(WAREHOUSE)
def remove_copies(run: Run) -> None:
    """Remove duplicate reports from the history."""
    print(f"removed {repair.deduplicate_history(run.warehouse.history)} copies")


@command(WAREHOUSE, LOOKUP_OPTIONS)
def relabel(run: Run) -> None:
    """Apply the current airline codes to the history."""
    changes = repair.relabel_airlines(
        run.warehouse.history, run.lookup("airline_codes")
    )
    print(f"relabelled {changes.count()} reports")


@command(WAREHOUSE)
def fill_callsigns(run: Run) -> None:
    """Fill in the callsign and airline of reports without a callsign from their flight."""
    outcome_counts = (
        repair.fill_callsigns(run.warehouse.history).groupBy("outcome").count()
    )
    for outcome, count in sorted(outcome_counts.collect()):
        print(f"{outcome}: {count}")


@command(WAREHOUSE)
def correct_local_times(run: Run) -> None:
    """Convert report timestamps that were stored in local time to UTC."""
    print(f"moved {repair.correct_local_times(run.warehouse.history).count()} reports")


@command(WAREHOUSE, TOPIC_OPTIONS, LOOKUP_OPTIONS)
def replay(run: Run) -> None:
    """Replay the topic and append the reports that are missing from the history."""
    reports = labelled_reports(run.topic.read(), run.lookup("airline_codes"))
    print(
        f"added {repair.append_missing_reports(run.warehouse.history, reports).count()} reports"
    )


@command(
    WAREHOUSE, {"--export": {"required": True, "help": "folder of exported tables"}}
)
def import_tables(run: Run) -> None:
    """Overwrite the history, current state and daily stats with exported tables."""
    restore.restore(run.warehouse, run.options.export, *restore.RESTORABLE_TABLES)


@command(WAREHOUSE, _TABLE_SELECTION_OPTIONS)
def unused_folders(run: Run) -> None:
    """List the data folders that are no longer in use. Nothing is deleted."""
    for table in _get_selected_tables(run):
        for folder in table.unused_folders():
            print(folder)


@command(WAREHOUSE, NOW_OPTIONS)
def watchdog(run: Run) -> None:
    """Fail if the history has no report from the last ten minutes."""
    if run.warehouse.history.read_range(run.now - CHECK_INTERVAL, run.now).isEmpty():
        raise SystemExit(f"no report since {run.now - CHECK_INTERVAL}")


@command(WAREHOUSE, NOW_OPTIONS, VIEW_OPTIONS)
def dashboard(run: Run) -> None:
    """Write the data of every dashboard panel to the warehouse."""
    root = run.warehouse.root
    panels.refresh_dashboard(
        run.spark, root, f"{root}/dashboard", run.now, **run.given(VIEW_OPTIONS)
    )


@command(WAREHOUSE, LOOKUP_OPTIONS)
def saved_views(run: Run) -> None:
    """Write the panels of every saved view to the warehouse."""
    root = run.warehouse.root
    panels.refresh_views(run.lookup("dashboard_views"), root, f"{root}/saved_views")


@command(WAREHOUSE, _TIME_RANGE_OPTIONS, _VIEW_CONTROL_OPTIONS)
def view(run: Run) -> None:
    """Write the panels for one time range, grain and selection to the warehouse."""
    root = run.warehouse.root
    panels.refresh_view(
        run.spark,
        root,
        f"{root}/view",
        **run.given(_TIME_RANGE_OPTIONS | _VIEW_CONTROL_OPTIONS),
    )


@command()
def plans(_: Run) -> None:
    """List the plans available to the query command."""
    width = max(map(len, PLANS))
    for name, plan in PLANS.items():
        print(f"{name:{width}}  {get_docstring_summary(plan)}")


@command(
    {"plan": {"choices": PLANS, "metavar": "PLAN"}},
    TABLE_FOLDER_OPTIONS,
    _PLAN_PARAMETERS,
    _OUTPUT_OPTIONS,
)
def query(run: Run) -> None:
    """Run a read-only plan over the folder's tables."""
    plan = PLANS[run.options.plan]
    plan_kwargs = run.given(_PLAN_PARAMETERS)
    for name in plan_kwargs:
        if name not in inspect.signature(plan).parameters:
            raise SystemExit(f"{run.options.plan} takes no --{name.replace('_', '-')}")
    _write_or_show(run, plan(run.spark, run.options.folder, **plan_kwargs))


@command({"statement": {"metavar": "STATEMENT"}}, TABLE_FOLDER_OPTIONS, _OUTPUT_OPTIONS)
def sql(run: Run) -> None:
    """Run a Spark SQL statement over the folder's tables."""
    register_views(run.spark, run.options.folder)
    _write_or_show(run, run.spark.sql(run.options.statement))


def _get_selected_tables(run: Run) -> list[Table]:
    """Return the tables named by ``--tables``, defaulting to all tables that the commands write."""
    warehouse = run.warehouse
    jobs = [
        job_class(warehouse, *(None for _ in lookup_names))
        for job_class, lookup_names in _STREAM_JOBS.values()
    ]
    tables = [
        warehouse.history,
        warehouse.state,
        warehouse.daily,
        warehouse.hourly,
        snapshots.get_archive_table(warehouse),
    ]
    tables += [
        export.history_archive(warehouse),
        *(table for job in jobs for table in job.tables()),
    ]
    tables_by_name = {table.path.rpartition("/")[2]: table for table in tables}
    if unknown_names := set(run.options.tables or ()) - tables_by_name.keys():
        raise SystemExit(
            f"no table {min(unknown_names)}; choose from {', '.join(tables_by_name)}"
        )
    return [tables_by_name[name] for name in run.options.tables or tables_by_name]


def _run_stream(run: Run, job: StreamJob, source: DataFrame) -> None:
    run_with_restarts(lambda: job.start(source, run.options.every))


def _write_or_show(run: Run, result: DataFrame) -> None:
    if run.options.output:
        result.write.parquet(run.options.output)
    else:
        result.show(truncate=60)
