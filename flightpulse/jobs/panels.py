"""Materialise the dashboard panel tables for a point in time or for a set of views."""

import math
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightpulse.analytics import dashboard, saved_views
from flightpulse.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    valid_timestamp_or_null,
    timestamp_lit,
)
from flightpulse.session import run_concurrently
from flightpulse.settings import MAP_RANGE, PATH_RANGE
from flightpulse.sources.dataset import load, load_history
from flightpulse.sources.table import Table


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    now: datetime,
    airlines: dashboard.Selection = None,
    callsigns: dashboard.Selection = None,
    time_range: timedelta | None = None,
    grain: timedelta = HOUR,
) -> dict[str, Table]:
    """Overwrite each panel's table under ``folder`` using data from a warehouse or an export.

    ``time_range`` overrides the default ranges of the path panel and the maps. The history is
    scanned once in full and once for the path panel's date range. Panels are written concurrently,
    and each table is replaced atomically.
    """
    path_range = time_range or PATH_RANGE
    map_range = time_range or MAP_RANGE
    table_names = ("flight_logs", "active_flights", "daily_stats", "carrier_classes")
    logs_df, state_df, daily_stats_df, classes_df = (
        load(spark, data_dir, name) for name in table_names
    )
    recent_df = load_history(spark, data_dir, now - path_range, now)
    volume_df, label_counts_df = dashboard.compute_volume_and_label_counts(
        logs_df, grain
    )
    panel_builders = {
        "flight_path": lambda: dashboard.flight_path(
            recent_df, now, airlines, callsigns, path_range
        ),
        "velocity_map": lambda: dashboard.velocity_map(state_df, now, map_range),
        "airline_map": lambda: dashboard.airline_map(
            state_df, classes_df, now, map_range
        ),
        "total_flights": lambda: dashboard.get_daily_series(daily_stats_df).drop(
            "avg_altitude"
        ),
        "avg_altitude": lambda: dashboard.get_daily_series(daily_stats_df).drop(
            "total_flights"
        ),
        "hourly_volume": lambda: volume_df,
        "airlines": lambda: dashboard.get_airline_options(label_counts_df),
        "callsigns": lambda: dashboard.get_callsign_options(label_counts_df, airlines),
    }
    return _write_panels(spark, folder, panel_builders)


def refresh_views(
    views_df: DataFrame,
    data_dir: str,
    folder: str,
    grains: Sequence[timedelta] = (HOUR, MINUTE),
) -> dict[str, Table]:
    """Overwrite the tables under ``folder`` with every view's path, maps and callsign list.

    All views share the ``volume`` table, which holds history row counts per period at each of the
    ``grains``. Regardless of the number of views and grains, the history is scanned once in full
    and once from the earliest view start to the latest view end.
    """
    spark = views_df.sparkSession
    table_names = ("flight_logs", "active_flights", "carrier_classes")
    logs_df, state_df, classes_df = (
        load(spark, data_dir, name) for name in table_names
    )
    start, end = views_df.agg(
        valid_timestamp_or_null(F.min("time_from")),
        valid_timestamp_or_null(F.max("time_to")),
    ).first()
    in_range_df = load_history(
        spark, data_dir, start or datetime.min, end or datetime.max
    )
    common_grain = math.gcd(*(grain // SECOND for grain in grains)) * SECOND
    volume_df, label_counts_df = dashboard.compute_volume_and_label_counts(
        logs_df, common_grain
    )
    rollup_dfs = [_roll_up_volume(volume_df, grain) for grain in set(grains)]
    panel_builders = {
        "flight_path": lambda: saved_views.get_path_points(in_range_df, views_df),
        "velocity_map": lambda: saved_views.build_velocity_maps(state_df, views_df),
        "airline_map": lambda: saved_views.build_airline_maps(
            state_df, classes_df, views_df
        ),
        "callsigns": lambda: saved_views.build_callsign_lists(
            label_counts_df, views_df
        ),
        "volume": lambda: reduce(DataFrame.unionByName, rollup_dfs),
    }
    return _write_panels(spark, folder, panel_builders)


def refresh_view(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    time_from: datetime,
    time_to: datetime,
    grain: timedelta = HOUR,
    airlines: dashboard.Selection = None,
    callsigns: dashboard.Selection = None,
) -> dict[str, Table]:
    """Run ``refresh_views`` for a single ad hoc view, with ``view_id`` 0."""
    filter_cols = (
        F.lit(None if values is None else list(values))
        .cast("array<string>")
        .alias(name)
        for name, values in (("airlines", airlines), ("callsigns", callsigns))
    )
    time_bounds = timestamp_lit(time_from).alias("time_from"), timestamp_lit(
        time_to
    ).alias("time_to")
    view_df = spark.range(1).select(
        F.col("id").alias("view_id"), *time_bounds, *filter_cols
    )
    return refresh_views(view_df, data_dir, folder, [grain])


def _roll_up_volume(volume_df: DataFrame, grain: timedelta) -> DataFrame:
    return volume_df.groupBy(
        F.lit(grain // SECOND).cast("long").alias("grain_seconds"),
        floor_time("hour_start", grain).alias("period_start"),
    ).agg(F.sum("reports").alias("reports"))


def _write_panels(
    spark: SparkSession, folder: str, panel_builders: dict[str, Callable[[], DataFrame]]
) -> dict[str, Table]:
    def write_panel(panel: str) -> Table:
        df = panel_builders[panel]()
        table = Table(spark, f"{folder}/{panel}", df.schema.toNullable())
        table.overwrite(df)
        return table

    tables = run_concurrently(
        spark, *(partial(write_panel, panel) for panel in panel_builders)
    )
    return dict(zip(panel_builders, tables, strict=True))
