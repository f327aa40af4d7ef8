"""Plans for the dashboard's panels and filter options."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightpulse.analytics import dashboard, saved_views
from flightpulse.functions.times import HOUR, MINUTE, SECOND
from flightpulse.jobs.panels import refresh_dashboard, refresh_views
from flightpulse.plans.defaults import NOW, SELECTED_AIRLINES
from flightpulse.session import new_scratch_path
from flightpulse.settings import MAP_RANGE, PATH_RANGE
from flightpulse.sources.dataset import load, load_history


def flight_path(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    airlines: dashboard.Selection = SELECTED_AIRLINES,
    callsigns: dashboard.Selection = None,
    time_range: timedelta = PATH_RANGE,
) -> DataFrame:
    """Return recent points for the selected airlines and callsigns, in time order."""
    logs = load_history(spark, data_dir, now - time_range, now)
    return dashboard.flight_path(logs, now, airlines, callsigns, time_range)


def saved_view_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path panel's points for every saved view."""
    return saved_views.saved_view_paths(
        load(spark, data_dir, "flight_logs"), load(spark, data_dir, "dashboard_views")
    )


def velocity_map(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    time_range: timedelta = MAP_RANGE,
) -> DataFrame:
    """Return recently seen aircraft with their velocity bands."""
    return dashboard.velocity_map(
        load(spark, data_dir, "active_flights"), now, time_range
    )


def airline_map(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    time_range: timedelta = MAP_RANGE,
) -> DataFrame:
    """Return aircraft seen recently in UTC or local time, with their carrier classes."""
    state, classes = (
        load(spark, data_dir, name) for name in ("active_flights", "carrier_classes")
    )
    return dashboard.airline_map(state, classes, now, time_range)


def status_by_airline(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Summarise active aircraft per airline and carrier class."""
    return dashboard.summarise_status_by_airline(
        load(spark, data_dir, "active_flights"),
        load(spark, data_dir, "carrier_classes"),
        now,
    )


def status_by_velocity(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Summarise active aircraft per velocity band."""
    return dashboard.summarise_status_by_velocity(
        load(spark, data_dir, "active_flights"), now
    )


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored report count and mean altitude per day."""
    return dashboard.get_daily_series(load(spark, data_dir, "daily_stats"))


def hourly_volume(
    spark: SparkSession, data_dir: str, grain: timedelta = HOUR
) -> DataFrame:
    """Count history rows per hour or other time grain, newest first."""
    return dashboard.hourly_volume(load(spark, data_dir, "flight_logs"), grain)


def airline_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted labels for the airline filter."""
    return dashboard.get_airline_options(load(spark, data_dir, "flight_logs"))


def callsign_options(
    spark: SparkSession,
    data_dir: str,
    airlines: dashboard.Selection = SELECTED_AIRLINES,
) -> DataFrame:
    """Return the sorted callsigns of the selected airlines."""
    return dashboard.get_callsign_options(
        load(spark, data_dir, "flight_logs"), airlines
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    airlines: dashboard.Selection = None,
    callsigns: dashboard.Selection = None,
    time_range: timedelta | None = None,
    grain: timedelta = HOUR,
) -> DataFrame:
    """Write every panel's data and return the number of rows written per panel."""
    output_dir = new_scratch_path(spark, "dashboard")
    tables = refresh_dashboard(
        spark, data_dir, output_dir, now, airlines, callsigns, time_range, grain
    )
    counts = (
        table.read().agg(F.lit(panel).alias("panel"), F.count("*").alias("row_count"))
        for panel, table in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def dashboard_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every saved view's panels and the volume by hour and minute; count rows per label."""
    views = load(spark, data_dir, "dashboard_views")
    output_dir = new_scratch_path(spark, "views")
    tables = refresh_views(views, data_dir, output_dir, [HOUR, MINUTE])
    is_hourly = F.col("grain_seconds") == HOUR // SECOND
    volume = tables["volume"].read()
    volume_counts = volume.select(
        F.lit(None).cast("long").alias("view_id"),
        F.when(is_hourly, "volume_hour").otherwise("volume_minute").alias("panel"),
        F.substring_index(F.col("period_start").cast("string"), ":", 2).alias("label"),
        F.col("reports").alias("row_count"),
    )
    view_counts = (
        tables[panel]
        .read()
        .groupBy("view_id", F.lit(panel).alias("panel"), label.alias("label"))
        .agg(count_expr.alias("row_count"))
        for panel, label, count_expr in (
            ("flight_path", F.col("airline"), F.count("*")),
            ("callsigns", F.col("callsign"), F.sum("reports")),
            ("velocity_map", F.lit(None).cast("string"), F.count("*")),
            ("airline_map", F.col("carrier_class"), F.count("*")),
        )
    )
    return reduce(DataFrame.unionByName, view_counts, volume_counts)
