"""Compute the dashboard panels for all saved views in one pass over each table.

A view has an inclusive time range and lists of airlines and callsigns, a null list meaning "All".
Null or reversed bounds and null values match nothing. Ranges are exploded into days and lists into
rows, so all matching uses equi-joins and a long list costs no more per row than a short one.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.geo import has_position
from flightpulse.functions.measures import velocity_band
from flightpulse.functions.times import DAY, period_number
from flightpulse.operators.airlines import with_carrier_class
from flightpulse.operators.joins import broadcast_if_small, join_null_safe
from flightpulse.operators.ordered import with_row_number
from flightpulse.schemas import REPORT_COLUMNS
from flightpulse.session import materialize
from flightpulse.settings import LOCAL_TIME_OFFSET

_POINT_COLUMNS = ("id", "created_at", "airline", "callsign", "icao24", "lat", "lon")


def get_path_points(logs: DataFrame, views: DataFrame) -> DataFrame:
    """Return, per view, the history rows that match its time range, airlines and callsigns."""
    return (
        _join_views_by_time_range(
            logs.dropna(subset=["airline", "callsign"]), views, "created_at"
        )
        .transform(_filter_by_selection, views, "airline")
        .transform(_filter_by_selection, views, "callsign")
        .select("view_id", *logs.columns)
    )


def saved_view_paths(logs: DataFrame, views: DataFrame) -> DataFrame:
    """Number the rows from ``get_path_points`` in time order within each view."""
    points_df = materialize(get_path_points(logs.select(*_POINT_COLUMNS), views))
    numbered_df = with_row_number(
        points_df, ["view_id"], ["created_at", "id"], "point_no"
    )
    return numbered_df.select("view_id", "point_no", *_POINT_COLUMNS)


def build_velocity_maps(state: DataFrame, views: DataFrame) -> DataFrame:
    """Return the located aircraft last updated in each view's range, ignoring its selections."""
    return _get_visible_aircraft_by_view(state, views).withColumn(
        "band", velocity_band()
    )


def build_airline_maps(
    state: DataFrame,
    carrier_classes: DataFrame,
    views: DataFrame,
    local_offset: timedelta = LOCAL_TIME_OFFSET,
) -> DataFrame:
    """Return each view's aircraft with their carrier class: frame A in UTC, B in local time."""
    local_bounds = {
        name: F.col(name) + F.lit(local_offset) for name in ("time_from", "time_to")
    }
    utc_df = _get_visible_aircraft_by_view(state, views).withColumn("frame", F.lit("A"))
    local_df = _get_visible_aircraft_by_view(
        state, views.withColumns(local_bounds)
    ).withColumn("frame", F.lit("B"))
    return with_carrier_class(utc_df.unionByName(local_df), carrier_classes)


def build_callsign_lists(label_counts: DataFrame, views: DataFrame) -> DataFrame:
    """Return the callsigns of each view's airlines, including null, with all-time report counts.

    ``label_counts`` holds the number of ``reports`` per airline and callsign.
    """
    airline_or_wildcard = F.explode(F.array("airline", F.lit(None)))
    choices_df = label_counts.dropna(subset="airline").withColumn(
        "choice", airline_or_wildcard
    )
    return (
        join_null_safe(choices_df, _explode_selections(views, "airline"), ["choice"])
        .groupBy("view_id", "callsign")
        .agg(F.sum("reports").alias("reports"))
    )


def _get_visible_aircraft_by_view(state: DataFrame, views: DataFrame) -> DataFrame:
    visible_df = _join_views_by_time_range(
        state.where(has_position()), views, "updated_at"
    )
    return visible_df.select("view_id", *REPORT_COLUMNS, "updated_at")


def _join_views_by_time_range(
    rows: DataFrame, views: DataFrame, time_col: str
) -> DataFrame:
    """Join each row to every view whose time range contains its ``time_col`` value."""
    days = F.sequence(period_number("time_from", DAY), period_number("time_to", DAY))
    view_days_df = views.where(F.col("time_from") <= F.col("time_to")).select(
        "view_id",
        "time_from",
        "time_to",
        F.isnull("airlines").alias("any_airline"),
        F.isnull("callsigns").alias("any_callsign"),
        F.explode(days).alias("day"),
    )
    return (
        rows.withColumn("day", period_number(time_col, DAY))
        .join(broadcast_if_small(view_days_df), "day")
        .where(F.col(time_col).between(F.col("time_from"), F.col("time_to")))
    )


def _explode_selections(views: DataFrame, column: str) -> DataFrame:
    """Return one row per view and distinct selected value. A null ``choice`` means "All"."""
    selected_values = F.array_distinct(F.array_compact(f"{column}s"))
    choice = F.explode(F.coalesce(selected_values, F.array(F.lit(None).cast("string"))))
    return broadcast_if_small(views.select("view_id", choice.alias("choice")))


def _filter_by_selection(rows: DataFrame, views: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose view selects their ``column`` value or "All"."""
    keyed_df = rows.withColumn("choice", F.when(~F.col(f"any_{column}"), F.col(column)))
    return join_null_safe(
        keyed_df, _explode_selections(views, column), ["view_id", "choice"], "left_semi"
    )
