"""Queries for the dashboard's panels and filter options.

An airline or callsign selection is a list, or ``None`` for "All". Null values never match.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.functions.geo import has_position
from flightpulse.functions.measures import velocity_band
from flightpulse.functions.times import HOUR, floor_time, is_between
from flightpulse.operators.airlines import with_carrier_class
from flightpulse.operators.current_state import drop_expired
from flightpulse.operators.ordered import with_row_number
from flightpulse.session import materialize
from flightpulse.settings import LOCAL_TIME_OFFSET, MAP_RANGE, PATH_RANGE

Selection = Sequence[str] | None

_MEASUREMENTS = ("lat", "lon", "velocity", "altitude")


def _matches_selection(column: str, selection: Selection) -> Column:
    return (
        F.col(column).isNotNull()
        if selection is None
        else F.col(column).isin(list(selection))
    )


def flight_path(
    logs: DataFrame,
    now: datetime,
    airlines: Selection = None,
    callsigns: Selection = None,
    time_range: timedelta = PATH_RANGE,
) -> DataFrame:
    """Return recent reports for the selected airlines and callsigns, oldest first.

    Ties are broken by id, so the sort can spread a skewed timestamp across several tasks.
    """
    return (
        logs.where(is_between("created_at", now - time_range, now))
        .where(
            _matches_selection("airline", airlines)
            & _matches_selection("callsign", callsigns)
        )
        # A global sort reads its input twice; rebalance first to avoid a second history scan.
        .hint("rebalance")
        .orderBy("created_at", "id")
        .withColumnRenamed("created_at", "report_time")
        .select("report_time", "airline", "callsign", "icao24", *_MEASUREMENTS)
    )


def get_visible_aircraft(
    state: DataFrame, now: datetime, time_range: timedelta = MAP_RANGE
) -> DataFrame:
    """Return aircraft that have a position and were updated within ``time_range`` before ``now``."""
    return (
        state.where(has_position() & is_between("updated_at", now - time_range, now))
        .withColumnRenamed("updated_at", "report_time")
        .select("icao24", "report_time", "callsign", "airline", *_MEASUREMENTS)
    )


def velocity_map(
    state: DataFrame, now: datetime, time_range: timedelta = MAP_RANGE
) -> DataFrame:
    """Return the visible aircraft with their velocity band."""
    return get_visible_aircraft(state, now, time_range).withColumn(
        "band", velocity_band()
    )


def build_airline_frames(
    state: DataFrame,
    now: datetime,
    time_range: timedelta = MAP_RANGE,
    local_offset: timedelta = LOCAL_TIME_OFFSET,
) -> DataFrame:
    """Return visible aircraft with UTC timestamps as frame A and local timestamps as frame B."""
    utc_frame, local_time_frame = (
        get_visible_aircraft(state, as_of, time_range).select(
            F.lit(frame).alias("frame"), "*"
        )
        for frame, as_of in (("A", now), ("B", now + local_offset))
    )
    return utc_frame.unionByName(local_time_frame)


def airline_map(
    state: DataFrame,
    carrier_classes: DataFrame,
    now: datetime,
    time_range: timedelta = MAP_RANGE,
) -> DataFrame:
    """Return both airline map frames with the carrier class used to colour the markers."""
    return with_carrier_class(
        build_airline_frames(state, now, time_range), carrier_classes
    ).select(
        "frame",
        "icao24",
        "report_time",
        "callsign",
        "airline",
        "carrier_class",
        *_MEASUREMENTS
    )


def summarise_status_by_airline(
    state: DataFrame, carrier_classes: DataFrame, now: datetime
) -> DataFrame:
    """Return the unexpired aircraft count, mean velocity and carrier class total per airline."""
    airline_stats = (
        drop_expired(state, now)
        .groupBy("airline")
        .agg(F.count("*").alias("aircraft"), F.avg("velocity").alias("avg_velocity"))
    )
    class_total = F.sum("aircraft").over(Window.partitionBy("carrier_class"))
    return with_carrier_class(airline_stats, carrier_classes).select(
        "airline",
        "carrier_class",
        "aircraft",
        "avg_velocity",
        class_total.alias("class_aircraft"),
    )


def summarise_status_by_velocity(state: DataFrame, now: datetime) -> DataFrame:
    """Return the count, share and mean altitude of unexpired aircraft per velocity band."""
    band_stats = (
        drop_expired(state, now)
        .groupBy(velocity_band().alias("band"))
        .agg(F.count("*").alias("aircraft"), F.avg("altitude").alias("avg_altitude"))
    )
    # An unpartitioned window is safe: it has one row per band.
    share = F.col("aircraft") / F.sum("aircraft").over(Window.partitionBy())
    return band_stats.select("band", "aircraft", share.alias("share"), "avg_altitude")


def get_daily_series(daily_stats: DataFrame) -> DataFrame:
    """Return the stored report count and mean altitude per day."""
    return daily_stats.select("summary_date", "total_flights", "avg_altitude")


def hourly_volume(logs: DataFrame, grain: timedelta = HOUR) -> DataFrame:
    """Count history rows per ``grain`` (hourly by default), sorted newest first with nulls first."""
    return (
        logs.groupBy(floor_time("created_at", grain).alias("hour_start"))
        .agg(F.count("*").alias("reports"))
        .orderBy(F.desc_nulls_first("hour_start"))
    )


def compute_volume_and_label_counts(
    logs: DataFrame, grain: timedelta = HOUR
) -> tuple[DataFrame, DataFrame]:
    """Return the ``hourly_volume`` result and ``reports`` per airline and callsign in one scan."""
    volume_keys = ["hour_start"]
    label_keys = ["airline", "callsign"]
    counts = materialize(
        logs.withColumn("hour_start", floor_time("created_at", grain))
        .groupingSets([volume_keys, label_keys], *volume_keys, *label_keys)
        .agg(
            F.count("*").alias("reports"),
            (F.grouping("hour_start") == 0).alias("is_volume"),
        )
    )
    volume_counts = counts.where("is_volume").select(*volume_keys, "reports")
    label_counts = counts.where(~F.col("is_volume")).select(*label_keys, "reports")
    return volume_counts.orderBy(F.desc_nulls_first("hour_start")), label_counts


def get_airline_options(logs: DataFrame) -> DataFrame:
    """Return the airline filter options."""
    return _build_option_list(logs, "airline")


def get_callsign_options(logs: DataFrame, airlines: Selection = None) -> DataFrame:
    """Return the callsign filter options for the selected airlines."""
    return _build_option_list(
        logs.where(_matches_selection("airline", airlines)), "callsign"
    )


def _build_option_list(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values with their ``list_position`` in code point order, nulls last."""
    distinct_values = materialize(df.select(column).distinct()).withColumn(
        "_null", F.isnull(column)
    )
    return with_row_number(
        distinct_values, [], ["_null", column], "list_position"
    ).drop("_null")
