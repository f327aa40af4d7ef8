"""Traffic volume aggregations by time, airline and country."""

from collections.abc import Collection
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.functions.columns import case_when
from flightpulse.functions.geo import is_inside_box
from flightpulse.functions.measures import (
    count_distinct_aircraft,
    partial_mean_aggs,
    merged_mean,
    most_frequent,
)
from flightpulse.functions.text import is_non_empty
from flightpulse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    period_number,
    period_start,
    utc_date,
)
from flightpulse.operators.airlines import with_carrier_class
from flightpulse.settings import HOME_BOX, MAP_RANGE, BoundingBox


def compute_daily_stats(logs: DataFrame) -> DataFrame:
    """Return the report count and mean altitude for each day that has reports."""
    return (
        logs.where(F.col("created_at").isNotNull())
        .groupBy(utc_date("created_at").alias("summary_date"))
        .agg(
            F.count("*").alias("total_flights"), F.avg("altitude").alias("avg_altitude")
        )
    )


def compute_stats_for_days(logs: DataFrame, days: Collection[date]) -> DataFrame:
    """Return daily stats for ``days``. Days without reports get a count of 0 and null altitude."""
    requested_days = logs.sparkSession.createDataFrame(
        pa.table({"summary_date": list(days)})
    )
    return requested_days.join(
        compute_daily_stats(logs), "summary_date", "left"
    ).fillna(0, ["total_flights"])


def aggregate_hourly_by_airline(reports: DataFrame, time_column: str) -> DataFrame:
    """Pre-aggregate batch or streaming reports by hour and airline for ``compute_hourly_stats``."""
    return (
        reports.where(F.col(time_column).isNotNull())
        .groupBy(floor_time(time_column, HOUR).alias("stat_time"), "airline")
        .agg(F.count("*").alias("reports"), *partial_mean_aggs("velocity"))
    )


def compute_hourly_stats(partial_aggregates: DataFrame) -> DataFrame:
    """Return the report count, mean velocity and top airline by report count for each hour."""
    return partial_aggregates.groupBy("stat_time").agg(
        F.sum("reports").alias("total_flights"),
        merged_mean("velocity").alias("avg_velocity"),
        most_frequent("airline", "reports").alias("top_airline"),
    )


def compute_minute_volume(logs: DataFrame) -> DataFrame:
    """Return report and aircraft counts per minute, with a rolling 15-minute report count."""
    lookback = MAP_RANGE // MINUTE - 1
    minutes_per_day = DAY // MINUTE
    minute = F.col("minute")
    # The window is partitioned by day, so each day's last minutes are replicated into the next day.
    days = F.sequence(
        F.floor(minute / minutes_per_day),
        F.floor((minute + lookback) / minutes_per_day),
    )
    rolling_window = (
        Window.partitionBy("day").orderBy("minute").rangeBetween(-lookback, 0)
    )
    return (
        logs.where(F.col("created_at").isNotNull())
        .groupBy(period_number("created_at", MINUTE).alias("minute"))
        .agg(F.count("*").alias("reports"), count_distinct_aircraft().alias("aircraft"))
        .select("*", F.posexplode(days).alias("copy", "day"))
        .withColumn("reports_15m", F.sum("reports").over(rolling_window))
        .where(F.col("copy") == 0)
        .select(
            period_start(minute, MINUTE).alias("minute_start"),
            "reports",
            "aircraft",
            "reports_15m",
        )
    )


def build_traffic_rollup(logs: DataFrame, carrier_classes: DataFrame) -> DataFrame:
    """Roll up counts and means by day, carrier class and airline, labelling each row's ``level``.

    The history is pre-aggregated to one row per day, airline and aircraft, so the rollup expands
    only those rows across its four levels.
    """
    per_aircraft = (
        logs.where(F.col("created_at").isNotNull())
        .groupBy(utc_date("created_at").alias("report_date"), "airline", "icao24")
        .agg(
            F.count("*").alias("reports"),
            *partial_mean_aggs("altitude"),
            *partial_mean_aggs("velocity"),
        )
    )
    level_names = {"airline": "airline", "carrier_class": "class", "report_date": "day"}
    level = case_when(
        [(F.grouping(column) == 0, name) for column, name in level_names.items()],
        otherwise="total",
    )
    group_keys = ("report_date", "carrier_class", "airline")
    return (
        with_carrier_class(per_aircraft, carrier_classes)
        .rollup(*group_keys)
        .agg(
            level.alias("level"),
            F.sum("reports").alias("reports"),
            count_distinct_aircraft().alias("aircraft"),
            merged_mean("altitude").alias("avg_altitude"),
            merged_mean("velocity").alias("avg_velocity"),
        )
        .select(
            "level", *group_keys, "reports", "aircraft", "avg_altitude", "avg_velocity"
        )
    )


def rank_airlines_daily(logs: DataFrame) -> DataFrame:
    """Return each airline's daily report count with its share, rank and day-over-day change."""
    report_count = F.col("reports")
    day_window = Window.partitionBy("report_date")
    previous_day_window = (
        Window.partitionBy("airline")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(-1, -1)
    )
    return (
        logs.where(F.col("created_at").isNotNull() & F.col("airline").isNotNull())
        .groupBy(utc_date("created_at").alias("report_date"), "airline")
        .agg(F.count("*").alias("reports"))
        .select(
            "*",
            (report_count / F.sum(report_count).over(day_window)).alias("share"),
            F.rank().over(day_window.orderBy(report_count.desc())).alias("day_rank"),
            (
                report_count
                - F.coalesce(F.sum(report_count).over(previous_day_window), F.lit(0))
            ).alias("day_change"),
        )
    )


def summarise_country_traffic(
    reports: DataFrame, box: BoundingBox = HOME_BOX
) -> DataFrame:
    """Count reports and aircraft per country of registration, worldwide and inside ``box``."""
    in_box = is_inside_box(box)
    return (
        reports.where(is_non_empty("icao24"))
        .withColumn("box_altitude", F.when(in_box, F.col("altitude")))
        .groupBy("country", "icao24")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(in_box).alias("in_box"),
            *partial_mean_aggs("box_altitude"),
        )
        .groupBy("country")
        .agg(
            F.sum("reports").alias("reports"),
            F.count("*").alias("aircraft"),
            F.sum("in_box").alias("box_reports"),
            F.count_if(F.col("in_box") > 0).alias("box_aircraft"),
            merged_mean("box_altitude").alias("box_avg_altitude"),
        )
    )
