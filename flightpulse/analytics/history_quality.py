"""Completeness and validity metrics for the stored reports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.geo import grid_cell, has_position
from flightpulse.functions.measures import sanitised_readings
from flightpulse.functions.text import null_if_empty
from flightpulse.functions.times import timestamp_lit, seconds_between, utc_date
from flightpulse.operators.tracks import build_leg_steps
from flightpulse.settings import POLL_INTERVAL


def count_daily_quality_issues(logs: DataFrame, now: datetime) -> DataFrame:
    """Count reports and each data quality issue per day. Null timestamps are grouped into one row."""
    issue_conditions = {
        "keyless": null_if_empty("icao24").isNull(),
        "no_callsign": null_if_empty("callsign").isNull(),
        "no_position": ~has_position(),
        "in_future": F.col("created_at") > timestamp_lit(now),
    }
    for name, sanitised_value in sanitised_readings().items():
        issue_conditions[f"no_{name}"] = F.isnull(name)
        issue_conditions[f"impossible_{name}"] = (
            F.isnotnull(name) & sanitised_value.isNull()
        )
    return logs.groupBy(utc_date("created_at").alias("report_date")).agg(
        F.count("*").alias("reports"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ),
    )


def compute_reception_coverage(
    logs: DataFrame, cells_per_degree: int = 2, layer_metres: int = 3000
) -> DataFrame:
    """Compute the share of polls that received a flight's report, per grid cell and altitude layer.

    Each point counts as the only successful poll since the previous point in its leg.
    """
    altitude = sanitised_readings()["altitude"]
    gap_seconds = seconds_between("previous.created_at", "created_at")
    layer = F.floor(altitude / layer_metres) * layer_metres
    return (
        build_leg_steps(logs)
        .where(F.col("previous").isNotNull())
        .groupBy(*grid_cell(cells_per_degree), layer.alias("altitude_from"))
        .agg(
            F.sum(F.ceil(gap_seconds / POLL_INTERVAL.total_seconds())).alias("polls"),
            F.count("*").alias("heard"),
        )
        .withColumn("share_heard", F.col("heard") / F.col("polls"))
    )
