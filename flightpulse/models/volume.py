"""Forecast a day's hourly report counts per airline from the preceding days."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    floor_time,
    timestamp_lit,
    is_between,
)
from flightpulse.session import materialize


def forecast_volume(
    logs: DataFrame, day: datetime, training_days: int = 7
) -> DataFrame:
    """Return forecast and actual report counts per hour of ``day`` and airline seen in training.

    The forecast is the airline's share of the training traffic times the typical traffic for that
    hour of day. The hourly profile is pooled across airlines, which stabilises it for small ones,
    and uses the median across days, which makes it robust to outages.
    """
    hourly_counts = materialize(
        logs.where(
            is_between("created_at", day - training_days * DAY, day + DAY - MICROSECOND)
        )
        .where(F.col("airline").isNotNull())
        .groupBy("airline", floor_time("created_at", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("actual"))
    )
    training_counts = hourly_counts.where(F.col("hour_start") < timestamp_lit(day))

    zero_padding = F.array_repeat(F.lit(0), (training_days - F.count("*")).cast("int"))
    sorted_counts = F.sort_array(F.concat(F.collect_list("reports"), zero_padding))
    median = (
        sorted_counts[(training_days - 1) // 2] + sorted_counts[training_days // 2]
    ) / 2
    hourly_profile = (
        training_counts.groupBy("hour_start")
        .agg(F.sum("actual").alias("reports"))
        .groupBy(F.hour("hour_start").alias("hour"))
        .agg(median.alias("usual"))
    )
    return (
        training_counts.groupBy("airline")
        .agg(F.sum("actual").alias("reports"))
        .withColumn(
            "share", F.col("reports") / training_counts.agg(F.sum("actual")).scalar()
        )
        .withColumn("hour", F.explode(F.lit(list(range(24)))))
        .withColumn("hour_start", timestamp_lit(day) + F.lit(HOUR) * F.col("hour"))
        .join(F.broadcast(hourly_profile), "hour", "left")
        .join(hourly_counts, ["airline", "hour_start"], "left")
        .withColumn("forecast", F.col("share") * F.col("usual"))
        .select("airline", "hour_start", "actual", "forecast")
        .fillna(0)
    )
