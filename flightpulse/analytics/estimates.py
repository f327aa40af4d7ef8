"""Approximate aggregates using mergeable sketches whose size does not grow with the history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.functions.text import is_non_empty
from flightpulse.functions.times import utc_date

# 2 ** 14 HyperLogLog registers: at most 16 KB, with a standard error below one percent.
SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_aircraft_sketches(logs: DataFrame) -> DataFrame:
    """Return the exact report count and a HyperLogLog sketch of addresses per airline and day."""
    return (
        logs.where(is_non_empty("icao24"))
        .where(F.col("airline").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("airline", utc_date("created_at").alias("report_date"), "icao24")
        .count()
        .groupBy("airline", "report_date")
        .agg(
            F.sum("count").alias("reports"),
            F.hll_sketch_agg("icao24", SKETCH_PRECISION).alias("addresses"),
        )
    )


def estimate_aircraft_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct aircraft counts per airline from the sketches."""
    week_window = (
        Window.partitionBy("airline")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        "airline",
        "report_date",
        "reports",
        F.hll_sketch_estimate("addresses").alias("aircraft_day"),
        F.hll_sketch_estimate(F.hll_union_agg("addresses").over(week_window)).alias(
            "aircraft_week"
        ),
    )


def estimate_airline_quantiles(logs: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of velocity and altitude per airline."""

    def summarise_measure(measure: str) -> Column:
        quantiles = F.percentile_approx(
            measure, list(QUANTILES.values()), QUANTILE_ACCURACY
        )
        quantile_columns = (
            quantiles[index].alias(name) for index, name in enumerate(QUANTILES)
        )
        return F.struct(F.count(measure).alias("n"), *quantile_columns).alias(measure)

    measures = ["velocity", "altitude"]
    return (
        logs.groupBy("airline")
        .agg(*map(summarise_measure, measures))
        .unpivot("airline", measures, "measure", "summary")
        .select("airline", "measure", "summary.*")
        .where(F.col("n") > 0)
    )
