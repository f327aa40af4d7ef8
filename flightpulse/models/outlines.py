"""Build leg outlines: evenly downsampled tracks without position spikes or invalid readings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.measures import (
    sanitised_readings,
    max_agg,
    count_agg,
    collect_set_agg,
    min_agg,
)
from flightpulse.functions.times import period_number
from flightpulse.operators.tracks import (
    LEG_KEYS,
    is_feasible_step,
    build_leg_steps,
    summarise_legs,
)

OUTLINE_SAMPLE_INTERVAL = timedelta(minutes=2)

_MEASUREMENT_COLUMNS = ("lat", "lon", "velocity", "altitude")


def build_leg_outlines(logs: DataFrame) -> DataFrame:
    """Return each leg with ``ended_at``, its number of ``points`` and its time-ordered ``outline``.

    The outline holds the leg's endpoints and one point per ``OUTLINE_SAMPLE_INTERVAL``, so densely
    and sparsely reported segments have equal weight and its size depends only on leg duration.
    """
    point = F.struct("created_at", *_MEASUREMENT_COLUMNS)
    previous = F.col("previous")
    is_feasible = F.col("steady")
    starts_period = period_number(
        "created_at", OUTLINE_SAMPLE_INTERVAL
    ) != period_number(previous.created_at, OUTLINE_SAMPLE_INTERVAL)
    steps = build_leg_steps(
        logs.withColumns(sanitised_readings()), *_MEASUREMENT_COLUMNS
    )
    legs = summarise_legs(
        steps.withColumn("steady", is_feasible_step(previous, point)),
        ended_at=max_agg("created_at"),
        points=count_agg(),
        first=min_agg(F.when(is_feasible, previous)),
        paced=collect_set_agg(F.when(is_feasible & starts_period, point)),
        last=max_agg(F.when(is_feasible, point)),
    )
    outline = F.array_compact(F.concat(F.array("first"), "paced", F.array("last")))
    return legs.select(
        *LEG_KEYS, "ended_at", "points", F.array_distinct(outline).alias("outline")
    )
