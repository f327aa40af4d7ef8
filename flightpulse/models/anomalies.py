"""Score flights by how far they deviate from baseline traffic.

Baselines are computed over all flights: the traffic volume per *lane* (a grid cell and a compass
direction), the altitude per lane, and the speed per altitude level.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.functions.columns import case_when
from flightpulse.functions.geo import grid_cell
from flightpulse.functions.measures import sanitised_readings, max_agg, count_agg, total
from flightpulse.functions.times import seconds_between
from flightpulse.operators.joins import broadcast_if_small
from flightpulse.operators.tracks import (
    LEG_KEYS,
    SLICE_COLUMN,
    TRACK_KEYS,
    is_feasible_step,
    build_leg_steps,
    summarise_legs,
)
from flightpulse.session import materialize
from flightpulse.settings import POLL_INTERVAL

ANOMALY_COMPONENTS = ("path", "speed", "altitude")

# A component observed for this many seconds gets half weight, as short observations are noisy.
HALF_WEIGHT_SECONDS = 300

_CELLS_PER_DEGREE = 4
_NUM_DIRECTIONS = 8
_LEVEL_METRES = 500

# Sentinel for a leg's first point, which has no direction. These form a separate lane per cell.
_NO_DIRECTION = -1

# Lower bounds on the standard deviation, so that sparsely sampled groups do not inflate z-scores.
_MIN_STDDEV = {"velocity": 10.0, "altitude": 300.0}

_LANE_KEYS = ["cell_row", "cell_col", "direction"]
_FLIGHT_COLUMNS = [*LEG_KEYS, "ended_at", "points"]


def score_flights(logs: DataFrame) -> DataFrame:
    """Return each leg's score per ``ANOMALY_COMPONENTS`` entry, their sum and the ``main_reason``.

    A score is the z-score of the leg's deviation across all legs, down-weighted for short
    observations, and 0 if the leg has no data for that component.
    Scores are floored at 0, so a below-average component cannot offset an anomalous one.
    """
    deviations = materialize(_compute_deviations(materialize(_steps(logs))))
    means, stddevs = deviations.agg(
        F.struct(
            *(F.avg(component).alias(component) for component in ANOMALY_COMPONENTS)
        ),
        F.struct(
            *(
                F.stddev_pop(component).alias(component)
                for component in ANOMALY_COMPONENTS
            )
        ),
    ).first()
    scores = {
        component: F.greatest(
            F.try_divide(
                F.col(component) - F.lit(means[component]), F.lit(stddevs[component])
            ),
            F.lit(0.0),
        )
        * (
            1
            - HALF_WEIGHT_SECONDS
            / (F.col(f"{component}_seconds") + HALF_WEIGHT_SECONDS)
        )
        for component in ANOMALY_COMPONENTS
    }
    max_score = F.greatest(*scores.values())
    reason = case_when(
        [(score == max_score, component) for component, score in scores.items()]
    )
    return deviations.select(
        *_FLIGHT_COLUMNS,
        *(score.alias(f"{component}_score") for component, score in scores.items()),
        sum(scores.values()).alias("score"),
        F.when(max_score > 0, reason).alias("main_reason"),
    )


def get_most_anomalous_flights(logs: DataFrame, count: int = 100) -> DataFrame:
    """Return the ``count`` highest-scoring flights, ranked from 1."""
    sort_order = [F.desc("score"), *LEG_KEYS]
    top_flights = score_flights(logs).orderBy(*sort_order).limit(count)
    return top_flights.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("rank"), "*"
    )


def _steps(logs: DataFrame) -> DataFrame:
    """Return each point with its lane, level and ``seconds``. Infeasible steps have no lane."""
    previous = F.col("previous")
    current = F.struct("created_at", "lat", "lon")
    heading = F.atan2(
        (current.lon - previous.lon) * F.cos(F.radians(current.lat)),
        current.lat - previous.lat,
    )
    heading_bin = F.pmod(
        F.floor(heading / math.tau * _NUM_DIRECTIONS + 0.5), _NUM_DIRECTIONS
    )
    direction = F.when(previous.isNull(), _NO_DIRECTION).when(
        is_feasible_step(previous, current), heading_bin
    )
    seconds = seconds_between(previous.created_at, "created_at")
    return build_leg_steps(logs.withColumns(sanitised_readings()), "lat", "lon").select(
        *TRACK_KEYS,
        SLICE_COLUMN,
        "created_at",
        "previous",
        *grid_cell(_CELLS_PER_DEGREE),
        direction.alias("direction"),
        F.floor(F.col("altitude") / _LEVEL_METRES).alias("level"),
        F.coalesce(seconds, F.lit(POLL_INTERVAL.total_seconds())).alias("seconds"),
        "velocity",
        "altitude",
    )


def _compute_deviations(steps: DataFrame) -> DataFrame:
    """Compute each component's time-weighted deviation and observed seconds per leg.

    Speed and altitude use the root mean square, so that a short but large excursion stands out.
    """
    lane_stats = (
        steps.where(F.col("direction").isNotNull())
        .groupBy(*_LANE_KEYS)
        .agg(
            F.count_distinct(F.xxhash64(*TRACK_KEYS, SLICE_COLUMN)).alias("flights"),
            *_baseline_stats("altitude"),
        )
    )
    level_stats = steps.groupBy("level").agg(*_baseline_stats("velocity"))
    step_deviations = {
        "path": F.when(F.col("direction") != _NO_DIRECTION, -F.log("flights")),
        "speed": _squared_z_score("velocity"),
        "altitude": _squared_z_score("altitude"),
    }
    legs = summarise_legs(
        steps.join(
            broadcast_if_small(materialize(lane_stats)), _LANE_KEYS, "left"
        ).join(broadcast_if_small(materialize(level_stats)), "level", "left"),
        ended_at=max_agg("created_at"),
        points=count_agg(),
        **{
            f"{component}_sum": total(value * F.col("seconds"))
            for component, value in step_deviations.items()
        },
        **{
            f"{component}_seconds": total(_observed_seconds(value))
            for component, value in step_deviations.items()
        },
    )
    path, speed, altitude = (
        F.try_divide(f"{name}_sum", f"{name}_seconds") for name in ANOMALY_COMPONENTS
    )
    return legs.withColumns(
        {"path": path, "speed": F.sqrt(speed), "altitude": F.sqrt(altitude)}
    )


def _observed_seconds(value: Column) -> Column:
    return F.when(value.isNotNull(), F.col("seconds")).otherwise(0.0)


def _baseline_stats(reading: str) -> list[Column]:
    """Return aggregates for the reading's time-weighted mean and standard deviation."""
    value = F.col(reading)
    seconds = _observed_seconds(F.col(reading))
    mean, mean_square = (
        F.try_divide(F.sum(value**n * seconds), F.sum(seconds)) for n in (1, 2)
    )
    stddev = F.sqrt(F.greatest(mean_square - mean**2, F.lit(_MIN_STDDEV[reading] ** 2)))
    return [mean.alias(f"usual_{reading}"), stddev.alias(f"{reading}_spread")]


def _squared_z_score(reading: str) -> Column:
    return (
        (F.col(reading) - F.col(f"usual_{reading}")) / F.col(f"{reading}_spread")
    ) ** 2
