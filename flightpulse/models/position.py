"""Predict an aircraft's position at its next report.

The prediction uses dead reckoning from the leg's latest points, with a linear term (``straight``)
and an acceleration term (``bend``). Their weights are fitted by least squares per prediction
horizon, since a turn seldom lasts for minutes.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.columns import (
    clamp,
    prevent_inlining,
    finite_or_null,
    case_when,
)
from flightpulse.functions.times import timestamp_lit, seconds_between
from flightpulse.operators.tracks import (
    with_track_window_columns,
    is_feasible_step,
    lag_in_leg,
)
from flightpulse.settings import MAX_LEG_GAP

_AXES = ("lat", "lon")
_LOOKBACK_POINTS = 3

# Regularises horizons with few samples towards linear dead reckoning. In square degrees.
_RIDGE_PENALTY = 0.01


def _extract_motion_features(logs: DataFrame) -> DataFrame:
    """Derive motion features from prior points, for points with at least two in their leg."""
    lag_columns = {
        f"p{n}": lag_in_leg(*_AXES, steps=n) for n in range(1, _LOOKBACK_POINTS + 1)
    }
    p1, p2, p3 = map(F.col, lag_columns)

    def basis_struct(origin: Column, previous: Column, earliest: Column) -> Column:
        return F.struct(
            origin.alias("origin"), previous.alias("before"), earliest.alias("earliest")
        )

    # A prior point may be a position spike, so extrapolate from the latest feasible step.
    candidate_steps = {"p2_p1": (p2, p1), "p3_p1": (p3, p1), "p3_p2": (p3, p2)}
    null_point = F.lit(None)
    basis = case_when(
        [
            (F.col("p2_p1"), basis_struct(p1, p2, F.when(F.col("p3_p2"), p3))),
            (F.col("p3_p1"), basis_struct(p1, p3, null_point)),
            (F.col("p3_p2"), basis_struct(p2, p3, null_point)),
        ],
        otherwise=basis_struct(p1, null_point, null_point),
    )
    origin = F.col("origin")
    previous = F.col("before")
    earliest = F.col("earliest")
    lead_time = F.col("ahead")
    last_dt = F.col("last_hop")
    prior_dt = F.col("hop_before")
    terms = {}
    for axis in _AXES:
        velocity = (origin[axis] - previous[axis]) / last_dt
        quadratic_coef = (velocity - (previous[axis] - earliest[axis]) / prior_dt) / (
            last_dt + prior_dt
        )
        terms[f"straight_{axis}"] = F.coalesce(velocity * lead_time, F.lit(0.0))
        terms[f"bend_{axis}"] = F.coalesce(
            quadratic_coef * lead_time * (lead_time + last_dt), F.lit(0.0)
        )
    return (
        with_track_window_columns(
            logs, lookback=_LOOKBACK_POINTS * MAX_LEG_GAP, **lag_columns
        )
        .where(p2.isNotNull())
        .withColumns(
            {
                name: is_feasible_step(*endpoints)
                for name, endpoints in candidate_steps.items()
            }
        )
        .withColumn("basis", prevent_inlining(basis))
        .select("id", "created_at", *_AXES, "basis.*")
        .withColumn("ahead", seconds_between(origin.created_at, "created_at"))
        .withColumn("last_hop", seconds_between(previous.created_at, origin.created_at))
        .withColumn(
            "hop_before", seconds_between(earliest.created_at, previous.created_at)
        )
        .withColumn("horizon", F.floor(F.log2(lead_time)))
        .withColumns(terms)
    )


def fit_motion_weights(logs: DataFrame, until: datetime) -> DataFrame:
    """Fit ``straight_weight`` and ``bend_weight`` per horizon, a log2 bucket of seconds ahead."""

    def dot(left: str, right: str) -> Column:
        return F.sum(
            sum(F.col(f"{left}_{axis}") * F.col(f"{right}_{axis}") for axis in _AXES)
        )

    straight_sq = dot("straight", "straight") + _RIDGE_PENALTY
    bend_sq = dot("bend", "bend") + _RIDGE_PENALTY
    cross_term = dot("straight", "bend")
    straight_rhs = dot("straight", "moved") + _RIDGE_PENALTY
    bend_rhs = dot("bend", "moved")
    determinant = straight_sq * bend_sq - cross_term * cross_term
    return (
        _extract_motion_features(logs.where(F.col("created_at") < timestamp_lit(until)))
        .where(is_feasible_step(F.col("origin"), F.struct("created_at", *_AXES)))
        .withColumns(
            {f"moved_{axis}": F.col(axis) - F.col("origin")[axis] for axis in _AXES}
        )
        .where((F.col("moved_lat") != 0) | (F.col("moved_lon") != 0))
        .groupBy("horizon")
        .agg(
            F.try_divide(straight_rhs * bend_sq - bend_rhs * cross_term, determinant),
            F.try_divide(
                bend_rhs * straight_sq - straight_rhs * cross_term, determinant
            ),
        )
        .toDF("horizon", "straight_weight", "bend_weight")
    )


def predict_positions(
    logs: DataFrame, weights: DataFrame, since: datetime
) -> DataFrame:
    """Return actual and predicted positions from ``since`` on, for points with two predecessors."""

    def predict_coordinate(axis: str) -> Column:
        straight_term = F.coalesce("straight_weight", F.lit(1.0)) * F.col(
            f"straight_{axis}"
        )
        bend_term = F.coalesce("bend_weight", F.lit(0.0)) * F.col(f"bend_{axis}")
        return F.coalesce(
            finite_or_null(F.col("origin")[axis] + straight_term + bend_term),
            F.lit(0.0),
        )

    recent_logs = logs.where(
        F.col("created_at") >= timestamp_lit(since - _LOOKBACK_POINTS * MAX_LEG_GAP)
    )
    # Safe to broadcast: horizons span a microsecond to half an hour, or about thirty rows.
    return (
        _extract_motion_features(recent_logs)
        .where(F.col("created_at") >= timestamp_lit(since))
        .join(F.broadcast(weights), "horizon", "left")
        .select(
            "id",
            *_AXES,
            clamp(predict_coordinate("lat"), -90.0, 90.0).alias("predicted_lat"),
            predict_coordinate("lon").alias("predicted_lon"),
        )
    )
