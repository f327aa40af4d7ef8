"""Estimate a report's velocity from its altitude, position and airline.

The model is additive, with one effect for altitude, one for grid cell within an altitude layer and
one for airline within an altitude layer. Each effect is the mean residual after the preceding
effects, shrunk towards zero for groups with few reports. Training scans the history once, and a
missing or unseen feature value contributes no effect.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.columns import clamp, is_finite
from flightpulse.functions.geo import grid_cell
from flightpulse.operators.joins import broadcast_if_small, join_null_safe
from flightpulse.session import materialize
from flightpulse.settings import MAX_ALTITUDE, MAX_GROUND_SPEED

_EFFECT_KEYS = {
    "altitude_effect": ["level"],
    "place_effect": ["layer", "cell_row", "cell_col"],
    "airline_effect": ["layer", "airline"],
}

_LEVEL_METRES = 250
_LAYER_METRES = 3000
_CELLS_PER_DEGREE = 4

# An effect estimated from this many reports is shrunk by half.
_SHRINKAGE = 10


class VelocityModel(NamedTuple):
    mean: float
    effects: dict[str, DataFrame]


def _with_features(logs: DataFrame) -> DataFrame:
    def altitude_bin(bin_metres: int) -> Column:
        clamped = clamp(F.col("altitude"), 0, MAX_ALTITUDE)
        return F.when(F.col("altitude").isNotNull(), F.floor(clamped / bin_metres))

    return logs.select(
        "*",
        altitude_bin(_LEVEL_METRES).alias("level"),
        altitude_bin(_LAYER_METRES).alias("layer"),
        *grid_cell(_CELLS_PER_DEGREE),
    )


def fit_velocity_model(training_logs: DataFrame) -> VelocityModel:
    """Fit the model on rows with a finite velocity, clamping it to the valid range."""
    features = sorted({key for keys in _EFFECT_KEYS.values() for key in keys})
    groups = materialize(
        _with_features(training_logs.where(is_finite("velocity")))
        .groupBy(*features)
        .agg(
            F.count("*").alias("reports"),
            F.sum(clamp(F.col("velocity"), 0, MAX_GROUND_SPEED)).alias("unexplained"),
        )
    )
    mean = groups.agg(F.sum("unexplained") / F.sum("reports")).first()[0] or 0.0
    effects, previous_effect = {}, F.lit(mean)
    for name, keys in _EFFECT_KEYS.items():
        residual = F.col("unexplained") - F.col("reports") * previous_effect
        groups = groups.withColumn("unexplained", residual)
        effect = (F.sum("unexplained") / (F.sum("reports") + _SHRINKAGE)).alias(name)
        effects[name] = broadcast_if_small(
            materialize(groups.groupBy(*keys).agg(effect))
        )
        groups = join_null_safe(groups, effects[name], keys)
        previous_effect = F.col(name)
    return VelocityModel(mean, effects)


def with_velocity_estimate(logs: DataFrame, model: VelocityModel) -> DataFrame:
    """Add ``estimate``, which is never null or negative."""
    df = _with_features(logs)
    for name, keys in _EFFECT_KEYS.items():
        df = join_null_safe(df, model.effects[name], keys, "left")
    estimate = model.mean + sum(F.coalesce(name, F.lit(0.0)) for name in _EFFECT_KEYS)
    return df.select(*logs.columns, F.greatest(estimate, F.lit(0.0)).alias("estimate"))
