"""Flight phases, learned as k-means clusters of velocity and altitude.

Spark aggregates the history into a bounded two-dimensional histogram, so the k-means iterations
stay cheap regardless of history size. A final scan assigns each row to a cluster.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.columns import clamp, is_finite
from flightpulse.functions.measures import velocity_band

_FEATURES = ("velocity", "altitude")

# 16 bins per standard deviation, clamped to 8 standard deviations: about 65,000 bins at most.
_BINS_PER_STDDEV = 16
_MAX_STDDEVS = 8

_RANDOM_STARTS = 4
_MAX_ITERATIONS = 100


class PhaseModel(NamedTuple):
    """Cluster centres in original units by ascending velocity, and each feature's stddev."""

    centres: list[list[float]]
    scales: list[float]


def _filter_finite_features(logs: DataFrame) -> DataFrame:
    return logs.where(is_finite("velocity") & is_finite("altitude"))


def fit_phase_model(logs: DataFrame, num_phases: int = 5, seed: int = 0) -> PhaseModel:
    """Fit k-means on features scaled to unit standard deviation.

    One run is initialised from the fixed velocity bands. K-means never increases its cost, so with
    five or more phases the result fits at least as well as the bands do.
    """
    valid_logs = _filter_finite_features(logs)
    means, stddevs = valid_logs.agg(
        F.array(*map(F.avg, _FEATURES)), F.array(*map(F.stddev_pop, _FEATURES))
    ).first()
    scales = [stddev or 1.0 for stddev in stddevs]
    if None in means:
        return PhaseModel([[0.0, 0.0]], scales)

    standardised = (
        clamp((F.col(name) - mean) / scale, -_MAX_STDDEVS, _MAX_STDDEVS)
        for name, mean, scale in zip(_FEATURES, means, scales, strict=True)
    )
    bins = [F.floor(feature * _BINS_PER_STDDEV) for feature in standardised]
    histogram = (
        valid_logs.groupBy(velocity_band().alias("band"), *bins)
        .agg(
            F.count("*").alias("rows"), *(F.avg(name).alias(name) for name in _FEATURES)
        )
        .toArrow()
    )
    histogram = histogram.sort_by(
        [(key, "ascending") for key in histogram.column_names[:3]]
    )
    points = np.column_stack([histogram[name] for name in _FEATURES]) / scales
    weights = histogram["rows"].to_numpy()

    rng = np.random.default_rng(seed)
    initial_centres = [
        _group_means(points, weights, histogram["band"].to_numpy())[:num_phases]
    ] + [
        rng.choice(
            points,
            min(num_phases, len(points)),
            replace=False,
            p=weights / weights.sum(),
        )
        for _ in range(_RANDOM_STARTS)
    ]
    _, centres = min(
        (_k_means(points, weights, init) for init in initial_centres),
        key=lambda fit: fit[0],
    )
    return PhaseModel(sorted((centres * scales).tolist()), scales)


def assign_phases(logs: DataFrame, model: PhaseModel) -> DataFrame:
    """Return the ``id`` and the nearest phase's index and centre for rows with finite features."""
    distances = [
        sum(
            F.pow((F.col(name) - coordinate) / scale, 2)
            for name, coordinate, scale in zip(
                _FEATURES, centre, model.scales, strict=True
            )
        )
        for centre in model.centres
    ]
    nearest_index = F.array_position("distances", F.array_min("distances")) - 1
    centre = F.lit(model.centres)[F.col("phase")]
    return (
        _filter_finite_features(logs)
        .withColumn("distances", F.array(*distances))
        .select("id", nearest_index.cast("int").alias("phase"))
        .withColumns(
            {f"centre_{name}": centre[index] for index, name in enumerate(_FEATURES)}
        )
    )


def _group_means(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    masks = (labels == label for label in np.unique(labels))
    return np.array([np.average(points[mask], 0, weights[mask]) for mask in masks])


def _k_means(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    for _ in range(_MAX_ITERATIONS):
        distances = ((points[:, None] - centres) ** 2).sum(axis=2)
        previous = centres
        centres = _group_means(points, weights, distances.argmin(axis=1))
        if np.array_equal(previous, centres):
            break
    return weights @ distances.min(axis=1), centres
