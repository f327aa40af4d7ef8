"""Predict a flight's carrier class from its motion features with a random forest."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.columns import finite_or_null
from flightpulse.functions.measures import (
    sanitised_readings,
    first_label_agg,
    first_point_agg,
    max_agg,
    last_point_agg,
    count_agg,
    total,
)
from flightpulse.functions.times import seconds_between
from flightpulse.operators.joins import broadcast_if_small
from flightpulse.operators.tracks import LEG_KEYS, build_leg_steps, summarise_legs

OTHER_CLASS = "Other"

# Vertical rates below this threshold (m/s) count as level flight; level flight above the minimum
# altitude (m) counts as cruise.
_MAX_LEVEL_CLIMB_RATE = 1.5
_MIN_CRUISE_ALTITUDE = 3000

# Outside every feature's range, so that a tree can isolate missing values with a split.
_MISSING_SENTINEL = -1e6


def extract_leg_features(
    logs: DataFrame, carrier_classes: DataFrame, min_points: int = 5
) -> DataFrame:
    """Return each leg with its ``actual_class`` label and motion-only ``features`` vector."""
    altitude = F.col("altitude")
    velocity = F.col("velocity")
    climb_expr = (altitude - F.col("previous.altitude")) / seconds_between(
        "previous.created_at", "created_at"
    )
    vertical_rate = F.col("climb")
    is_cruising = (F.abs(vertical_rate) < _MAX_LEVEL_CLIMB_RATE) & (
        altitude > _MIN_CRUISE_ALTITUDE
    )
    mean_inputs = {
        "velocity": velocity,
        "altitude": altitude,
        "cruise_velocity": F.when(is_cruising, velocity),
        "cruise_altitude": F.when(is_cruising, altitude),
        "climb_rate": F.when(vertical_rate >= _MAX_LEVEL_CLIMB_RATE, vertical_rate),
        "descent_rate": F.when(vertical_rate <= -_MAX_LEVEL_CLIMB_RATE, vertical_rate),
    }
    position_columns = ("lat", "lon", "altitude")
    legs = summarise_legs(
        build_leg_steps(logs.withColumns(sanitised_readings()), "altitude").withColumn(
            "climb", climb_expr
        ),
        points=count_agg(),
        airline=first_label_agg("airline"),
        first=first_point_agg(*position_columns),
        last=last_point_agg(*position_columns),
        top_altitude=max_agg(altitude),
        top_velocity=max_agg(velocity),
        **{f"{name}_sum": total(value) for name, value in mean_inputs.items()},
        **{f"{name}_count": count_agg(value) for name, value in mean_inputs.items()},
    )
    features = [
        *(F.try_divide(f"{name}_sum", f"{name}_count") for name in mean_inputs),
        *(
            F.col(endpoint)[name]
            for endpoint in ("first", "last")
            for name in position_columns
        ),
        F.col("top_altitude"),
        F.col("top_velocity"),
        F.col("last.lon") - F.col("first.lon"),
        seconds_between("first.created_at", "last.created_at"),
    ]
    feature_array = F.array(
        *(
            F.coalesce(finite_or_null(value), F.lit(_MISSING_SENTINEL))
            for value in features
        )
    )
    return (
        legs.where(F.col("points") >= min_points)
        .join(broadcast_if_small(carrier_classes), "airline", "left")
        .select(
            *LEG_KEYS,
            F.coalesce("carrier_class", F.lit(OTHER_CLASS)).alias("actual_class"),
            array_to_vector(feature_array).alias("features"),
        )
    )


def train_carrier_classifier(legs: DataFrame, seed: int = 0) -> PipelineModel | None:
    """Fit the classifier on the output of ``extract_leg_features``; return None if it is empty."""
    if legs.isEmpty():
        return None
    label_indexer = StringIndexer(inputCol="actual_class", outputCol="label")
    classifier = RandomForestClassifier(
        numTrees=30, maxDepth=7, minInstancesPerNode=2, seed=seed
    )
    return Pipeline(stages=[label_indexer, classifier]).fit(legs)


def with_predicted_class(legs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Replace ``features`` with ``predicted_class`` in the output of ``extract_leg_features``."""
    predicted_class = F.lit(OTHER_CLASS)
    if model is not None:
        legs = model.transform(legs)
        predicted_class = F.lit(model.stages[0].labels)[F.col("prediction").cast("int")]
    return legs.select(
        *LEG_KEYS, "actual_class", predicted_class.alias("predicted_class")
    )
