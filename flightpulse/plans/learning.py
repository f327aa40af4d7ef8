"""Machine learning plans that train a model on the exported dataset and apply it to that dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightpulse.functions.columns import case_when
from flightpulse.functions.times import timestamp_lit
from flightpulse.models import (
    anomalies,
    carrier_class,
    phases,
    position,
    routes,
    velocity,
    volume,
)
from flightpulse.plans.defaults import FORECAST_DAY, TRAINING_END
from flightpulse.session import materialize
from flightpulse.sources.dataset import load


def flight_phase_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each report to one of five flight phases, clustered by velocity and altitude."""
    logs = load(spark, data_dir, "flight_logs")
    return phases.assign_phases(logs, phases.fit_phase_model(logs))


def velocity_imputation(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Estimate each report's velocity and label the row as train, test or fill (to be imputed)."""
    logs = load(spark, data_dir, "flight_logs")
    is_training = F.col("created_at") < timestamp_lit(training_end)
    usage = case_when([(F.isnull("velocity"), "fill"), (is_training, "train")], "test")
    model = velocity.fit_velocity_model(logs.where(is_training))
    return velocity.with_velocity_estimate(logs, model).select(
        "id", usage.alias("usage"), "velocity", "estimate"
    )


def carrier_class_model(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Return the actual and predicted carrier class for each flight in the holdout set."""
    leg_features = materialize(
        carrier_class.extract_leg_features(
            load(spark, data_dir, "flight_logs"),
            load(spark, data_dir, "carrier_classes"),
        )
    )
    is_training = F.col("started_at") < timestamp_lit(training_end)
    model = carrier_class.train_carrier_classifier(leg_features.where(is_training))
    return carrier_class.with_predicted_class(leg_features.where(~is_training), model)


def volume_forecast(
    spark: SparkSession, data_dir: str, day: datetime = FORECAST_DAY
) -> DataFrame:
    """Compare a day's hourly report counts per airline with a forecast from the previous week."""
    return volume.forecast_volume(load(spark, data_dir, "flight_logs"), day)


def position_forecast(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Compare each holdout position with the prediction from its flight's earlier positions."""
    logs = load(spark, data_dir, "flight_logs")
    return position.predict_positions(
        logs, position.fit_motion_weights(logs, training_end), training_end
    )


def route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster flights into routes and attach each route's typical path."""
    return routes.cluster_routes(load(spark, data_dir, "flight_logs"))


def unusual_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most anomalous flights by path, speed or altitude."""
    return anomalies.get_most_anomalous_flights(load(spark, data_dir, "flight_logs"))
