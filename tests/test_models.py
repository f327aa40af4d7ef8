"""Tests for model accuracy on held-out rows and on synthetic traffic with known ground truth."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flightpulse.analytics.untangle import split_shared_addresses
from flightpulse.functions.times import MINUTE, timestamp_lit
from flightpulse.models import anomalies, position, routes, volume
from flightpulse.plans import learning
from flightpulse.plans.defaults import FORECAST_DAY, NOW, TRAINING_END
from flightpulse.sources.dataset import load
from tests import brute_force
from tests.compare import assert_same_result, assert_same_rows
from tests.frames import create_df, create_history_df

ROUTES = {
    "east": ((34, 125), (34, 129)),
    "west": ((34, 129), (34, 125)),
    "north": ((35, 127), (38, 128)),
}


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def generate_flight(icao24, start, end, velocity=230.0, altitude=10_000.0):
    """Generate a straight-line flight with one report per minute."""
    rng = random.Random(icao24)
    minutes = math.ceil(brute_force.distance_km(*start, *end) * 1000 / velocity / 60)
    positions = np.linspace(start, end, minutes + 1) + rng.uniform(0.05, 0.1)
    readings = {
        "velocity": rng.gauss(velocity, 3),
        "altitude": rng.gauss(altitude, 100),
    }
    return [
        readings
        | {"icao24": icao24, "lat": lat, "lon": lon, "created_at": NOW + n * MINUTE}
        for n, (lat, lon) in enumerate(positions)
    ]


def generate_normal_traffic(count=20):
    flights = (
        generate_flight(f"{name}-{n}", *endpoints)
        for name, endpoints in ROUTES.items()
        for n in range(count)
    )
    return [row for rows in flights for row in rows]


def test_phase_clusters_fit_better_than_velocity_bands(spark, data_dir):
    feature_cols = ["velocity", "altitude"]
    centroid_cols = ["centre_velocity", "centre_altitude"]
    logs = pd.read_parquet(f"{data_dir}/flight_logs.parquet").dropna(
        subset=feature_cols
    )
    phases = table(learning.flight_phase_clusters(spark, data_dir))
    assert sorted(phases.id) == sorted(logs.id)

    joined = logs.merge(phases, on="id")
    scales = joined[feature_cols].std(ddof=0).to_numpy()
    points = joined[feature_cols] / scales
    centroids = (
        phases.drop(columns="id").drop_duplicates().sort_values("centre_velocity")
    )
    assert list(centroids.phase) == list(range(5))

    sq_distances = (
        (points.to_numpy()[:, None] - centroids[centroid_cols].to_numpy() / scales) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(joined)), joined.phase]
    band_means = points.groupby(
        np.digitize(joined.velocity, [50, 100, 200, 300])
    ).transform("mean")
    np.testing.assert_allclose(
        assigned_sq_distances, sq_distances.min(axis=1), atol=1e-9
    )
    assert assigned_sq_distances.sum() <= ((points - band_means) ** 2).to_numpy().sum()


def test_velocity_imputation_beats_training_mean_baseline(spark, sample_dir):
    estimates = table(learning.velocity_imputation(spark, sample_dir))
    train, test = (estimates[estimates.usage == usage] for usage in ("train", "test"))

    assert sorted(estimates.id) == sorted(
        row["id"] for row in brute_force.history(sample_dir)
    )
    assert estimates.estimate.between(0, 1000).all()
    assert ((estimates.usage == "fill") == estimates.velocity.isna()).all()
    mae = (test.estimate - test.velocity).abs().mean()
    assert mae <= 0.6 * (train.velocity.mean() - test.velocity).abs().mean()


def test_carrier_classifier_beats_majority_class_baseline(spark, large_sample_dir):
    legs = table(learning.carrier_class_model(spark, large_sample_dir))
    baseline_accuracy = legs.actual_class.value_counts(normalize=True).max()
    assert legs.started_at.min() >= TRAINING_END
    assert (
        legs.predicted_class == legs.actual_class
    ).mean() >= baseline_accuracy + 0.08


def test_volume_forecast_beats_airline_mean_baseline(spark, large_sample_dir):
    logs = pd.read_parquet(f"{large_sample_dir}/flight_logs.parquet")
    in_prior_week = logs.created_at.between(
        FORECAST_DAY - timedelta(days=7), FORECAST_DAY, "left"
    )
    hourly_means = logs[in_prior_week].airline.value_counts() / 168
    forecasts = table(learning.volume_forecast(spark, large_sample_dir))
    forecast_day_logs = logs[logs.created_at.dt.floor("D") == FORECAST_DAY]

    assert len(forecasts) == 24 * len(hourly_means)
    assert (
        forecasts.actual.sum()
        == forecast_day_logs.airline.isin(hourly_means.index).sum()
    )
    squared_error = ((forecasts.forecast - forecasts.actual) ** 2).sum()
    assert (
        squared_error
        < ((forecasts.airline.map(hourly_means) - forecasts.actual) ** 2).sum()
    )


def test_volume_forecast_has_no_future_data_leakage(spark, sample_dir):
    logs = load(spark, sample_dir, "flight_logs")
    past_logs = logs.where(F.col("created_at") < timestamp_lit(FORECAST_DAY))
    forecasts = (
        volume.forecast_volume(df, FORECAST_DAY).drop("actual")
        for df in (logs, past_logs)
    )
    assert_same_result(*forecasts)


def test_position_forecast_beats_last_position_baseline(spark, sample_dir):
    previous_by_id = {
        point["id"]: previous
        for points in brute_force.split_into_legs(
            brute_force.history(sample_dir)
        ).values()
        for previous, point in zip(points[1:], points[2:], strict=False)
        if point["created_at"] >= TRAINING_END
    }
    predictions = learning.position_forecast(spark, sample_dir).collect()
    assert sorted(row.id for row in predictions) == sorted(previous_by_id)

    errors = [brute_force.distance_km(*row[1:]) for row in predictions]
    baseline_errors = [
        brute_force.distance_km(
            row.lat,
            row.lon,
            previous_by_id[row.id]["lat"],
            previous_by_id[row.id]["lon"],
        )
        for row in predictions
    ]
    assert np.median(errors) <= np.median(baseline_errors) / 4


def test_position_prediction_has_no_target_leakage(spark):
    rows = generate_flight("a1", (34, 125), (34, 126))
    true_lon, rows[-1]["lon"] = rows[-1]["lon"], 130.0
    logs = create_history_df(spark, rows)
    predictions = position.predict_positions(
        logs, position.fit_motion_weights(logs, NOW), NOW
    )
    assert predictions.where("lon = 130").first().predicted_lon == pytest.approx(
        true_lon
    )


@pytest.mark.parametrize("count", [20, 2000])
def test_route_clustering_separates_directions_and_excludes_short_legs(spark, count):
    logs = create_history_df(
        spark, [*generate_normal_traffic(count), {"icao24": "parked-0"}]
    )
    legs = table(routes.cluster_routes(logs))
    by_route = legs.groupby(legs.icao24.str.partition("-")[0])

    assert by_route.route_id.nunique().to_dict() == dict.fromkeys(ROUTES, 1) | {
        "parked": 0
    }
    assert set(legs.route_legs.dropna()) == {count}
    assert legs.deviation_km.max() < 10
    for name, (start, end) in ROUTES.items():
        first, *_, last = by_route.typical_path.first()[name]
        assert [*first.values(), *last.values()] == pytest.approx(
            [*start, *end], abs=0.1
        )


def test_injected_anomalies_rank_highest(spark):
    injected_rows = [
        *generate_flight("path", (38, 131), (36, 129)),
        *generate_flight("speed", *ROUTES["east"], velocity=120.0),
        *generate_flight("altitude", *ROUTES["west"], altitude=4000.0),
    ]
    top_anomalies = anomalies.get_most_anomalous_flights(
        create_history_df(spark, generate_normal_traffic() + injected_rows), count=3
    )
    expected = [(component, component) for component in anomalies.ANOMALY_COMPONENTS]
    assert_same_rows(top_anomalies.select("icao24", "main_reason"), expected)


def test_detects_one_minute_altitude_excursion(spark):
    injected_rows = generate_flight("excursion", *ROUTES["east"])
    injected_rows[13]["altitude"] -= 2500
    [top_anomaly] = anomalies.get_most_anomalous_flights(
        create_history_df(spark, generate_normal_traffic() + injected_rows), 1
    ).collect()
    assert (top_anomaly.icao24, top_anomaly.main_reason) == ("excursion", "altitude")


def test_every_leg_is_scored_on_all_its_points(spark, data_dir):
    scored_df = anomalies.score_flights(load(spark, data_dir, "flight_logs")).where(
        "score >= 0"
    )
    legs = brute_force.split_into_legs(brute_force.history(data_dir))
    expected = [(*leg, len(points)) for leg, points in legs.items()]
    assert_same_rows(
        scored_df.select("icao24", "callsign", "started_at", "points"), expected
    )


def test_flights_sharing_an_address_are_split_into_tracks(spark, sample_dir):
    """Callsigns are nulled in every report for a third of the flights, and in some reports for the rest."""
    rng, rows = random.Random(1), []
    for (address, callsign, _), points in brute_force.split_into_legs(
        brute_force.history(sample_dir)
    ).items():
        if address != "000001" and len((callsign or "").strip()) > 3:
            callsign_probability = rng.choice([0, 0.9, 0.9])
            for point in points:
                reported_callsign = (
                    callsign if rng.random() < callsign_probability else None
                )
                rows.append(
                    point
                    | {
                        "icao24": "000001",
                        "callsign": reported_callsign,
                        "leg": points[0]["id"],
                    }
                )

    ground_truth = create_df(spark, "id bigint, leg bigint", rows)
    tracks = table(
        split_shared_addresses(create_history_df(spark, rows)).join(ground_truth, "id")
    )
    overlaps = tracks.groupby(["leg", "track_id"]).size()

    assert sorted(tracks.id) == sorted(row["id"] for row in rows)
    assert overlaps.groupby("track_id").max().sum() >= 0.95 * len(rows)
    assert overlaps.groupby("leg").max().sum() >= 0.95 * len(rows)
