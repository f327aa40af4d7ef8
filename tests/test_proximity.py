"""Tests for close approach detection: completeness of results and shuffle volume."""

import random

import pytest

from flightpulse.analytics.proximity import close_approaches
from flightpulse.plans import sql
from flightpulse.plans.defaults import NOW
from tests.compare import assert_same_result, assert_same_rows, rows_moved, run_sql
from tests.frames import created_ago, create_history_df

AIRBORNE_FIELDS = {"altitude": 9000.0}


def generate_nearby_traffic(lat, lon, num_reports=1500):
    """Generate synthetic reports for three polls, spanning several grid cells on every axis."""
    rng = random.Random(1)
    return [
        created_ago(seconds=15 * rng.randrange(3))
        | {
            "icao24": f"a{rng.randrange(200)}",
            "lat": lat + rng.uniform(-0.4, 0.4),
            "lon": (lon + rng.uniform(-0.4, 0.4) + 180) % 360 - 180,
            "altitude": rng.uniform(3000, 8400),
        }
        for _ in range(num_reports)
    ]


@pytest.mark.parametrize(("lat", "lon"), [(36, 127), (0, 0), (-20, 180), (89.6, 0)])
def test_finds_pairs_across_cell_boundaries(spark, tmp_path, lat, lon):
    logs_df = create_history_df(spark, generate_nearby_traffic(lat, lon))
    logs_df.write.parquet(str(tmp_path / "flight_logs.parquet"))
    expected = run_sql(tmp_path, sql.statement("close_approaches"))
    assert expected.num_rows > 100
    assert_same_result(close_approaches(logs_df), expected)


def test_ignores_duplicate_and_invalid_reports(spark):
    invalid_overrides = [
        {"icao24": ""},
        *({name: None} for name in ("icao24", "created_at", "lat", "lon", "altitude")),
        *(
            {name: float(value)}
            for name in ("lat", "altitude")
            for value in ("nan", "inf")
        ),
    ]
    invalid_rows = [
        AIRBORNE_FIELDS | {"icao24": "c3"} | override for override in invalid_overrides
    ]
    logs_df = create_history_df(
        spark, [AIRBORNE_FIELDS, AIRBORNE_FIELDS | {"icao24": "b2"}, *invalid_rows]
    )
    assert_same_rows(
        close_approaches(logs_df.union(logs_df)),
        [(NOW.date(), "a1", "b2", 1, NOW, 0.0)],
    )
    assert close_approaches(create_history_df(spark, [])).isEmpty()


def test_scans_history_once_with_bounded_shuffle(spark, tmp_path):
    reports = generate_nearby_traffic(36, 127)
    create_history_df(spark, reports).write.parquet(path := str(tmp_path / "logs"))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    with rows_moved(session) as row_metrics:
        close_approaches(session.read.parquet(path)).collect()
    assert row_metrics["read"] == len(reports)
    assert row_metrics["shuffled"] < 4 * len(reports)
