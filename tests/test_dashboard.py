"""Tests for dashboard panel ordering and options, which unordered row comparisons do not cover."""

from datetime import timedelta

import pytest

from flightpulse import schemas
from flightpulse.analytics import dashboard
from flightpulse.functions.times import HOUR, MINUTE
from flightpulse.plans.defaults import NOW
from flightpulse.sources.dataset import load
from tests.compare import assert_same_rows, get_explain_plan
from tests.frames import created_ago, create_df, create_history_df


def test_flight_path_is_sorted_by_report_time(spark, data_dir):
    path_df = dashboard.flight_path(load(spark, data_dir, "flight_logs"), NOW)
    report_times = [row.report_time for row in path_df.collect()]
    assert len(set(report_times)) > 1
    assert report_times == sorted(report_times)


@pytest.mark.parametrize(
    ("callsigns", "expected"),
    [(None, ["", "A", "a"]), ([], []), (["A", "A", "absent"], ["A"]), ([None], [])],
)
def test_callsign_filter_never_matches_null(spark, callsigns, expected):
    rows = [{"airline": "Z", "callsign": callsign} for callsign in ("A", "a", "", None)]
    path_df = dashboard.flight_path(
        create_history_df(spark, [*rows, {}]), NOW, callsigns=callsigns
    )
    assert sorted(row.callsign for row in path_df.collect()) == expected


@pytest.mark.parametrize("grain", [HOUR, MINUTE])
def test_hourly_volume_is_sorted_by_time_descending_nulls_first(spark, grain):
    logs_df = create_history_df(
        spark, [created_ago(seconds=1), {}, {}, {"created_at": None}]
    )
    volume_rows = [
        tuple(row) for row in dashboard.hourly_volume(logs_df, grain).collect()
    ]
    assert volume_rows == [(None, 1), (NOW, 2), (NOW - grain, 1)]


def test_second_airline_frame_uses_local_offset(spark):
    position = {"lat": 36.0, "lon": 127.0}
    rows = [
        position | {"icao24": str(n), "updated_at": NOW + n * HOUR} for n in (0, 2, 9)
    ]
    state_df = create_df(spark, schemas.STATE_SCHEMA, rows)
    frames_df = dashboard.build_airline_frames(
        state_df, NOW, local_offset=timedelta(hours=2)
    )
    assert_same_rows(frames_df.select("frame", "icao24"), [("A", "0"), ("B", "2")])


def test_hourly_volume_reads_only_timestamp_column(spark, sample_dir):
    volume_df = dashboard.hourly_volume(load(spark, sample_dir, "flight_logs"))
    assert "ReadSchema: struct<created_at:timestamp_ntz>" in get_explain_plan(volume_df)
