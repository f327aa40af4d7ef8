"""Tests for column expressions against hand-computed expected values."""

from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from flightpulse.functions import geo, times
from flightpulse.functions.measures import most_frequent, velocity_band
from flightpulse.functions.text import decode_utf8
from flightpulse.operators.airlines import with_airline, with_carrier_class
from flightpulse.settings import HOME_BOX
from flightpulse.sources import airline_lists
from tests.frames import create_df


def assert_expression_results(spark, data_type, expression, expected):
    """Assert that ``expression`` maps each key of ``expected``, given as column ``x``, to its value."""
    result = create_df(
        spark, f"x {data_type}", [(value,) for value in expected]
    ).select(expression)
    assert [value for (value,) in result.collect()] == list(expected.values())


def test_airline_lookup_uses_uppercased_then_stripped_callsign_prefix(spark):
    expected = {
        None: "Unknown",
        "": "Unknown",
        "   ": "",
        "KAL123": "Korean Air",
        "kal1": "Korean Air",
        "MG1 ": "MIAT Mongolian",
        "XYZ9": "XYZ",
        " KAL": "KA",
        "\tKAL": "KA",
        "KA\x1f": "KA",
        "\u3000AB": "AB",
        "K 1": "K 1",
        "ßab": "SSAB",
        "😀abc": "😀AB",
    }
    callsigns_df = create_df(
        spark, "callsign string", [(callsign,) for callsign in expected]
    )
    labelled_df = with_airline(callsigns_df, airline_lists.default_airline_codes(spark))
    assert dict(labelled_df.collect()) == expected


def test_carrier_class_falls_back_to_airline_name(spark):
    expected = {
        "Korean Air": "Korean FCO",
        "Eastar Jet": "Korean LCC",
        "XYZ": "XYZ",
        None: None,
    }
    airlines_df = create_df(
        spark, "airline string", [(airline,) for airline in expected]
    )
    classified_df = with_carrier_class(
        airlines_df, airline_lists.default_carrier_classes(spark)
    )
    assert dict(classified_df.collect()) == expected


def test_every_airline_with_carrier_class_has_code():
    assert set(airline_lists.CARRIER_CLASSES) <= set(
        airline_lists.AIRLINE_NAMES.values()
    )


def test_velocity_band_lower_bound_is_inclusive(spark):
    expected = {
        None: None,
        -1.0: 0,
        49.9: 0,
        50.0: 50,
        199.9: 100,
        200.0: 200,
        9000.0: 300,
    }
    assert_expression_results(spark, "double", velocity_band("x"), expected)


def test_bounding_box_edges_are_inclusive(spark):
    is_inside = geo.is_inside_box(HOME_BOX, "x", F.lit(124.0)).eqNullSafe(True)
    expected = {
        33.0: True,
        39.0: True,
        39.0001: False,
        None: False,
        float("nan"): False,
    }
    assert_expression_results(spark, "double", is_inside, expected)


def test_distance_uses_shortest_path_across_antimeridian(spark):
    degrees = (
        geo.distance_km(F.lit(0.0), F.lit(179.5), F.lit(0.0), "x") / geo.KM_PER_DEGREE
    )
    expected = {
        179.5: 0.0,
        -179.5: pytest.approx(1),
        -0.5: pytest.approx(180),
        None: None,
    }
    assert_expression_results(spark, "double", degrees, expected)


def test_from_epoch_seconds_returns_utc_regardless_of_session_timezone(spark):
    expected = {
        0: datetime(1970, 1, 1),
        -1: datetime(1969, 12, 31, 23, 59, 59),
        1699165800: datetime(2023, 11, 5, 6, 30),
        2**63 - 1: None,
        None: None,
    }
    assert_expression_results(spark, "bigint", times.from_epoch_seconds("x"), expected)


def test_floor_time_handles_pre_epoch_and_dst_gap_timestamps(spark):
    expected = {
        datetime(1969, 12, 31, 23, 59, 59, 999_999): datetime(1969, 12, 31, 23),
        datetime(2025, 3, 9, 2, 30): datetime(2025, 3, 9, 2),
        None: None,
    }
    assert_expression_results(
        spark, "timestamp_ntz", times.floor_time("x", times.HOUR), expected
    )


def test_timezone_aware_datetime_is_converted_to_utc():
    local_time = datetime(2025, 11, 3, 18, tzinfo=timezone(timedelta(hours=9)))
    assert (
        times.as_utc(local_time)
        == times.as_utc(local_time.astimezone(UTC))
        == datetime(2025, 11, 3, 9)
    )


def test_invalid_bytes_become_replacement_characters(spark):
    expected = {"é".encode(): "é", b"a\xffb": "a\ufffdb", b"": "", None: None}
    assert_expression_results(spark, "binary", decode_utf8("x"), expected)


def test_most_frequent_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    counts_df = create_df(
        spark, "name string, n bigint", [(None, 9), ("b", 5), ("B", 5), ("A", 4)]
    )
    assert counts_df.agg(most_frequent("name", "n")).first()[0] == "B"
