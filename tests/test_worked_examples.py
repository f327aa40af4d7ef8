"""Small hand-computed test cases, each covering a boundary value and a null. All rows are synthetic."""

import json
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from flightpulse import schemas
from flightpulse.analytics import audits, feed_quality, history_quality, movements
from flightpulse.analytics.callsigns import build_callsign_periods
from flightpulse.analytics.saved_views import saved_view_paths
from flightpulse.functions.times import EPOCH, HOUR, MINUTE, SECOND
from flightpulse.plans import flights
from flightpulse.plans.defaults import NOW
from tests.compare import assert_same_rows
from tests.frames import created_ago, create_df, create_history_df

WEST, EAST = 127.0, 128.0


def at_minute(minute: float) -> datetime:
    return NOW + minute * MINUTE


def make_short_flight(
    address,
    callsign,
    start_minute,
    start_lon,
    end_lon,
    altitudes=(0.0, 1500.0, 0.0),
    velocity=80.0,
):
    """Return three reports, five minutes apart, along the 36th parallel."""
    common_fields = {
        "icao24": address,
        "callsign": callsign,
        "airline": "Z",
        "velocity": velocity,
    }
    positions = zip(
        (start_lon, (start_lon + end_lon) / 2, end_lon), altitudes, strict=True
    )
    return [
        common_fields
        | {
            "lon": lon,
            "altitude": altitude,
            "created_at": at_minute(start_minute + 5 * step),
        }
        for step, (lon, altitude) in enumerate(positions)
    ]


def create_messages_df(spark, rows):
    """Build a messages DataFrame from (partition, offset, key, report, arrival minute) tuples."""
    encoded_rows = (
        (offset, partition, key, json.dumps(report).encode(), at_minute(minute))
        for partition, offset, key, report, minute in rows
    )
    return create_df(spark, schemas.MESSAGES_SCHEMA, encoded_rows)


def test_movements_require_airborne_leg_and_low_or_slow_endpoint(spark):
    rows = [
        *make_short_flight("low", "A", 0, WEST, EAST, (499.0, 1500.0, 500.0)),
        *make_short_flight(
            "slow", None, 0, WEST, EAST, (600.0, 1500.0, None), velocity=49.0
        ),
        *make_short_flight(
            "fast", "C", 0, WEST, EAST, (None, 1500.0, None), velocity=50.0
        ),
        *make_short_flight("flat", "D", 0, WEST, EAST, (0.0, 1499.0, 0.0)),
    ]
    assert_same_rows(
        movements.detect_movements(create_history_df(spark, rows)),
        [
            ("low", "A", "Z", "take_off", at_minute(0), 36.0, WEST),
            ("slow", None, "Z", "landing", at_minute(10), 36.0, EAST),
        ],
    )


def test_airfield_traffic_ignores_position_jump_and_leaves_isolated_landing_unassigned(
    spark,
):
    rows = [
        row
        for minute in (0, 50, 60)
        for row in make_short_flight(f"a{minute}", "A", minute, WEST, EAST)
    ]
    rows.append(rows[2] | {"lat": 38.0, "created_at": at_minute(11)})
    rows += make_short_flight("lone", "B", 0, WEST, 126.0)
    assert_same_rows(
        movements.summarise_airfield_traffic(
            movements.detect_movements(create_history_df(spark, rows))
        ),
        [
            (36 * 16, 127 * 16, NOW.date(), 4, 0, NOW),
            (36 * 16, 128 * 16, NOW.date(), 0, 3, NOW + HOUR),
            (None, None, NOW.date(), 0, 1, NOW),
        ],
    )


def test_large_sample_has_ten_airfields(spark, large_sample_dir):
    traffic_df = flights.airfield_traffic(spark, large_sample_dir)
    assert (
        traffic_df.agg(F.count_distinct("airfield_row", "airfield_col")).first()[0]
        == 10
    )


def test_turnarounds_require_same_airfield_and_flag_shared_addresses(spark):
    # At this latitude, 0.22 degrees of longitude is 19.8 km and 0.23 is 20.7 km.
    lon_offsets = {"near": 0.22, "far": 0.23, "000001": 0.0, "twice": 0.0}
    rows = [{"icao24": "twice", "lat": 33.0, "created_at": at_minute(0)}]
    for address, lon_offset in lon_offsets.items():
        rows += make_short_flight(address, "IN", 0, WEST, EAST) + make_short_flight(
            address, None, 40, EAST + lon_offset, WEST
        )
    assert_same_rows(
        movements.find_turnarounds(create_history_df(spark, rows)),
        [
            (
                address,
                "IN",
                None,
                at_minute(10),
                at_minute(40),
                1800.0,
                36.0,
                EAST + lon_offsets[address],
                is_shared,
            )
            for address, is_shared in (
                ("near", False),
                ("000001", True),
                ("twice", True),
            )
        ],
    )


def test_reception_coverage_counts_polls_since_previous_report(spark):
    samples = [
        (0, 0.0),
        (15, 2999.0),
        (75, 2999.0),
        (91, 3000.0),
        (991, None),
        (1892, 0.0),
    ]
    rows = [
        {"created_at": NOW + second * SECOND, "altitude": altitude}
        for second, altitude in samples
    ]
    assert_same_rows(
        history_quality.compute_reception_coverage(create_history_df(spark, rows)),
        [
            (72, 254, 0, 5, 2, 0.4),
            (72, 254, 3000, 2, 1, 0.5),
            (72, 254, None, 60, 1, 1 / 60),
        ],
    )


def test_daily_quality_issues_count_only_values_beyond_thresholds(spark):
    rows = [
        {"velocity": 400.0, "altitude": -15_000.0},
        {
            "velocity": 400.5,
            "altitude": 15_001.0,
            "icao24": "",
            **created_ago(seconds=-1),
        },
        {"velocity": -0.5, "callsign": None, "lat": None, "created_at": None},
    ]
    assert_same_rows(
        history_quality.count_daily_quality_issues(create_history_df(spark, rows), NOW),
        [
            (date(2025, 11, 3), 2, 1, 0, 0, 1, 0, 1, 0, 1),
            (None, 1, 0, 1, 1, 0, 0, 1, 1, 0),
        ],
    )


def test_topic_audit_detects_offset_gaps_and_invalid_keys(spark):
    a1, b2 = {"icao24": "a1"}, {"icao24": "b2"}
    rows = [
        (0, 10, b"a1", a1, 0),
        (0, 11, b"a1", b2, 0),
        (0, 14, None, a1, 0),
        (0, 15, b"", a1, 0),
        (0, 16, b"b2", {}, 0),
        (1, 7, b"a1", a1, 0),
    ]
    assert_same_rows(
        feed_quality.audit_topic_partitioning(create_messages_df(spark, rows)),
        [(0, 5, 2, 2, 1, 2, 1, 0.4), (1, 1, 0, 0, 0, 1, 1, 1.0)],
    )


def test_delivery_is_late_after_15_minutes_and_ordering_is_per_key(spark):
    def make_report(minute):
        return {"timestamp": (at_minute(minute) - EPOCH) // SECOND}

    rows = [
        (0, 1, b"a1", make_report(0), 15),
        (0, 2, b"a1", make_report(0), 16),
        (0, 3, None, make_report(20), 19),
        (0, 4, None, make_report(18), 20),
        (0, 5, b"a1", {"timestamp": None}, 21),
        (0, 6, b"a1", make_report(-1), 60),
    ]
    assert_same_rows(
        feed_quality.compute_delivery_delay(create_messages_df(spark, rows)),
        [
            (0, NOW, 4, (120 + 900) / 2, 960.0, 1, 0),
            (0, NOW + HOUR, 1, 3660.0, 3660.0, 1, 1),
        ],
    )


def test_outage_requires_gap_longer_than_ten_minutes(spark):
    timestamps = [
        at_minute(-5),
        at_minute(10),
        at_minute(20) + SECOND,
        at_minute(25),
        at_minute(70),
        None,
    ]
    logs_df = create_history_df(
        spark, [{"created_at": timestamp} for timestamp in timestamps]
    )
    assert_same_rows(
        audits.find_feed_outages(logs_df, at_minute(0), at_minute(60)),
        [
            (at_minute(10), at_minute(20) + SECOND, 601.0),
            (at_minute(25), at_minute(60), 2100.0),
        ],
    )


def test_report_at_freshness_check_time_counts_towards_next_check(spark):
    timestamps = [at_minute(-30), at_minute(10), at_minute(19), at_minute(30), None]
    logs_df = create_history_df(
        spark, [{"created_at": timestamp} for timestamp in timestamps]
    )
    assert_same_rows(
        audits.check_feed_freshness(logs_df, at_minute(0), at_minute(35)),
        [
            (at_minute(10), 0, True, at_minute(-30), 2400),
            (at_minute(20), 2, False, at_minute(19), 60),
            (at_minute(30), 0, True, at_minute(19), 660),
        ],
    )


def test_callsign_periods_skip_missing_callsigns_and_break_ties_by_id(spark):
    samples = [(0, "A"), (1, None), (2, ""), (3, "A"), (4, "B"), (4, "A")]
    rows = [
        {"created_at": at_minute(minute), "callsign": callsign}
        for minute, callsign in samples
    ]
    assert_same_rows(
        build_callsign_periods(
            create_history_df(spark, [*rows, {"created_at": None}, {"icao24": None}])
        ),
        [
            ("a1", 1, "A", at_minute(0), at_minute(4), 2),
            ("a1", 2, "B", at_minute(4), at_minute(4), 1),
            ("a1", 3, "A", at_minute(4), None, 1),
        ],
    )


def test_saved_view_range_is_inclusive_and_filters_never_match_null(spark):
    samples = [(10, "Z"), (0, "Y"), (0, "Z"), (10.5, "Z"), (5, None)]
    rows = [
        {"created_at": at_minute(minute), "airline": airline}
        for minute, airline in samples
    ]
    views = [
        (1, at_minute(0), at_minute(10), None, None),
        (2, at_minute(0), at_minute(10), ["Z", "Z", None], ["QVM1"]),
        (3, at_minute(0), at_minute(10), [], None),
        (4, at_minute(10), at_minute(0), None, None),
        (5, None, at_minute(10), None, None),
    ]
    paths_df = saved_view_paths(
        create_history_df(spark, rows),
        create_df(spark, schemas.DASHBOARD_VIEWS_SCHEMA, views),
    )
    expected = [(1, 1, 1), (1, 2, 2), (1, 3, 0), (2, 1, 2), (2, 2, 0)]
    assert_same_rows(paths_df.select("view_id", "point_no", "id"), expected)


def test_state_audit_classifies_each_drift_type(spark):
    expiry_cutoff = NOW - timedelta(hours=2)
    # Each key starts with the expected status and maps to (stored updated_at, latest history created_at).
    cases = {
        "ok": (expiry_cutoff, expiry_cutoff),
        "behind": (at_minute(-2), at_minute(-1)),
        "behind untimed": (None, at_minute(-1)),
        "ahead": (at_minute(1), at_minute(-1)),
        "differs": (at_minute(-1), at_minute(-1)),
        "expired": (expiry_cutoff - SECOND, expiry_cutoff - SECOND),
        "orphan": (expiry_cutoff, at_minute(1)),
        "orphan untimed": (None, None),
    }
    history_rows = [
        {"icao24": name, "created_at": created_at}
        for name, (_, created_at) in cases.items()
    ]
    default_fields = {"callsign": "QVM1", "lat": 36.0, "lon": 127.0}
    state_rows = [
        default_fields
        | {
            "icao24": name,
            "updated_at": updated_at,
            "altitude": {"differs": 0.0}.get(name),
        }
        for name, (updated_at, _) in cases.items()
    ]
    logs_df = create_history_df(spark, [*history_rows, {"icao24": "missing"}])
    audit_df = audits.audit_active_flights(
        create_df(spark, schemas.STATE_SCHEMA, state_rows), logs_df, NOW
    )
    expected = [(name, name.split()[0]) for name in (*cases, "missing")]
    assert_same_rows(audit_df.select("icao24", "status"), expected)
