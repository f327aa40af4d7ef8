"""Tests for backfilling missing callsigns in stored reports."""

import random

import pytest
from pyspark.sql import functions as F

from flightpulse.analytics import naming
from flightpulse.analytics.naming import find_callsign_donors
from flightpulse.jobs.repair import fill_callsigns
from tests.compare import assert_same_result, assert_same_rows, rows_moved
from tests.frames import created_ago, create_history_df

MISSING_CALLSIGN_FIELDS = {"callsign": None, "airline": "Unknown"}


@pytest.mark.parametrize(
    ("others", "outcome", "donor_id"),
    [
        ([created_ago(minutes=15)], "filled", 1),
        (
            [created_ago(minutes=15, microseconds=1), {"icao24": "A1"}],
            "unmatched",
            None,
        ),
        (
            [created_ago(minutes=-1), created_ago(minutes=1), created_ago(minutes=2)],
            "filled",
            2,
        ),
        (
            [created_ago(minutes=-1), created_ago(minutes=-15) | {"callsign": " "}],
            "ambiguous",
            None,
        ),
        (
            [created_ago(minutes=1) | {"lat": 36.3}, created_ago(minutes=2)],
            "unreachable",
            None,
        ),
        ([{"lon": None}], "unreachable", None),
    ],
)
def test_donor_search_returns_expected_outcome_and_donor(
    spark, others, outcome, donor_id
):
    donors = find_callsign_donors(
        create_history_df(spark, [MISSING_CALLSIGN_FIELDS, *others])
    )
    assert_same_rows(donors.select("outcome", "donor.id"), [(outcome, donor_id)])


def test_donor_search_matches_brute_force(spark):
    rng = random.Random(1)
    reports = [
        (f"a{rng.randrange(40)}", rng.randrange(200), rng.choice([None, "", *"AAAAAB"]))
        for _ in range(1200)
    ]
    expected = []
    for report_id, (address, minute, callsign) in enumerate(reports):
        candidates = [
            (-abs(minute - other_minute), other_id, other_callsign)
            for other_id, (other_address, other_minute, other_callsign) in enumerate(
                reports
            )
            if other_callsign
            and other_address == address
            and abs(minute - other_minute) <= 15
        ]
        outcome = {0: "unmatched", 1: "filled"}.get(
            len({other_callsign for *_, other_callsign in candidates}), "ambiguous"
        )
        if not callsign:
            expected.append(
                (
                    report_id,
                    outcome,
                    max(candidates)[1] if outcome == "filled" else None,
                )
            )
    rows = (
        created_ago(minutes=minute) | {"icao24": address, "callsign": callsign}
        for address, minute, callsign in reports
    )
    donors = find_callsign_donors(create_history_df(spark, rows))
    assert_same_rows(
        donors.selectExpr("id", "outcome", "donor.id AS donor_id"), expected
    )


def test_fill_updates_only_labels_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    other_rows = [
        created_ago(minutes=1),
        MISSING_CALLSIGN_FIELDS | created_ago(days=2),
        MISSING_CALLSIGN_FIELDS | {"created_at": None},
    ]
    history = warehouse.history
    history.append(
        create_history_df(
            spark, [MISSING_CALLSIGN_FIELDS | {"altitude": 5.0}, *other_rows]
        )
    )
    folders_before = set(history.snapshot().folders)
    outcomes = fill_callsigns(history).select("id", "outcome")
    assert_same_rows(outcomes, [(0, "filled"), (2, "unmatched"), (3, "unmatched")])
    assert_same_result(
        history.read(), create_history_df(spark, [{"altitude": 5.0}, *other_rows])
    )
    assert len(folders_before - set(history.snapshot().folders)) == 1


def test_donors_are_found_in_one_scan(spark, warehouse):
    row_count = warehouse.history.append(
        create_history_df(
            spark,
            [MISSING_CALLSIGN_FIELDS, created_ago(minutes=1), created_ago(days=1)],
        )
    )
    with rows_moved(spark) as metrics:
        donors = find_callsign_donors(warehouse.history.read()).collect()
    assert [(row.id, row.donor.id) for row in donors] == [(0, 1)]
    assert metrics["read"] == row_count


def test_window_input_prunes_irrelevant_hours_and_avoids_duplicate_skew(
    spark, monkeypatch
):
    window_inputs = []
    original_with_side = naming._with_side

    def spy_with_side(df, *args):
        window_inputs.append(df)
        return original_with_side(df, *args)

    monkeypatch.setattr(naming, "_with_side", spy_with_side)
    rows = [
        *[MISSING_CALLSIGN_FIELDS, created_ago(minutes=1)] * 2000,
        created_ago(hours=5),
        {"icao24": "b2"},
    ]
    outcomes = (
        find_callsign_donors(create_history_df(spark, rows)).groupBy("outcome").count()
    )
    assert_same_rows(outcomes, [("filled", 2000)])
    assert (
        window_inputs[0]
        .where(F.isnull("unnamed"))
        .select("icao24", "hour")
        .distinct()
        .count()
        == 1
    )
    assert window_inputs[0].where(F.isnotnull("unnamed")).count() == 2000
    assert (
        window_inputs[0]
        .groupBy(*naming._WINDOW_PARTITION_KEY)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 20
    )


def test_incomplete_rows_and_duplicate_ids_each_get_an_outcome(spark):
    cases = [
        ({"id": 1}, "filled"),
        ({"id": 1}, "filled"),
        ({"id": 1, "lat": 50.0}, "unreachable"),
        ({"id": None}, "filled"),
        ({"id": None, "lat": None, "lon": None}, "unreachable"),
        ({"id": 2, "callsign": ""}, "filled"),
        ({"id": 3, "lat": float("nan")}, "unreachable"),
        ({"id": 4, "icao24": None}, "unmatched"),
        ({"id": 5, "icao24": ""}, "unmatched"),
        ({"id": 6, "created_at": None}, "unmatched"),
    ]
    rows_with_callsign = [{}, {"icao24": None}, {"icao24": ""}, {"created_at": None}]
    logs = create_history_df(
        spark,
        [*rows_with_callsign, *(MISSING_CALLSIGN_FIELDS | row for row, _ in cases)],
    )
    outcomes = find_callsign_donors(logs).select("id", "outcome")
    assert_same_rows(outcomes, [(row["id"], outcome) for row, outcome in cases])
    assert find_callsign_donors(create_history_df(spark, [])).isEmpty()
