"""Snapshots, messages, topics and exports. All broken documents here are made up for the tests."""

import json
import math
from datetime import UTC, datetime
from unittest.mock import ANY, patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from flightpulse import schemas
from flightpulse.jobs.restore import restore
from flightpulse.jobs.snapshots import build_snapshot_messages
from flightpulse.plans.defaults import NOW
from flightpulse.plans.feed import home_box_reports
from flightpulse.settings import PATH_RANGE
from flightpulse.sources import dataset, topic
from flightpulse.sources.messages import (
    to_history_rows,
    decode_as_text,
    decode,
    parse_reports_in_box,
)
from flightpulse.sources.snapshots import STATE_FIELDS, parse_aircraft_states
from tests.compare import assert_same_result, assert_same_rows, collect_rows
from tests.frames import fail, create_df, messages

SAMPLE_REPORT = {
    "timestamp": 1700000000,
    "icao24": "a1b2c3",
    "callsign": "KAL123",
    "country": "Île",
    "longitude": 126.5,
    "latitude": 36.25,
    "altitude": 10058.5,
    "velocity": 231,
}


def decode_to_rows(spark, *payloads):
    return collect_rows(
        decode(messages(spark, payloads)).select(*schemas.REPORT_FIELDS)
    )


def test_decode_returns_nulls_unless_payload_is_single_json_object(spark):
    valid = json.dumps(SAMPLE_REPORT)
    malformed = [
        None,
        "",
        "null",
        "busy",
        valid[:-1],
        valid + "x",
        f"[{valid}]",
        f"{valid},{valid}",
    ]
    malformed += [valid.replace('"', "'"), valid + "]", valid + valid]
    malformed += [valid + ",null] junk", valid + ",{}] junk"]
    assert decode_to_rows(spark, *malformed) == [dict.fromkeys(SAMPLE_REPORT)] * len(
        malformed
    )
    assert decode(messages(spark, malformed)).where("is_object").isEmpty()


@pytest.mark.parametrize(
    ("field", "value"),
    [
        ("timestamp", "1700000000"),
        ("timestamp", 1700000000.5),
        ("timestamp", 2**64),
        ("latitude", "36.25"),
        ("latitude", [36.25]),
        ("longitude", {"latitude": 1}),
        ("velocity", True),
        ("velocity", "Infinity"),
    ],
)
def test_type_mismatch_nulls_only_affected_field(spark, field, value):
    assert decode_to_rows(spark, json.dumps(SAMPLE_REPORT | {field: value})) == [
        SAMPLE_REPORT | {field: None}
    ]


def test_single_precision_overflow_rounds_to_infinity(spark):
    report = SAMPLE_REPORT | {
        "altitude": 1e39,
        "velocity": -1e39,
        "latitude": "-Infinity",
    }
    expected_fields = {"altitude": math.inf, "velocity": -math.inf, "latitude": None}
    assert decode_to_rows(spark, json.dumps(report)) == [
        SAMPLE_REPORT | expected_fields
    ]


def test_snapshot_parsing_does_not_coerce_to_numbers_or_booleans(spark):
    states = [
        ["a1", None, 7, "1", 2.5, "12.5d", "Infinity", "12.5", "y"],
        ["b2", None, "", 1, -2, 12.5, 1e-7, 12, True],
        ["c3", None, None, True, [], {}, None, False, 1],
    ]
    polls_df = create_df(
        spark, schemas.POLLS_SCHEMA, [(1, NOW, 200, json.dumps({"states": states}))]
    )
    parsed_df = parse_aircraft_states(polls_df).select(*list(STATE_FIELDS)[:9])
    assert_same_rows(
        parsed_df, [("a1", None, "7", *[None] * 6), states[1], ("c3", *[None] * 8)]
    )


def test_field_matching_is_case_sensitive_and_top_level_only(spark):
    [report] = decode_to_rows(
        spark, '{"ICAO24": "x", "more": {"icao24": "y"}, "altitude": "NaN"}'
    )
    assert report["icao24"] is None
    assert math.isnan(report["altitude"])


def test_bounding_box_filter_uses_single_precision_positions(spark):
    payloads = [
        json.dumps(SAMPLE_REPORT | {"latitude": lat})
        for lat in (39.0000001, 39.00001, "NaN", None)
    ]
    assert_same_rows(
        parse_reports_in_box(messages(spark, payloads)).select("lat"), [(39.0,)]
    )


def test_history_ids_are_unique_and_follow_arrival_order(spark, awkward_dir):
    reports_df = home_box_reports(spark, awkward_dir).orderBy(
        *topic.ARRIVAL_ORDER_COLUMNS
    )
    ids = [row.id for row in to_history_rows(reports_df).collect()]
    assert ids == sorted(set(ids))


def test_snapshot_produces_one_message_per_state_with_address(spark):
    states = [
        ["", "NOKEY"],
        ["zz", None],
        [],
        "no array",
        [
            "a1b2c3",
            "KAL123\u3000 ",
            "Île",
            1,
            2,
            126.5,
            36.25,
            10058.5,
            False,
            231,
            [1, 2],
        ],
    ]
    body = json.dumps({"time": 1700000000, "states": states})
    polls = [(1, NOW, 200, body)] * 2 + [
        (2, NOW, 503, body),
        (3, NOW, 200, '{"states": null}'),
    ]
    published_df = decode_as_text(
        build_snapshot_messages(create_df(spark, schemas.POLLS_SCHEMA, polls))
    ).orderBy("msg_offset")

    assert [
        (row.key_text, json.loads(row.value_text)) for row in published_df.collect()
    ] == [
        (
            "zz",
            dict.fromkeys(SAMPLE_REPORT) | {"timestamp": 1700000000, "icao24": "zz"},
        ),
        ("a1b2c3", SAMPLE_REPORT),
    ]


def test_folder_topic_publish_is_idempotent_per_label(spark, warehouse):
    for label in ("first", "first", "second"):
        warehouse.topic.publish(messages(spark, ["{}"]), label)
    assert warehouse.topic.read().count() == 2


def test_failed_publish_is_not_visible_to_readers(spark, warehouse):
    def write_and_fail(path):
        messages(spark, ["{}"]).write.parquet(path)
        fail()

    with pytest.raises(OSError, match="made up"):
        warehouse.topic.folder.publish("segment", write_and_fail)
    assert warehouse.topic.read().isEmpty()


def test_kafka_topic_reads_and_writes_through_connector(spark):
    kafka_topic = topic.KafkaTopic(spark, "host:1", "t")
    record = (b"k", b"v", 3, 42, datetime(2025, 11, 2, 5, 30, 0, 250_000, UTC))
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    with patch.object(
        DataFrameReader, "load", return_value=create_df(spark, schema, [record])
    ) as mock_load:
        received_df = kafka_topic.read()
    with patch.object(DataFrameWriter, "save") as mock_save:
        kafka_topic.publish(received_df)

    connector_options = {"format": "kafka", "kafka.bootstrap.servers": "host:1"}
    mock_load.assert_called_once_with(
        **connector_options, subscribe="t", minPartitions=ANY
    )
    mock_save.assert_called_once_with(**connector_options, topic="t")
    expected = (42, 3, b"k", b"v", datetime(2025, 11, 2, 5, 30, 0, 250_000))
    assert_same_result(
        received_df, create_df(spark, schemas.MESSAGES_SCHEMA, [expected])
    )
    assert collect_rows(topic.to_kafka_records(received_df)) == [
        {"key": b"k", "value": b"v"}
    ]


def test_kafka_options_override_defaults(spark):
    assert (
        topic.KafkaTopic(spark, "host:1", "t").stream_options()["startingOffsets"]
        == "latest"
    )
    kafka_topic = topic.KafkaTopic(
        spark, "host:1", "t", {"startingOffsets": "earliest"}
    )
    expected = {
        "kafka.bootstrap.servers": "host:1",
        "subscribe": "t",
        "startingOffsets": "earliest",
    }
    assert expected.items() <= kafka_topic.stream_options().items()


def test_warehouse_time_range_read_prunes_day_partitions(spark, warehouse, awkward_dir):
    restore(warehouse, awkward_dir, "flight_logs")
    warehouse_df, exported_df = (
        dataset.load_history(spark, folder, NOW - PATH_RANGE, NOW)
        for folder in (warehouse.root, awkward_dir)
    )
    assert {path.split("/")[-2] for path in warehouse_df.inputFiles()} == {
        "day=2025-11-03"
    }
    assert_same_result(warehouse_df, exported_df)


def test_only_airline_lists_are_optional(spark, tmp_path):
    assert dataset.load(spark, tmp_path, "airline_codes").count() == 47
    with pytest.raises(FileNotFoundError):
        dataset.load(spark, tmp_path, "flight_logs")
