"""Tests for topic field and type profiling, using Python's JSON parser as the reference."""

import json
import random
from collections import Counter

from flightpulse.analytics.schema_drift import profile_hourly_field_types
from flightpulse.schemas import REPORT_FIELDS
from flightpulse.sources.dataset import load
from tests.compare import assert_same_rows
from tests.frames import fail, messages

JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "decimal",
    str: "string",
    list: "array",
    dict: "object",
}


def infer_field_types(payload):
    try:
        fields = json.loads(
            (payload or b"").decode(errors="replace"), parse_constant=fail
        ).items()
    except (ValueError, OSError, AttributeError):
        return {None: "unreadable"}
    observed_types = {name: JSON_TYPE_NAMES[type(value)] for name, value in fields}
    return dict.fromkeys(REPORT_FIELDS, "absent") | observed_types


def assert_field_type_counts(messages_df):
    hourly_counts, type_counts = Counter(), Counter()
    for message in messages_df.collect():
        hour = message.received_at.replace(minute=0, second=0, microsecond=0)
        hourly_counts[hour] += 1
        type_counts.update(
            (hour, *entry) for entry in infer_field_types(message.msg_value).items()
        )
    expected = [
        (
            hour,
            name,
            json_type,
            name in REPORT_FIELDS,
            count,
            count / hourly_counts[hour],
        )
        for (hour, name, json_type), count in type_counts.items()
    ]
    assert_same_rows(profile_hourly_field_types(messages_df), expected)


def test_profiles_exported_topic(spark, data_dir):
    assert_field_type_counts(load(spark, data_dir, "flight_messages"))


def test_profiles_literal_variants_duplicate_keys_and_malformed_json(spark):
    # These messages and their corrupted variants are synthetic.
    valid_payloads = [
        r'{"a":1,"b":1.0,"c":1e3,"d":-0,"e":"1","f":"NaN","g":1e999,"h":"true","":"","A":[]}',
        r'{"icao24":1,"\u0069cao24":null,"x":{"icao24":"\"}"},"y":["\\",{}],"y":false}',
    ]
    payloads = [
        *valid_payloads,
        None,
        "",
        "{}",
        " {} ",
        "null",
        "5",
        '""',
        "[{}]",
        "{},{}",
        "{}]",
        "{'a':1}",
    ]
    payloads += [
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\n"}',
        '{"a":["\\x"]}',
        '{"a":' + "9" * 60 + "}",
    ]
    payloads += [json.dumps({"long": '"\\' * 50_000})]
    rng = random.Random(1)
    for payload in valid_payloads * 300:
        index = rng.randrange(len(payload))
        payloads.append(
            payload[:index] + rng.choice(["", *'"\\{}[],:1 ']) + payload[index + 1 :]
        )
    assert_field_type_counts(messages(spark, payloads))
