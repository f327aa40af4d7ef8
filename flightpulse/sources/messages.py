"""Encode and decode topic messages, keyed by aircraft address with one JSON report as the value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse import schemas
from flightpulse.functions.geo import is_inside_box
from flightpulse.functions.text import is_non_empty, decode_utf8
from flightpulse.functions.times import from_epoch_seconds
from flightpulse.settings import HOME_BOX, BoundingBox
from flightpulse.sources.json_objects import with_json_object


def encode_message() -> list[Column]:
    """Serialize the report fields into ``msg_key`` and ``msg_value``, including null fields."""
    report = F.struct(*schemas.REPORT_FIELDS)
    return [
        F.col("icao24").cast("binary").alias("msg_key"),
        F.to_json(report, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
    ]


def decode_as_text(messages: DataFrame) -> DataFrame:
    """Decode the raw key and value as UTF-8 text, without parsing or truncating them."""
    return messages.select(
        "topic_partition",
        "msg_offset",
        decode_utf8("msg_key").alias("key_text"),
        decode_utf8("msg_value").alias("value_text"),
    )


def decode(messages: DataFrame, *fields: str) -> DataFrame:
    """Add the given report fields (all by default) and ``is_object``, true if the value parsed.

    Malformed input never fails the job: missing or mistyped fields are null. Fields that are not
    requested are skipped, which saves up to half of the parsing cost.
    """
    text = F.col("msg_value").cast("string")
    field_types = {
        name: schemas.REPORT_FIELDS[name] for name in fields or schemas.REPORT_FIELDS
    }
    schema = ", ".join(f"{name} {data_type}" for name, data_type in field_types.items())

    def extract_field(name: str) -> Column:
        value = F.col("_report")[name]
        if field_types[name] == "float":
            # Spark cannot accept "NaN" without also accepting "Infinity", so reparse strictly to
            # distinguish a literal "Infinity" from a float overflow such as 1e39.
            strict_value = F.from_json(
                text, f"{name} float", {"allowNonNumericNumbers": "false"}
            )[name]
            value = F.when(F.abs(value) == float("inf"), strict_value).otherwise(value)
        return value.alias(name)

    parsed = with_json_object(messages, "_report", text, schema)
    is_object = F.col("_report").isNotNull().alias("is_object")
    return parsed.select(*messages.columns, is_object, *map(extract_field, field_types))


def parse_reports(messages: DataFrame, *extra_fields: str) -> DataFrame:
    """Parse each batch or streaming message into a report with the tables' column names and types.

    Each report has ``report_time``, the raw ``timestamp`` it was derived from, ``lat``, ``lon`` and
    any ``extra_fields``.
    """
    float_fields = [
        name for name in extra_fields if schemas.REPORT_FIELDS[name] == "float"
    ]
    return (
        decode(messages, "timestamp", "latitude", "longitude", *extra_fields)
        .withColumnsRenamed({"latitude": "lat", "longitude": "lon"})
        .withColumns(
            {name: F.col(name).cast("double") for name in ("lat", "lon", *float_fields)}
        )
        .withColumn("report_time", from_epoch_seconds("timestamp"))
        .drop("msg_key", "msg_value", "is_object")
    )


def parse_reports_in_box(
    messages: DataFrame, *extra_fields: str, box: BoundingBox = HOME_BOX
) -> DataFrame:
    """Return the reports inside ``box``. Malformed messages have no position and are dropped."""
    return parse_reports(messages, *extra_fields).where(is_inside_box(box))


def to_history_rows(labelled_reports: DataFrame) -> DataFrame:
    """Convert reports to the history table schema.

    The ``id`` is derived from the message's offset and partition, so it needs no counter, is stable
    across retries and sorts like ``ARRIVAL_ORDER_COLUMNS``. Setting bit 62 avoids collisions with
    imported serial IDs and leaves room for 1024 topic partitions and offsets below 2 ** 52.
    """
    message_position = F.shiftleft("msg_offset", 10).bitwiseOR(F.col("topic_partition"))
    return labelled_reports.select(
        message_position.bitwiseOR(1 << 62).alias("id"),
        *schemas.REPORT_COLUMNS,
        F.col("report_time").alias("created_at"),
    )


def is_trackable() -> Column:
    """Return whether a report has both an aircraft address and a report time."""
    return is_non_empty("icao24") & F.col("report_time").isNotNull()
