"""Validate messages, store valid ones as typed rows and quarantine invalid ones with a reason."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse import schemas
from flightpulse.functions.columns import case_when
from flightpulse.functions.geo import is_inside_box
from flightpulse.functions.text import is_non_empty
from flightpulse.session import materialize, run_concurrently
from flightpulse.settings import HOME_BOX, BoundingBox
from flightpulse.sources.messages import decode
from flightpulse.sources.partitioning import TimePartitioning
from flightpulse.sources.table import Table
from flightpulse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_WORLD_BOX = BoundingBox(lat_min=-90.0, lat_max=90.0, lon_min=-180.0, lon_max=180.0)

_ARRIVAL_PARTITIONING = TimePartitioning("received_at")


class ValidationResult(NamedTuple):
    verdicts: DataFrame
    counts: dict[str, int]
    accepted: Table
    quarantine: Table


def validation_verdict(box: BoundingBox = HOME_BOX) -> Column:
    """Return the name of the first validation rule that a decoded message fails, or ``ok``."""
    rules = {
        "empty": F.length("msg_value") > 0,
        "malformed": F.col("is_object"),
        "no_key": is_non_empty("icao24"),
        "no_time": F.col("timestamp").isNotNull(),
        "no_position": is_inside_box(_WORLD_BOX, "latitude", "longitude"),
        "outside_box": is_inside_box(box, "latitude", "longitude"),
    }
    failures = [
        (~condition.eqNullSafe(True), name) for name, condition in rules.items()
    ]
    return case_when(failures, otherwise="ok")


def is_accepted() -> Column:
    return F.col("verdict") == "ok"


def is_invalid() -> Column:
    """Check whether a message should be quarantined.

    A well-formed message outside the bounding box is neither accepted nor invalid.
    """
    return ~F.col("verdict").isin("ok", "outside_box")


def with_verdict(messages_df: DataFrame, box: BoundingBox = HOME_BOX) -> DataFrame:
    """Decode a batch or stream and add ``verdict``. Only invalid messages keep the raw payload."""
    validated_df = decode(messages_df).withColumn("verdict", validation_verdict(box))
    return validated_df.withColumn(
        "msg_value", F.when(is_invalid(), F.col("msg_value"))
    )


def get_accepted_table(warehouse: Warehouse, name: str = "accepted_reports") -> Table:
    schema = f"topic_partition int, msg_offset bigint, received_at timestamp_ntz, {schemas.REPORT_SCHEMA}"
    return warehouse.table(name, schema, _ARRIVAL_PARTITIONING)


def get_quarantine_table(warehouse: Warehouse, name: str = "quarantine") -> Table:
    return warehouse.table(
        name, f"{schemas.MESSAGES_SCHEMA}, verdict string", _ARRIVAL_PARTITIONING
    )


def validate_messages(
    messages_df: DataFrame, warehouse: Warehouse, box: BoundingBox = HOME_BOX
) -> ValidationResult:
    """Validate messages and overwrite the accepted and quarantine tables, parsing only once."""
    accepted_table = get_accepted_table(warehouse)
    quarantine_table = get_quarantine_table(warehouse)
    validated_df = materialize(with_verdict(messages_df, box))
    counts, *_ = run_concurrently(
        messages_df.sparkSession,
        lambda: dict(validated_df.groupBy("verdict").count().collect()),
        lambda: accepted_table.overwrite(validated_df.where(is_accepted())),
        lambda: quarantine_table.overwrite(validated_df.where(is_invalid())),
    )
    log.info("messages per verdict: %s", counts)
    verdicts_df = validated_df.select("topic_partition", "msg_offset", "verdict")
    return ValidationResult(verdicts_df, counts, accepted_table, quarantine_table)
