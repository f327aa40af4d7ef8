"""Metrics for feed health, message delivery latency and topic partitioning."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.functions.columns import case_when
from flightpulse.functions.text import null_if_empty
from flightpulse.functions.times import EPOCH, HOUR, floor_time, timestamp_lit
from flightpulse.operators.ordered import exact_median, with_previous
from flightpulse.session import materialize
from flightpulse.sources.messages import decode
from flightpulse.sources.snapshots import (
    HTTP_OK,
    HTTP_RATE_LIMITED,
    state_field_as_text,
    state_values,
    with_snapshot,
)

LATENESS_THRESHOLD = timedelta(minutes=15)

_STATE_QUALITY_CHECKS = {
    "keyless": lambda state: null_if_empty(
        state_field_as_text(state, "icao24")
    ).isNull(),
    "no_callsign": lambda state: state_field_as_text(state, "callsign").isNull(),
    "no_position": lambda state: (
        state_field_as_text(state, "longitude").isNull()
        | state_field_as_text(state, "latitude").isNull()
    ),
}


def summarise_snapshot_health(polls: DataFrame) -> DataFrame:
    """Return hourly counts of polls by outcome and of states failing quality checks in usable polls.

    Each poll is reduced to counts on the map side, so response bodies are never shuffled.
    """
    status = F.col("http_status")
    states = F.col("snapshot.states")
    failure_conditions = {
        "rate_limited": status == HTTP_RATE_LIMITED,
        "failed": ~status.eqNullSafe(HTTP_OK),
        "unreadable": F.isnull("snapshot"),
        "no_states": states.isNull() | (F.size(states) == 0),
    }
    outcome = case_when(
        [(condition, name) for name, condition in failure_conditions.items()], "usable"
    )
    usable_states = F.when(outcome == "usable", F.transform(states, state_values))
    poll_stats = (
        with_snapshot(polls)
        .withColumns(
            {"outcome": outcome, "values": F.coalesce(usable_states, F.array())}
        )
        .select(
            "poll_id",
            floor_time("fetched_at", HOUR).alias("hour_start"),
            "outcome",
            F.size("values").alias("states"),
            *(
                F.size(F.filter("values", check)).alias(name)
                for name, check in _STATE_QUALITY_CHECKS.items()
            ),
        )
        .distinct()
    )
    return poll_stats.groupBy("hour_start").agg(
        F.count("*").alias("polls"),
        *(
            F.count_if(F.col("outcome") == name).alias(name)
            for name in (*failure_conditions, "usable")
        ),
        *(F.sum(name).alias(name) for name in ("states", *_STATE_QUALITY_CHECKS)),
    )


def compute_delivery_delay(
    messages: DataFrame, lateness_threshold: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Compute delay statistics and late and out-of-order counts per topic partition and arrival hour.

    Delay is the number of seconds from event time to arrival. A message is out of order if the
    previous message with the same key has a later event time, even if it arrived in a different hour.
    """
    event_time = F.col("sent")
    arrival_time = (F.col("received_at") - timestamp_lit(EPOCH)).cast("decimal(20,6)")
    delays = materialize(
        decode(messages, "timestamp")
        .withColumnRenamed("timestamp", "sent")
        .where(event_time.isNotNull())
        .select(
            "topic_partition",
            "msg_key",
            "msg_offset",
            "sent",
            floor_time("received_at", HOUR).alias("hour_start"),
            (arrival_time - event_time).cast("double").alias("delay"),
        )
    )
    group_keys = ["topic_partition", "hour_start"]
    is_out_of_order = F.col("msg_key").isNotNull() & (
        event_time < F.col("previous.sent")
    )
    return (
        with_previous(delays, ["msg_key", "topic_partition"], ["msg_offset"], ["sent"])
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("messages"),
            F.max("delay").alias("max_delay"),
            F.count_if(F.col("delay") > lateness_threshold.total_seconds()).alias(
                "late"
            ),
            F.count_if(is_out_of_order).alias("out_of_order"),
        )
        .join(exact_median(delays, group_keys, "delay", "median_delay"), group_keys)
        .select(
            *group_keys, "messages", "median_delay", "max_delay", "late", "out_of_order"
        )
    )


def audit_topic_partitioning(messages: DataFrame) -> DataFrame:
    """Check per topic partition whether keying by address preserves each aircraft's report order.

    Ordering is not guaranteed for ``keyless`` or ``wrongly_keyed`` messages, or for ``split_keys``,
    which also occur in another partition. ``missing_offsets`` suggests message loss, and a high
    ``busiest_key_share`` indicates a hot key.
    """
    has_key = (F.length("msg_key") > 0).eqNullSafe(True)
    # Each key's window has at most one row per topic partition.
    is_split = F.count("*").over(Window.partitionBy("msg_key")) > 1
    key_stats = (
        decode(messages, "icao24")
        .groupBy("topic_partition", "msg_key")
        .agg(
            F.count("*").alias("rows"),
            F.min("msg_offset").alias("first"),
            F.max("msg_offset").alias("last"),
            F.count_if(F.col("msg_key") != F.col("icao24").cast("binary")).alias(
                "wrong"
            ),
        )
        .withColumn("is_split", is_split)
    )

    def zero_if_keyless(column: str) -> Column:
        return F.when(has_key, F.col(column)).otherwise(0)

    return key_stats.groupBy("topic_partition").agg(
        F.sum("rows").alias("messages"),
        (F.max("last") - F.min("first") + 1 - F.sum("rows")).alias("missing_offsets"),
        F.sum(F.col("rows") - zero_if_keyless("rows")).alias("keyless"),
        F.sum(zero_if_keyless("wrong")).alias("wrongly_keyed"),
        F.count_if(has_key).alias("keys"),
        F.count_if(has_key & F.col("is_split")).alias("split_keys"),
        (F.max(zero_if_keyless("rows")) / F.sum("rows")).alias("busiest_key_share"),
    )
