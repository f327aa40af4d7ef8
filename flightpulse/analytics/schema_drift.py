"""Detect schema drift by comparing the fields and types on the topic with the declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.columns import case_when
from flightpulse.functions.text import decode_utf8
from flightpulse.functions.times import HOUR, floor_time
from flightpulse.operators.joins import join_null_safe
from flightpulse.schemas import REPORT_FIELDS
from flightpulse.sources.json_objects import with_json_fields


def profile_hourly_field_types(messages: DataFrame) -> DataFrame:
    """Compute the message count and hourly share per arrival hour, top-level field and JSON type.

    A missing declared field has the type ``absent``, and a duplicate key uses its last occurrence.
    A message that is not a complete JSON object is ``unreadable``, with a null field name. Most
    messages share a schema, so they are counted per schema before being exploded into fields.
    """
    hourly_df = messages.select(
        floor_time("received_at", HOUR).alias("hour_start"), "msg_value"
    )
    schema_counts_df = (
        with_json_fields(hourly_df, decode_utf8("msg_value"))
        .groupBy("hour_start", "field_names", "json_types")
        .count()
    )
    all_field_names = F.array_union("field_names", F.lit(list(REPORT_FIELDS)))
    index_from_end = F.array_position("last_first", F.col("field_name")).cast("int")
    json_type = case_when(
        [(index_from_end.isNull(), "unreadable"), (index_from_end == 0, "absent")],
        F.element_at("json_types", -index_from_end),
    )
    is_declared = F.coalesce(F.col("field_name").isin(*REPORT_FIELDS), F.lit(False))
    field_counts_df = (
        schema_counts_df.withColumn("last_first", F.reverse("field_names"))
        .withColumn("field_name", F.explode_outer(all_field_names))
        .withColumns({"json_type": json_type, "declared": is_declared})
        .groupBy("hour_start", "field_name", "json_type", "declared")
        .agg(F.sum("count").alias("messages"))
    )
    return (
        join_null_safe(
            field_counts_df, hourly_df.groupBy("hour_start").count(), ["hour_start"]
        )
        .withColumn("share", F.col("messages") / F.col("count"))
        .drop("count")
    )
