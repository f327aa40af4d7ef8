"""Callsign-to-airline lookup, unmapped airline codes and callsign change history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.functions.measures import most_frequent
from flightpulse.functions.text import airline_code, is_non_empty
from flightpulse.operators.airlines import with_airline, with_carrier_class
from flightpulse.operators.joins import broadcast_if_small
from flightpulse.operators.ordered import BLOCK_COLUMN, OrderedGroups, with_row_number
from flightpulse.session import materialize


def build_airline_lookup(
    reports: DataFrame, airline_codes: DataFrame, carrier_classes: DataFrame
) -> DataFrame:
    """Return each distinct callsign with its code, airline, carrier class and message count."""
    return (
        reports.groupBy("callsign")
        .agg(F.count("*").alias("messages"))
        .transform(with_airline, airline_codes)
        .transform(with_carrier_class, carrier_classes)
        .withColumn("code", airline_code("callsign"))
        .select("callsign", "code", "airline", "carrier_class", "messages")
    )


def find_unmapped_codes(logs: DataFrame, airline_codes: DataFrame) -> DataFrame:
    """Return observed codes missing from ``airline_codes``; ``priority`` 1 has the most reports."""
    unmapped = (
        logs.where(is_non_empty("callsign"))
        .groupBy("callsign", "icao24")
        .agg(F.count("*").alias("rows"), F.max("created_at").alias("last_seen"))
        .withColumn("code", airline_code("callsign"))
        .where(is_non_empty("code"))
        .join(broadcast_if_small(airline_codes.select("code")), "code", "left_anti")
    )
    callsign_and_address_counts = unmapped.groupingSets(
        [["code", "callsign"], ["code", "icao24"]], "code", "callsign", "icao24"
    ).agg(F.sum("rows").alias("rows"), F.max("last_seen").alias("last_seen"))
    code_stats = callsign_and_address_counts.groupBy("code").agg(
        F.sum(F.when(F.col("callsign").isNotNull(), F.col("rows"))).alias("reports"),
        F.count_if(is_non_empty("icao24")).alias("aircraft"),
        most_frequent("callsign", "rows").alias("top_callsign"),
        F.max("last_seen").alias("last_seen"),
    )
    stats_with_sort_key = materialize(code_stats).withColumn(
        "_rarity", -F.col("reports")
    )
    return with_row_number(
        stats_with_sort_key, [], ["_rarity", "code"], "priority"
    ).drop("_rarity")


def build_callsign_periods(logs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per address from runs of consecutive reports with the same callsign.

    Each period is valid until the next begins, and the last is open-ended. High-volume addresses are
    split into blocks to handle skew, and periods spanning blocks are merged from their segments.
    """
    valid_reports = logs.where(
        is_non_empty("icao24")
        & is_non_empty("callsign")
        & F.col("created_at").isNotNull()
    ).select("icao24", "created_at", "id", "callsign")
    groups = OrderedGroups(
        valid_reports, ["icao24"], ["created_at", "id"], carry=["callsign"]
    )
    cumulative_window = groups.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    segments = (
        groups.rows.withColumn(
            "opens", ~F.col("callsign").eqNullSafe(groups.previous().callsign)
        )
        .withColumn("opened", F.count_if("opens").over(cumulative_window))
        .groupBy("icao24", BLOCK_COLUMN, "opened", "callsign")
        .agg(F.min("created_at").alias("valid_from"), F.count("*").alias("reports"))
    )
    segments_with_offsets = groups.with_outside_totals(
        materialize(segments), (F.col("opened") > 0).cast("int")
    )
    # Emit each segment twice: for its own period, and to supply ``valid_to`` for the previous one.
    is_own_period = F.col("periods_back") == 0
    return (
        segments_with_offsets.withColumn(
            "periods_back", F.explode(F.array(F.lit(0), F.lit(1)))
        )
        .withColumn(
            "period_no", F.col("_before") + F.col("opened") - F.col("periods_back")
        )
        .where(F.col("period_no") > 0)
        .groupBy("icao24", "period_no")
        .agg(
            F.max(F.when(is_own_period, F.col("callsign"))).alias("callsign"),
            F.min(F.when(is_own_period, F.col("valid_from"))).alias("valid_from"),
            F.min(F.when(~is_own_period, F.col("valid_from"))).alias("valid_to"),
            F.sum(F.when(is_own_period, F.col("reports"))).alias("reports"),
        )
    )
