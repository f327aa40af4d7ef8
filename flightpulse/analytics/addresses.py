"""Detect ICAO addresses that do not map one-to-one to an aircraft."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.measures import count_agg, min_agg
from flightpulse.functions.text import is_non_empty, null_if_empty
from flightpulse.functions.times import HOUR, period_number
from flightpulse.operators.components import with_component
from flightpulse.operators.joins import broadcast_if_small, with_group_aggregates
from flightpulse.operators.tracks import filter_located_reports
from flightpulse.session import materialize

# Reports with the same timestamp that are further apart than this come from different aircraft.
CONFLICT_SPREAD_DEGREES = 0.125

_ADDRESS_TIME_KEY = ["icao24", "created_at"]


def position_spread() -> Column:
    """Return the larger of a group's latitude and longitude ranges, in degrees."""
    return F.greatest(*(F.max(axis) - F.min(axis) for axis in ("lat", "lon")))


def find_position_conflicts(
    logs: DataFrame, max_spread: float = CONFLICT_SPREAD_DEGREES
) -> DataFrame:
    """Return the (address, timestamp) pairs whose position spread exceeds ``max_spread`` degrees."""
    return (
        filter_located_reports(logs)
        .groupBy(*_ADDRESS_TIME_KEY)
        .agg(position_spread().alias("spread"))
        .where(F.col("spread") > max_spread)
        .select(*_ADDRESS_TIME_KEY)
    )


def summarise_address_conflicts(
    logs: DataFrame, max_spread: float = CONFLICT_SPREAD_DEGREES
) -> DataFrame:
    """Summarise position conflicts per address: count, time range, and positions and callsigns involved."""
    conflicts = broadcast_if_small(
        materialize(find_position_conflicts(logs, max_spread))
    )
    conflicting_reports = filter_located_reports(logs).join(
        conflicts, _ADDRESS_TIME_KEY, "left_semi"
    )
    callsign_counts = conflicting_reports.groupBy("icao24").agg(
        F.count_distinct(null_if_empty("callsign")).alias("callsigns")
    )
    return (
        conflicting_reports.groupBy(*_ADDRESS_TIME_KEY)
        .agg(F.count_distinct("lat", "lon").alias("positions"))
        .groupBy("icao24")
        .agg(
            F.count("*").alias("conflicts"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            F.max("positions").alias("max_positions"),
        )
        .join(callsign_counts, "icao24")
    )


def cluster_linked_addresses(logs: DataFrame) -> DataFrame:
    """Find connected components of addresses, linking those that share a callsign in the same hour.

    Each address is linked only to the smallest address sharing its callsign and hour. This gives the
    same components as pairwise links while keeping the edge count linear.
    """
    callsign_usage = materialize(
        logs.where(is_non_empty("icao24"))
        .select("icao24", "callsign", period_number("created_at", HOUR).alias("hour"))
        .distinct()
    )
    edges = with_group_aggregates(
        callsign_usage.where(is_non_empty("callsign") & F.col("hour").isNotNull()),
        ["callsign", "hour"],
        "icao24",
        first_user=min_agg("icao24"),
    ).select("icao24", "first_user")
    components = with_component(
        callsign_usage.select("icao24").distinct(), "icao24", edges
    )
    return with_group_aggregates(
        components, ["component"], "icao24", group_size=count_agg()
    ).select("icao24", F.col("component").alias("group_icao24"), "group_size")


def find_heavy_hitters(logs: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return addresses and callsigns with at least ``min_share`` of the reports for their ``kind``.

    Counts are exact. Partial aggregation before the shuffle makes hot keys the cheapest to count.
    """
    counts = materialize(
        logs.unpivot([], ["icao24", "callsign"], "kind", "sender")
        .where(is_non_empty("sender"))
        .groupBy("kind", "sender")
        .agg(F.count("*").alias("reports"))
    )
    totals_by_kind = counts.groupBy("kind").agg(F.sum("reports").alias("all_reports"))
    return (
        counts.join(F.broadcast(totals_by_kind), "kind")
        .where(F.col("reports") / F.col("all_reports") >= min_share)
        .select("kind", "sender", "reports")
    )
