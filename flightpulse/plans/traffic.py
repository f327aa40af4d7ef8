"""Traffic statistics and map layers."""

from pyspark.sql import DataFrame, SparkSession

from flightpulse.analytics import addresses, callsigns, estimates, maps, traffic
from flightpulse.jobs import statistics
from flightpulse.sources.dataset import load
from flightpulse.sources.messages import parse_reports
from flightpulse.sources.warehouse import Warehouse


def minute_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports and aircraft per minute, with a 15-minute rolling total."""
    return traffic.compute_minute_volume(load(spark, data_dir, "flight_logs"))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by day, carrier class and airline, with subtotals."""
    return traffic.build_traffic_rollup(
        load(spark, data_dir, "flight_logs"), load(spark, data_dir, "carrier_classes")
    )


def airline_daily_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by report count for each day."""
    return traffic.rank_airlines_daily(load(spark, data_dir, "flight_logs"))


def country_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate topic traffic by registration country, worldwide and in the home bounding box."""
    messages = load(spark, data_dir, "flight_messages")
    return traffic.summarise_country_traffic(
        parse_reports(messages, "icao24", "country", "altitude")
    )


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the callsign codes missing from the airline lookup table, busiest first."""
    return callsigns.find_unmapped_codes(
        load(spark, data_dir, "flight_logs"), load(spark, data_dir, "airline_codes")
    )


def approx_aircraft_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly distinct aircraft per airline from stored daily sketches."""
    sketch_table = statistics.get_sketch_table(Warehouse.scratch(spark, "sketches"))
    statistics.store_aircraft_sketches(
        load(spark, data_dir, "flight_logs"), sketch_table
    )
    return estimates.estimate_aircraft_counts(sketch_table.read())


def approx_airline_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate velocity and altitude percentiles per airline."""
    return estimates.estimate_airline_quantiles(load(spark, data_dir, "flight_logs"))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter addresses and callsigns in the history table."""
    return addresses.find_heavy_hitters(load(spark, data_dir, "flight_logs"))


def map_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the live map at 15-minute intervals."""
    return maps.build_map_replay(load(spark, data_dir, "flight_logs"))


def active_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and visible aircraft at 10-minute intervals."""
    return maps.build_active_timeline(load(spark, data_dir, "flight_logs"))


def density_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build heat map tiles at four zoom levels."""
    return maps.build_density_tiles(load(spark, data_dir, "flight_logs"))


def map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of the history that keeps low-traffic areas visible."""
    return maps.sample_by_grid_cell(load(spark, data_dir, "flight_logs"))


def traffic_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect airfields and corridors as connected areas of dense traffic."""
    return maps.find_traffic_hotspots(load(spark, data_dir, "flight_logs"))
