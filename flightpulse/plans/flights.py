"""Plans for analysing individual aircraft and flights."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flightpulse.analytics import (
    addresses,
    callsigns,
    despike,
    flights,
    movements,
    paths,
    patterns,
    proximity,
    similarity,
    simplify,
    untangle,
)
from flightpulse.plans.defaults import NOW
from flightpulse.sources.dataset import load


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history into individual flight legs."""
    return flights.flight_legs(load(spark, data_dir, "flight_logs"))


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flights by the locations where they were first and last seen."""
    return flights.compute_route_flows(load(spark, data_dir, "flight_logs"))


def velocity_band_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flight time per airline and velocity band."""
    return flights.compute_velocity_band_time(load(spark, data_dir, "flight_logs"))


def box_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each flight's visits to each monitored bounding box."""
    return flights.find_box_visits(
        load(spark, data_dir, "flight_logs"), load(spark, data_dir, "watch_boxes")
    )


def airfield_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect take-offs and landings."""
    return movements.detect_movements(load(spark, data_dir, "flight_logs"))


def airfield_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise take-offs, landings and the busiest hour per airfield and day."""
    return movements.summarise_airfield_traffic(airfield_movements(spark, data_dir))


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft's ground time between a landing and the next take-off."""
    return movements.find_turnarounds(load(spark, data_dir, "flight_logs"))


def trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each track's daily path into one array of points."""
    return paths.build_trajectories(load(spark, data_dir, "flight_logs"))


def trajectory_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each track's daily path, of any length, into segments of up to 100 points."""
    return paths.build_trajectory_segments(load(spark, data_dir, "flight_logs"))


def track_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, speed and climb rate between each address's consecutive reports."""
    return paths.compute_track_motion(load(spark, data_dir, "flight_logs"))


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each flight to one position per minute."""
    return paths.resample_tracks(load(spark, data_dir, "flight_logs"))


def track_despike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier positions that an aircraft could not have reached."""
    return despike.find_position_outliers(load(spark, data_dir, "flight_logs"))


def path_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each flight's path to the points needed to draw it."""
    return simplify.simplify_paths(load(spark, data_dir, "flight_logs"))


def frozen_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which the feed repeated a stale position for a moving aircraft."""
    return patterns.find_frozen_positions(load(spark, data_dir, "flight_logs"))


def holding_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights that circled back to a recent position."""
    return patterns.find_holding_patterns(load(spark, data_dir, "flight_logs"))


def close_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of airborne aircraft that came close to each other."""
    return proximity.close_approaches(load(spark, data_dir, "flight_logs"))


def nearest_aircraft(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Find the three nearest neighbours of every aircraft on the live map."""
    return proximity.find_nearest_aircraft(load(spark, data_dir, "active_flights"), now)


def callsign_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each address used each callsign."""
    return callsigns.build_callsign_periods(load(spark, data_dir, "flight_logs"))


def address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise addresses transmitted by several aircraft at the same time."""
    return addresses.summarise_address_conflicts(load(spark, data_dir, "flight_logs"))


def linked_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses that are linked by shared callsigns."""
    return addresses.cluster_linked_addresses(load(spark, data_dir, "flight_logs"))


def shared_address_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each report from a shared address to the track of one physical aircraft."""
    return untangle.split_shared_addresses(load(spark, data_dir, "flight_logs"))


def similar_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each flight to another aircraft's flight along a nearly identical path."""
    return similarity.find_similar_paths(load(spark, data_dir, "flight_logs"))
