"""Find historical close approaches and live nearest neighbours between aircraft."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.analytics.dashboard import get_visible_aircraft
from flightpulse.functions.geo import distance_km, to_ecef
from flightpulse.functions.times import utc_date
from flightpulse.operators.neighbours import find_candidate_pairs, nearest_neighbours
from flightpulse.operators.tracks import filter_located_reports


def close_approaches(
    logs: DataFrame,
    horizontal_km: float = 5.0,
    vertical_m: float = 300.0,
    min_altitude: float = 3000.0,
) -> DataFrame:
    """Return, per day, the pairs of airborne aircraft that were close together in the same poll.

    Close means at most ``horizontal_km`` and less than ``vertical_m`` apart. Reports are
    deduplicated first, then joined only to those in the same poll, neighbourhood and altitude band.
    """
    airborne_df = (
        filter_located_reports(logs)
        .where(F.col("altitude") >= min_altitude)
        .select("created_at", "icao24", "lat", "lon", "altitude")
        .distinct()
    )
    axes = [
        *((axis, horizontal_km) for axis in to_ecef()),
        (F.col("altitude"), vertical_m),
    ]
    a, b = F.col("a"), F.col("b")
    return (
        find_candidate_pairs(airborne_df, airborne_df, ["created_at"], axes)
        .where((a.icao24 < b.icao24) & (F.abs(a.altitude - b.altitude) < vertical_m))
        .withColumn("distance", distance_km(a.lat, a.lon, b.lat, b.lon))
        .where(F.col("distance") <= horizontal_km)
        .groupBy(
            utc_date(a.created_at).alias("report_date"),
            a.icao24.alias("icao24_a"),
            b.icao24.alias("icao24_b"),
        )
        .agg(
            F.count_distinct(a.created_at).alias("moments"),
            F.min(a.created_at).alias("first_at"),
            F.min("distance").alias("min_distance_km"),
        )
    )


def find_nearest_aircraft(state: DataFrame, now: datetime, k: int = 3) -> DataFrame:
    """Return the ``k`` nearest neighbours of every aircraft on the live map."""
    return nearest_neighbours(get_visible_aircraft(state, now), "icao24", k)
