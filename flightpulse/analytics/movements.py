"""Detect take-offs and landings, and derive airfield traffic and turnaround times from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.analytics.addresses import find_position_conflicts
from flightpulse.functions.geo import grid_cell
from flightpulse.functions.measures import (
    sanitised_readings,
    first_label_agg,
    max_agg,
    most_frequent,
    min_agg,
    total,
)
from flightpulse.functions.times import HOUR, floor_time, seconds_between, utc_date
from flightpulse.operators.areas import CELL_KEYS, with_connected_area
from flightpulse.operators.joins import broadcast_if_small
from flightpulse.operators.ordered import with_previous
from flightpulse.operators.tracks import (
    TRACK_KEYS,
    is_feasible_step,
    build_leg_steps,
    step_distance_km,
    summarise_legs,
)
from flightpulse.session import materialize
from flightpulse.settings import FACTORY_DEFAULT_ADDRESS, MIN_FLYING_VELOCITY

# A leg counts as flown if it reaches the first altitude; points below the second are at airfields.
MIN_FLOWN_ALTITUDE_M = 1500.0
AIRFIELD_ALTITUDE_THRESHOLD_M = 500.0

# A take-off within this distance of the last landing is from the same airfield.
AIRFIELD_RADIUS_KM = 20.0

# An area with fewer movements is more likely to be faulty reports than an airfield.
MIN_AIRFIELD_MOVEMENTS = 3


def detect_movements(logs: DataFrame) -> DataFrame:
    """Emit a take-off for each flown leg that starts at an airfield, and a landing if it ends at one.

    A leg's start and end come from its first and last feasible steps, which skips position jumps.
    """
    reading_cols = ("lat", "lon", "velocity", "altitude")
    previous = F.col("previous")
    point = F.struct("created_at", *reading_cols)
    is_feasible = F.col("steady")
    steps_df = build_leg_steps(logs.withColumns(sanitised_readings()), *reading_cols)
    legs_df = summarise_legs(
        steps_df.withColumn("steady", is_feasible_step(previous, point)),
        airline=first_label_agg("airline"),
        take_off=min_agg(F.when(is_feasible, previous)),
        landing=max_agg(F.when(is_feasible, point)),
        top_altitude=max_agg("altitude"),
    )
    return (
        legs_df.where(F.col("top_altitude") >= MIN_FLOWN_ALTITUDE_M)
        .unpivot([*TRACK_KEYS, "airline"], ["take_off", "landing"], "movement", "point")
        .where(_is_at_airfield(F.col("point")))
        .withColumn("moved_at", F.col("point.created_at"))
        .select(
            *TRACK_KEYS, "airline", "movement", "moved_at", "point.lat", "point.lon"
        )
    )


def _is_at_airfield(point: Column) -> Column:
    """Check the altitude, falling back to velocity as aircraft on the ground often omit it."""
    return F.coalesce(
        point.altitude < AIRFIELD_ALTITUDE_THRESHOLD_M,
        point.velocity < MIN_FLYING_VELOCITY,
    )


def find_turnarounds(logs: DataFrame) -> DataFrame:
    """Return each landing whose address next took off from the same airfield, with the ground time.

    ``shared_address`` flags rows that may involve two aircraft: the address is the factory
    default, or has reported conflicting positions at some point.
    """
    conflicts_df = materialize(find_position_conflicts(logs).groupBy("icao24").count())
    is_shared = F.isnotnull("count") | (F.col("icao24") == FACTORY_DEFAULT_ADDRESS)
    previous = F.col("previous")
    lag_cols = ["movement", "callsign", "moved_at", "lat", "lon"]
    return (
        with_previous(
            materialize(detect_movements(logs)),
            ["icao24"],
            ["moved_at", "callsign"],
            lag_cols,
        )
        .where((previous.movement == "landing") & (F.col("movement") == "take_off"))
        .where(step_distance_km() <= AIRFIELD_RADIUS_KM)
        .join(broadcast_if_small(conflicts_df), "icao24", "left")
        .select(
            "icao24",
            previous.callsign.alias("arrived_as"),
            F.col("callsign").alias("left_as"),
            previous.moved_at.alias("landed_at"),
            F.col("moved_at").alias("took_off_at"),
            seconds_between(previous.moved_at, "moved_at").alias("ground_seconds"),
            "lat",
            "lon",
            is_shared.alias("shared_address"),
        )
    )


def summarise_airfield_traffic(
    movements: DataFrame,
    cells_per_degree: int = 16,
    min_movements: int = MIN_AIRFIELD_MOVEMENTS,
) -> DataFrame:
    """Count take-offs and landings, and find the busiest hour, per airfield and day.

    No airfield lookup table is needed: an airfield is a connected area of grid cells with
    movements, identified by its smallest cell key. Areas with fewer than ``min_movements`` are
    grouped under a null airfield.
    """
    count_cols = {"take_offs": "take_off", "landings": "landing"}
    hourly_df = materialize(
        movements.groupBy(
            *grid_cell(cells_per_degree), floor_time("moved_at", HOUR).alias("hour")
        ).agg(
            *(
                F.count_if(F.col("movement") == kind).alias(name)
                for name, kind in count_cols.items()
            )
        )
    )
    sum_aggs = [F.sum(name).alias(name) for name in count_cols]
    movement_count = F.col("take_offs") + F.col("landings")
    airfield_keys = ("airfield_row", "airfield_col")
    areas_df = with_connected_area(
        hourly_df.groupBy(*CELL_KEYS).agg(*sum_aggs),
        "airfield",
        in_area=total(movement_count),
    )
    is_airfield = F.col("in_area") >= min_movements
    airfield_cols = (
        F.when(is_airfield, F.col(key)).alias(key) for key in airfield_keys
    )
    return (
        hourly_df.join(areas_df.select(*CELL_KEYS, *airfield_cols), CELL_KEYS)
        .groupBy(*airfield_keys, "hour")
        .agg(*sum_aggs)
        .withColumn("movements", movement_count)
        .groupBy(*airfield_keys, utc_date("hour").alias("report_date"))
        .agg(*sum_aggs, most_frequent("hour", "movements").alias("busiest_hour"))
    )
