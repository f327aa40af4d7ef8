"""Flight-level analytics: legs, routes, time per velocity band and bounding box visits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightpulse.functions.geo import grid_cell, is_inside_box
from flightpulse.functions.measures import (
    first_label_agg,
    first_point_agg,
    max_agg,
    last_point_agg,
    count_agg,
    min_agg,
    total,
    velocity_band,
)
from flightpulse.functions.times import seconds_between
from flightpulse.operators.boxes import join_containing_boxes, box_from_columns
from flightpulse.operators.ordered import exact_median
from flightpulse.operators.tracks import (
    LEG_KEYS,
    TRACK_KEYS,
    build_leg_steps,
    step_distance_km,
    summarise_legs,
    summarise_runs,
)
from flightpulse.session import materialize


def flight_legs(logs: DataFrame) -> DataFrame:
    """Return one row per leg with its time range, first airline label and aggregate metrics."""
    legs = summarise_legs(
        build_leg_steps(logs, "lat", "lon"),
        ended_at=max_agg("created_at"),
        points=count_agg(),
        airline=first_label_agg("airline"),
        distance_km=total(F.coalesce(step_distance_km(), F.lit(0.0))),
        max_altitude=max_agg("altitude"),
        velocity_sum=total("velocity"),
        velocity_count=count_agg("velocity"),
    )
    return legs.select(
        *LEG_KEYS,
        *("ended_at", "points", "airline", "distance_km", "max_altitude"),
        F.try_divide("velocity_sum", "velocity_count").alias("avg_velocity"),
    )


def compute_route_flows(logs: DataFrame, cells_per_degree: int = 2) -> DataFrame:
    """Compute the leg count, aircraft count and median duration per pair of start and end grid cells."""
    route_keys = ["from_row", "from_col", "to_row", "to_col"]
    first, last = F.col("first"), F.col("last")
    endpoint_aggs = {
        "first": first_point_agg("lat", "lon"),
        "last": last_point_agg("lat", "lon"),
    }
    legs = materialize(
        summarise_legs(build_leg_steps(logs), **endpoint_aggs)
        .where(first.created_at < last.created_at)
        .select(
            *grid_cell(cells_per_degree, first.lat, first.lon),
            *grid_cell(cells_per_degree, last.lat, last.lon),
            "icao24",
            seconds_between(first.created_at, last.created_at),
        )
        .toDF(*route_keys, "icao24", "seconds")
    )
    return (
        legs.groupBy(*route_keys)
        .agg(F.count("*").alias("legs"), F.count_distinct("icao24").alias("aircraft"))
        .join(exact_median(legs, route_keys, "seconds", "median_seconds"), route_keys)
    )


def compute_velocity_band_time(logs: DataFrame) -> DataFrame:
    """Compute flight time per airline and velocity band, attributing each step to its start point."""
    previous = F.col("previous")
    airline_seconds = F.sum("band_seconds").over(Window.partitionBy("airline"))
    return (
        build_leg_steps(logs, "airline", "velocity")
        .where(previous.isNotNull())
        .groupBy(
            previous.airline.alias("airline"),
            velocity_band(previous.velocity).alias("band"),
        )
        .agg(
            F.sum(seconds_between(previous.created_at, "created_at")).alias(
                "band_seconds"
            )
        )
        .withColumn("share", F.col("band_seconds") / airline_seconds)
    )


def find_box_visits(logs: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return each contiguous run of a leg's points in a bounding box, with its first and last timestamp."""
    was_inside = is_inside_box(box_from_columns(), "previous.lat", "previous.lon")
    visits = summarise_runs(
        join_containing_boxes(build_leg_steps(logs, "lat", "lon"), boxes),
        [*TRACK_KEYS, "box_id"],
        F.isnull("previous") | ~was_inside,
        last_inside_at=max_agg("created_at"),
        points=count_agg(),
        min_altitude=min_agg("altitude"),
    )
    return visits.withColumnRenamed("started_at", "entered_at").select(
        "box_id", *TRACK_KEYS, "entered_at", "last_inside_at", "points", "min_altitude"
    )
