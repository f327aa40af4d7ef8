"""Cluster flights into routes using only their trajectory shapes.

A *shape* is a fixed number of equidistant waypoints along the flight, so it depends on direction
but not on speed or reception. Flights whose start, midpoint and end fall in the same grid cells
form a *bundle*. Each bundle's *leader* is the largest bundle that is close to it at every waypoint,
and bundles with the same leader form a route. The number of cells is bounded, so more flights on
the same routes add neither routes nor comparisons.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.geo import to_ecef
from flightpulse.models.outlines import build_leg_outlines
from flightpulse.operators.kernels import resample_polylines
from flightpulse.operators.keyed import top_n_per_key
from flightpulse.operators.neighbours import find_candidate_pairs
from flightpulse.operators.ordered import with_row_number
from flightpulse.operators.tracks import LEG_KEYS
from flightpulse.session import materialize

NUM_WAYPOINTS = 9

# Maximum distance between corresponding waypoints for two paths to count as the same route.
ROUTE_WIDTH_KM = 50.0

# Shorter legs are not assigned a route.
MIN_LENGTH_KM = 20.0

# Indices of each waypoint's x, y and z in the flattened shape array.
_WAYPOINT_INDICES = [
    range(3 * waypoint, 3 * waypoint + 3) for waypoint in range(NUM_WAYPOINTS)
]


def cluster_routes(logs: DataFrame, width_km: float = ROUTE_WIDTH_KM) -> DataFrame:
    """Return each leg with its route, the route's size and mean path, and its deviation from it.

    Routes are numbered from 1 by descending leg count. The deviation is the root mean square
    distance over the waypoints. The route columns are null for a leg without a shape.
    """
    shape = F.col("shape")
    key_indices = (
        *_WAYPOINT_INDICES[0],
        *_WAYPOINT_INDICES[NUM_WAYPOINTS // 2],
        *_WAYPOINT_INDICES[-1],
    )
    bundle_key = F.xxhash64(
        *(F.floor(shape[index] / (width_km / 2)) for index in key_indices)
    )
    legs = materialize(
        build_leg_outlines(logs).select(*LEG_KEYS, _shape().alias("shape"))
    )
    bundled_legs = legs.where(shape.isNotNull()).withColumns(
        {"bundle": bundle_key, "legs": F.lit(1)}
    )

    bundles = materialize(
        _with_cluster_leader(
            materialize(_aggregate_shapes(bundled_legs, "bundle")), width_km
        )
    )
    routes = materialize(
        _aggregate_shapes(bundles, "leader").withColumn("rarity", -F.col("legs"))
    )
    ranked_routes = with_row_number(
        routes, [], ["rarity", "leader"], "route_id"
    ).select(
        "leader", "route_id", F.col("legs").alias("route_legs"), shape.alias("centre")
    )
    bundle_routes = materialize(
        bundles.select("bundle", "leader").join(ranked_routes, "leader")
    )
    deviation = F.sqrt(sum(_squared_distances(shape, F.col("centre"))) / NUM_WAYPOINTS)
    return (
        bundled_legs.join(bundle_routes, "bundle")
        .withColumns(
            {"deviation_km": deviation, "typical_path": _shape_to_path(F.col("centre"))}
        )
        .select(*LEG_KEYS, "route_id", "route_legs", "deviation_km", "typical_path")
        .unionByName(
            legs.where(shape.isNull()).select(*LEG_KEYS), allowMissingColumns=True
        )
    )


def _aggregate_shapes(df: DataFrame, key: str) -> DataFrame:
    """Return the total ``legs`` and the leg-weighted mean ``shape`` per key."""
    weighted_sums = (
        F.sum(F.col("shape")[index] * F.col("legs"))
        for index in range(3 * NUM_WAYPOINTS)
    )
    mean_shape = F.array(
        *(weighted_sum / F.sum("legs") for weighted_sum in weighted_sums)
    )
    return df.groupBy(key).agg(F.sum("legs").alias("legs"), mean_shape.alias("shape"))


def _with_cluster_leader(bundles: DataFrame, width_km: float) -> DataFrame:
    """Add each bundle's ``leader``. Candidates are blocked by endpoints, then compared in full."""
    endpoint_dims = [
        (F.col("shape")[index], width_km)
        for index in (*_WAYPOINT_INDICES[0], *_WAYPOINT_INDICES[-1])
    ]
    max_squared_distance = F.greatest(
        *_squared_distances(F.col("a.shape"), F.col("b.shape"))
    )
    neighbours = (
        find_candidate_pairs(bundles, bundles, [], endpoint_dims, cell_reaches=4)
        .where(
            (max_squared_distance <= width_km**2)
            | (F.col("a.bundle") == F.col("b.bundle"))
        )
        .select(
            "a.bundle",
            F.col("b.bundle").alias("leader"),
            F.col("b.legs").alias("weight"),
        )
    )
    leaders = top_n_per_key(
        neighbours, ["bundle"], [F.desc("weight"), "leader"], 1, "rank"
    )
    return bundles.join(leaders.select("bundle", "leader"), "bundle")


def _squared_distances(left: Column, right: Column) -> list[Column]:
    return [
        sum((left[index] - right[index]) ** 2 for index in indices)
        for indices in _WAYPOINT_INDICES
    ]


def _shape() -> Column:
    """Resample ``outline`` to a flat array of waypoint x, y and z; null if the leg is too short."""

    @F.arrow_udf("array<double>")
    def resample_waypoints(polylines: pa.Array) -> pa.Array:
        points = polylines.flatten().flatten().to_numpy().reshape(-1, 3)
        waypoints, lengths_km = resample_polylines(
            points, polylines.value_lengths().to_numpy(), NUM_WAYPOINTS
        )
        return pa.array(
            list(waypoints.reshape(len(polylines), -1)), mask=lengths_km < MIN_LENGTH_KM
        )

    polyline = F.transform(
        "outline", lambda point: F.array(*to_ecef(point.lat, point.lon))
    )
    return resample_waypoints(
        F.when(F.size("outline") > 0, polyline).otherwise(F.lit([[0.0, 0.0, 0.0]]))
    )


def _shape_to_path(shape: Column) -> Column:
    def to_lat_lon(x: Column, y: Column, z: Column) -> Column:
        lat = F.degrees(F.atan2(z, F.hypot(x, y)))
        lon = F.degrees(F.atan2(y, x))
        return F.struct(lat.alias("lat"), lon.alias("lon"))

    return F.array(
        *(
            to_lat_lon(*(shape[index] for index in indices))
            for indices in _WAYPOINT_INDICES
        )
    )
