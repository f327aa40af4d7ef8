"""Geospatial functions on a spherical earth. Coordinates are in degrees, distances in km."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightpulse.functions.columns import ColumnOrName, as_column
from flightpulse.settings import BoundingBox

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(1) * EARTH_RADIUS_KM


def has_position() -> Column:
    return F.col("lat").isNotNull() & F.col("lon").isNotNull()


def is_inside_box(
    box: BoundingBox, lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> Column:
    """Check whether a position is inside the bounding box, edges included.

    Null and NaN coordinates never match. The bounds may be columns.
    """
    lat, lon = as_column(lat), as_column(lon)
    return lat.between(box.lat_min, box.lat_max) & lon.between(box.lon_min, box.lon_max)


def distance_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return the great-circle (haversine) distance, or null if any coordinate is null."""
    lat_a, lon_a, lat_b, lon_b = map(as_column, (lat_a, lon_a, lat_b, lon_b))
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    # For antipodal points, floating-point error can push the root above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(F.sqrt(haversine)), F.pi() / 2)


def to_ecef(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> list[Column]:
    """Convert a position to earth-centred, earth-fixed (ECEF) x, y and z coordinates.

    An ECEF grid needs no special handling at the poles or the antimeridian. Euclidean distance
    ranks pairs of positions in the same order as great-circle distance and never exceeds it.
    """
    lat, lon = F.radians(lat), F.radians(lon)
    xy_radius = EARTH_RADIUS_KM * F.cos(lat)
    return [
        xy_radius * F.cos(lon),
        xy_radius * F.sin(lon),
        EARTH_RADIUS_KM * F.sin(lat),
    ]


def grid_cell(
    cells_per_degree: int, lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> list[Column]:
    """Return the position's ``cell_row`` and ``cell_col`` in a regular lat/lon grid."""
    return [
        F.floor(as_column(lat) * cells_per_degree).alias("cell_row"),
        F.floor(as_column(lon) * cells_per_degree).alias("cell_col"),
    ]


def mercator_tile(zoom: int) -> list[Column]:
    """Return ``tile_x`` and ``tile_y`` of the Web Mercator tile containing the row's position."""
    x_fraction = (F.col("lon") + 180) / 360
    y_fraction = (1 - F.asinh(F.tan(F.radians("lat"))) / F.pi()) / 2
    return [
        F.floor(x_fraction * 2**zoom).cast("int").alias("tile_x"),
        F.floor(y_fraction * 2**zoom).cast("int").alias("tile_y"),
    ]
