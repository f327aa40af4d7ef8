"""Pure Python reference implementations of the library's distributed algorithms."""

import math
from collections import defaultdict
from collections.abc import Iterable
from datetime import timedelta

import pyarrow.parquet as pq


def history(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/flight_logs.parquet").to_pylist()


def group_rows_by(rows: Iterable, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def filter_with_position(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["lat"] is not None and row["lon"] is not None]


def get_grid_cell(row: dict, cells_per_degree: int) -> tuple[int, int]:
    return math.floor(row["lat"] * cells_per_degree), math.floor(
        row["lon"] * cells_per_degree
    )


def split_into_legs(rows: list[dict]) -> dict[tuple, list[dict]]:
    """Return the points of each leg, keyed by address, callsign and start time."""
    valid_rows = [
        row for row in filter_with_position(rows) if row["icao24"] and row["created_at"]
    ]
    valid_rows.sort(key=lambda row: (row["created_at"], row["id"]))
    legs = {}
    for track_key, reports in group_rows_by(
        valid_rows, lambda row: (row["icao24"], row["callsign"])
    ).items():
        leg = []
        for timestamp, point in {row["created_at"]: row for row in reports}.items():
            if not leg or timestamp - leg[-1]["created_at"] > timedelta(minutes=15):
                leg = legs[*track_key, timestamp] = []
            leg.append(point)
    return legs


def distance_km(lat_a: float, lon_a: float, lat_b: float, lon_b: float) -> float:
    lat_term = math.sin(math.radians(lat_b - lat_a) / 2) ** 2
    lon_term = math.sin(math.radians(lon_b - lon_a) / 2) ** 2
    haversine = (
        lat_term
        + math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b)) * lon_term
    )
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(haversine)))


def find_connected_components(nodes: Iterable, get_neighbours) -> list[set]:
    """Find connected components using flood fill."""
    unvisited, components = set(nodes), []
    while unvisited:
        frontier = [unvisited.pop()]
        components.append(set(frontier))
        while frontier:
            reached = unvisited.intersection(get_neighbours(frontier.pop()))
            unvisited -= reached
            components[-1] |= reached
            frontier += reached
    return components


def douglas_peucker(points: list[dict], tolerance: float) -> list[dict]:
    coords = [complex(point["lon"], point["lat"]) for point in points]
    retained_indices = {0, len(points) - 1}
    stack = [(0, len(points) - 1)]
    while stack:
        first, last = stack.pop()
        chord = coords[last] - coords[first]
        distances = []
        for coord in coords[first + 1 : last]:
            offset = coord - coords[first]
            projection = min(1.0, max(0.0, (offset / chord).real)) if chord else 0.0
            distances.append(abs(offset - projection * chord))
        if distances and max(distances) > tolerance:
            farthest = first + 1 + distances.index(max(distances))
            retained_indices.add(farthest)
            stack += [(first, farthest), (farthest, last)]
    return [points[index] for index in sorted(retained_indices)]
