"""Tests for heat map tile aggregation and partitioning, using synthetic data."""

import math
import random
import re
from collections import defaultdict
from statistics import fmean

import pytest

from flightpulse.analytics.maps import TILED_ROWS_PER_TASK, build_density_tiles
from tests.compare import assert_same_rows, get_explain_plan
from tests.frames import create_history_df


def test_tile_partition_count_scales_with_input_size(spark):
    num_tasks = spark.sparkContext.defaultParallelism + 9
    logs = spark.range(num_tasks * TILED_ROWS_PER_TASK).selectExpr(
        "string(id % 1000) AS icao24", "36d AS lat", "127d AS lon", "200d AS velocity"
    )
    partition_counts = re.findall(
        r"hashpartitioning\(.*icao24#\d+, (\d+)\)",
        get_explain_plan(build_density_tiles(logs)),
    )
    assert partition_counts == [str(num_tasks)]


@pytest.mark.parametrize("rows_per_task", [40, 1000])
def test_tiles_are_exact_with_and_without_hot_keys(spark, rows_per_task):
    rng = random.Random(1)
    rows_by_tile = defaultdict(list)
    rows = [
        {
            "icao24": rng.choice(["hot", "hot", "hot", None, "", f"a{i % 9}"]),
            "lat": rng.choice([-85.0, 36.55, 36.65]) + rng.random() / 10,
            "lon": rng.choice([-180.0, 129.3, 129.4]) + rng.random() / 10,
            "velocity": rng.choice([None, rng.uniform(0, 300)]),
        }
        for i in range(400)
    ]
    for row in rows:
        mercator_y = (1 - math.asinh(math.tan(math.radians(row["lat"]))) / math.pi) / 2
        for zoom in (6, 8, 10, 12):
            rows_by_tile[
                zoom, int((row["lon"] + 180) / 360 * 2**zoom), int(mercator_y * 2**zoom)
            ].append(row)

    def aggregate_tile(tile_rows):
        velocities = [
            row["velocity"] for row in tile_rows if row["velocity"] is not None
        ]
        aircraft = {row["icao24"] for row in tile_rows} - {None, ""}
        return len(tile_rows), len(aircraft), fmean(velocities) if velocities else None

    logs = create_history_df(spark, [*rows, {"lat": None}, {"lon": 180.0}])
    expected = [
        (*tile, *aggregate_tile(tile_rows)) for tile, tile_rows in rows_by_tile.items()
    ]
    assert_same_rows(build_density_tiles(logs, rows_per_task=rows_per_task), expected)
