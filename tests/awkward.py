"""A small synthetic export that covers edge cases.

One skewed track holds a third of the history and has no gaps for a day. Others cross the date line,
pass near the pole, span the hour skipped by daylight saving time, or predate 1970. Timestamps include
boundary values and fractional seconds, any column may be null, and some messages are corrupted.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flightpulse.plans.defaults import NOW

EPOCH = datetime(1970, 1, 1)
ADDRESSES = [
    "000001",
    "a1",
    "a1 ",
    "A1",
    "b2",
    "c3",
    "d4",
    "e5",
    "é6",
    "😀7",
    "ｚ8",
    "",
    None,
]
CALLSIGNS = [
    "QVM1",
    "qvm1",
    "QTL22",
    " QTL2",
    "ZZZ9",
    "ßX1",
    "　AB",
    "😀AB",
    "   ",
    "",
    None,
]
AIRLINES = ["Velmoran Air", "T'ollo Air", "Unknown", "ZZZ", "ｚ", "😀", "", None]
COORDINATES = [
    (36.0, 127.0),
    (36.02, 127.02),
    (38.95, 131.95),
    (0.0, 179.95),
    (89.9, 10.0),
    (-40.0, -70.0),
]
START_TIMES = [
    datetime(1969, 12, 31, 23, 50),
    datetime(2025, 3, 9, 1, 55),
    datetime(2025, 10, 30, 23, 45),
    datetime(2025, 10, 31, 8, 45),
    datetime(2025, 11, 2, 5, 45),
    datetime(2025, 11, 2, 23, 45),
    NOW - timedelta(hours=2, minutes=15),
    NOW - timedelta(minutes=30),
]
REPORT_GAPS_SECONDS = [0, 0.25, *[15] * 6, *[30] * 6, 60, 60, 900, 900.5, 7200]
ARRIVAL_DELAYS_SECONDS = [-1, 0, 2.5, 900, 7200, 7200.5]


def write_export(folder: Path, tables_by_name: dict[str, pa.Table]) -> str:
    for name, table in tables_by_name.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def tables(seed: int = 1) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    rows_by_table = {
        "flight_logs": _generate_history_rows(rng),
        "flight_messages": _generate_message_rows(rng),
        "feed_snapshots": _generate_poll_rows(rng),
        "active_flights": _generate_state_rows(rng),
        "daily_stats": [
            {
                "summary_date": day,
                "total_flights": total,
                "avg_altitude": 1.0,
                "created_at": created_at,
            }
            for day, total, created_at in [
                (date(2024, 1, 1), 5, datetime(2024, 1, 2)),
                (date(2025, 10, 30), None, datetime(2025, 10, 31)),
                (date(2025, 11, 1), 7, None),
            ]
        ],
        "airline_codes": [
            {"code": "QVM", "airline": "Velmoran Air"},
            {"code": "QTL", "airline": "T'ollo Air"},
            {"code": "QT2", "airline": "T'ollo Air"},
        ],
        "carrier_classes": [
            {"airline": "Velmoran Air", "carrier_class": "Home"},
            {"airline": "T'ollo Air", "carrier_class": "ZZZ"},
        ],
        "watch_boxes": _build_box_rows(),
        "dashboard_views": _build_view_rows(),
    }
    return {name: pa.Table.from_pylist(rows) for name, rows in rows_by_table.items()}


def generate_extreme_tables(seed: int = 2) -> dict[str, pa.Table]:
    """Return the edge-case tables with some values replaced by extremes of their types."""
    rng = random.Random(seed)
    reports = [
        {
            "timestamp": timestamp,
            "icao24": "a1",
            "latitude": 36,
            "longitude": 127,
            "altitude": altitude,
        }
        for timestamp in (
            2**63 - 1,
            -(2**63),
            2**70,
            253402300799,
            -62135596800,
            1762158600000,
        )
        for altitude in (1e300, "NaN", "Infinity")
    ]
    extremes = {
        float: [math.nan, math.inf, -math.inf, 1e300, -1e300, -0.0, 91.0, -181.0],
        datetime: [
            datetime.min,
            datetime(1582, 10, 10),
            datetime(9999, 12, 31, 23, 59, 59),
        ],
        bytes: [
            b"\xff\xfe{",
            b"[" * 5000,
            *(json.dumps(report).encode() for report in reports),
        ],
    }

    def maybe_inject_extreme(value):
        should_replace = type(value) in extremes and rng.random() < 0.03
        return rng.choice(extremes[type(value)]) if should_replace else value

    return {
        name: pa.table(
            [list(map(maybe_inject_extreme, column.to_pylist())) for column in table],
            table.schema,
        )
        for name, table in tables().items()
    }


def _generate_flight(
    rng: random.Random, start: datetime, num_reports: int, gaps_seconds: list[float]
) -> list[dict]:
    """Generate reports for a straight or circling flight with occasional stale or outlier positions."""
    track_key = {"icao24": rng.choice(ADDRESSES), "callsign": rng.choice(CALLSIGNS)}
    airline, (lat, lon), timestamp = (
        rng.choice(AIRLINES),
        rng.choice(COORDINATES),
        start,
    )
    heading = rng.uniform(0, math.tau)
    turn_rate = rng.choice([0, 0.02])
    stale_reports_left = 0
    reports = []
    for _ in range(num_reports):
        lat_error = rng.choice([0.0] * 12 + [rng.uniform(-3, 0)])
        reports.append(
            track_key
            | {
                "lat": lat + lat_error,
                "lon": lon,
                "velocity": rng.choice(
                    [120.0] * 8 + [-1.0, 0.0, 50.0, 200.0, 300.0, None]
                ),
                "altitude": rng.choice([2999.0, 3000.0, 3100.0, 3300.0, None]),
                "airline": airline,
                "created_at": timestamp,
            }
        )
        gap = rng.choice(gaps_seconds)
        timestamp += timedelta(seconds=gap)
        stale_reports_left = max(stale_reports_left - 1, rng.choice([0] * 40 + [7]))
        if not stale_reports_left:
            heading += turn_rate * gap
            step = min(gap, 60) * rng.uniform(0.0010, 0.0012)
            lat = min(lat + step * math.cos(heading), 90 - rng.uniform(0, 0.01))
            lon = (lon + step * math.sin(heading) + 180) % 360 - 180
    return reports


def _generate_shuttle_flights(rng: random.Random, address: str) -> list[dict]:
    """Generate short flights between airfields, two of which are in adjacent grid cells."""
    timestamp, (lat, lon), reports = rng.choice(START_TIMES), COORDINATES[0], []
    for _ in range(8):
        track_key = {"icao24": address, "callsign": rng.choice(CALLSIGNS)}
        for altitude in (
            rng.choice([None, 0.0, 500.0]),
            1500.0,
            rng.choice([None, 499.0]),
        ):
            if altitude == 1500:
                lat, lon = rng.choice([(35.99, 126.99), *COORDINATES[:3]])
            position = {"lat": lat, "lon": lon, "velocity": 10.0, "altitude": altitude}
            reports.append(
                track_key | position | {"airline": "ZZZ", "created_at": timestamp}
            )
            timestamp += timedelta(minutes=10)
        timestamp += timedelta(minutes=rng.choice([6, 45]))
    return reports


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.01 else value for name, value in row.items()}


def _generate_history_rows(rng: random.Random) -> list[dict]:
    rows = [
        report | {"icao24": "000001", "callsign": "QVM1"}
        for report in _generate_flight(
            rng, datetime(2025, 10, 31, 12), 2200, [0, 15, 30, 60, 120]
        )
    ]
    for _ in range(140):
        rows += _generate_flight(
            rng,
            rng.choice(START_TIMES),
            rng.choice([1, 2, 20, 40, 80]),
            REPORT_GAPS_SECONDS,
        )
    for address in ("f1", "f2", "f3", "f3"):
        rows += _generate_shuttle_flights(rng, address)
    rows = [_inject_nulls(rng, row) for row in rows]
    rows += rng.choices(rows, k=100) + [rows[5]] * 100
    ids = rng.sample(range(10 * len(rows)), len(rows))
    return [{"id": row_id} | row for row_id, row in zip(ids, rows, strict=True)]


def _generate_state_rows(rng: random.Random) -> list[dict]:
    ages_seconds = [0, 0, 0, 1, 900, 901, 7200, 7201, -1, -9 * 3600, -9 * 3600 + 900]
    rows = []
    for address in [*filter(None, ADDRESSES[1:]), "", *map(str, range(80))]:
        report = _generate_flight(rng, NOW, rng.choice([1, 9]), [60])[-1]
        report["updated_at"] = NOW - timedelta(seconds=rng.choice(ages_seconds))
        del report["created_at"]
        rows.append(_inject_nulls(rng, report) | {"icao24": address})
    return rows


def _generate_message_rows(rng: random.Random) -> list[dict]:
    corruptions = [
        lambda payload: None,
        lambda payload: "",
        lambda payload: payload[: len(payload) // 2],
        lambda payload: payload + "}",
        lambda payload: f"[{payload}]",
        lambda payload: payload.replace("icao24", "Icao24"),
        lambda payload: json.dumps(json.loads(payload) | {"timestamp": 1.5}),
        lambda payload: json.dumps(json.loads(payload) | {"latitude": "NaN"}),
        lambda payload: json.dumps(
            json.loads(payload) | {"longitude": "127.0", "velocity": {"a": 1}}
        ),
    ]
    rows = []
    for index, offset in enumerate(rng.sample(range(5000), 1500)):
        sent_at = rng.choice(START_TIMES[:2] + START_TIMES[-3:]) + rng.randrange(
            5
        ) * timedelta(minutes=7.5)
        report = {
            "timestamp": int((sent_at - EPOCH).total_seconds()),
            "icao24": rng.choice(ADDRESSES + ["000001"] * 5),
            "callsign": rng.choice(CALLSIGNS),
            "country": rng.choice(["Velmora", "Île", ""]),
            "longitude": rng.choice([124, 132.0, 127.123456, 127.5, 132.001, -179.5]),
            "latitude": rng.choice([33.0, 39.0000001, 36.1, 36.5, 39.001, 95.0]),
            "altitude": rng.choice([index, None]),
            "velocity": rng.choice([index / 8, None]),
        }
        payload = json.dumps(_inject_nulls(rng, report), ensure_ascii=index % 2 == 0)
        payload = rng.choice(corruptions)(payload) if rng.random() < 0.1 else payload
        key = report["icao24"]
        rows.append(
            {
                "msg_offset": offset // 2,
                "topic_partition": pa.scalar(offset % 2, pa.int32()),
                "msg_key": None if key is None else key.encode(),
                "msg_value": None if payload is None else payload.encode(),
                "received_at": sent_at
                + timedelta(seconds=rng.choice(ARRIVAL_DELAYS_SECONDS)),
            }
        )
    return rows


def _generate_poll_rows(rng: random.Random) -> list[dict]:
    def generate_state_vector() -> list:
        values = [
            rng.choice(ADDRESSES),
            rng.choice(CALLSIGNS),
            "Île",
            1,
            2,
            127.123456789,
        ]
        values += [
            rng.choice([36, 39.0000001, 50.5, None]),
            1000.1,
            False,
            200,
            1.5,
            -2.5,
            [1, 2],
        ]
        return [*values, 1100.5, "0700", True, 0][: rng.choice([17] * 6 + [0, 1, 7])]

    rows = []
    for poll_id in range(60):
        fetched_at = rng.choice(START_TIMES) + timedelta(minutes=rng.choice([0, 15]))
        states = [generate_state_vector() for _ in range(rng.randrange(8))]
        body = json.dumps(
            {"time": int((fetched_at - EPOCH).total_seconds()), "states": states}
        )
        malformed_bodies = [
            None,
            "busy",
            "{}",
            body[:-1],
            '{"states": 5}',
            json.dumps({"states": states}),
        ]
        rows.append(
            {
                "poll_id": poll_id,
                "fetched_at": fetched_at,
                "http_status": pa.scalar(
                    rng.choice([200] * 9 + [429, 503, None]), pa.int32()
                ),
                "body": rng.choice([body] * 10 + malformed_bodies),
            }
        )
    return rows + rng.choices(rows, k=20)


def _build_box_rows() -> list[dict]:
    bounds = [
        (33.0, 39.0, 124.0, 132.0),
        (36.0, 36.1, 127.0, 127.5),
        (-90.0, 90.0, 179.0, 200.0),
        (85.0, 100.0, -180.0, 180.0),
        (39.0, 33.0, 124.0, 132.0),
        (33.0, None, 124.0, 132.0),
    ]
    columns = ("lat_min", "lat_max", "lon_min", "lon_max")
    return [
        {"box_id": box_id, "box_name": "box"} | dict(zip(columns, box, strict=True))
        for box_id, box in enumerate(bounds)
    ]


def _build_view_rows() -> list[dict]:
    three_days_ago = NOW - timedelta(days=3)
    views = [
        (three_days_ago, NOW, None, None),
        (three_days_ago, NOW, ["Velmoran Air", "Velmoran Air", None, ""], None),
        (three_days_ago, NOW, None, ["QVM1", "", "absent"]),
        (three_days_ago, NOW, [], None),
        (three_days_ago, NOW, [None], [None]),
        (NOW, three_days_ago, None, None),
        (None, NOW, None, None),
        (START_TIMES[0], START_TIMES[0], None, None),
    ]
    columns = ("view_id", "time_from", "time_to", "airlines", "callsigns")
    return [
        dict(zip(columns, (view_id, *view), strict=True))
        for view_id, view in enumerate(views)
    ]
