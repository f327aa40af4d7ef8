"""Per-aircraft streaming jobs. Reports are applied in event-time order, even if they are late."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.geo import is_inside_box
from flightpulse.functions.text import null_if_empty
from flightpulse.functions.times import timestamp_lit, utc_date, utc_now
from flightpulse.operators.joins import join_null_safe
from flightpulse.operators.spans import sessionize, aggregate_spans_per_period
from flightpulse.operators.tracks import (
    TRACK_KEYS,
    with_track_window_columns,
    lag_in_leg,
)
from flightpulse.settings import HOME_BOX, MAX_LEG_GAP, STATE_TTL, BoundingBox
from flightpulse.sources.messages import (
    is_trackable,
    parse_reports,
    parse_reports_in_box,
)
from flightpulse.sources.partitioning import TimePartitioning
from flightpulse.sources.table import MicroBatch
from flightpulse.sources.topic import ARRIVAL_ORDER_COLUMNS
from flightpulse.sources.warehouse import Warehouse
from flightpulse.streaming.job import StreamJob, summed


class LastKnownStateJob(StreamJob):
    """Maintain the latest non-null value of each field for every active aircraft.

    Each value is stored in a struct whose leading fields are its report time, offset and topic
    partition. Merging is then a plain ``max``, which is order-independent and allows map-side
    partial aggregation.
    """

    name = "last_known"

    _VALUES = {
        "callsign": "string",
        "lat": "double",
        "lon": "double",
        "velocity": "double",
        "altitude": "double",
    }

    def __init__(self, warehouse: Warehouse, now: datetime | None = None):
        super().__init__(warehouse)
        self.now = now
        ordering_ddl = (
            "report_time: timestamp_ntz, msg_offset: bigint, topic_partition: int"
        )
        columns = (
            f"{name} struct<{ordering_ddl}, value: {dtype}>"
            for name, dtype in self._VALUES.items()
        )
        self.table = warehouse.table(self.name, f"icao24 string, {', '.join(columns)}")

    def transform(self, messages: DataFrame) -> DataFrame:
        return (
            parse_reports_in_box(messages, "icao24", "callsign", "velocity", "altitude")
            .where(is_trackable())
            .withColumn("callsign", null_if_empty("callsign"))
            .select("icao24", "report_time", *ARRIVAL_ORDER_COLUMNS, *self._VALUES)
        )

    def store(self, rows: DataFrame, batch: MicroBatch) -> None:
        cutoff = timestamp_lit((self.now or utc_now()) - STATE_TTL)

        def to_sortable_struct(name: str) -> Column:
            return F.struct(
                "report_time", *ARRIVAL_ORDER_COLUMNS, F.col(name).alias("value")
            ).alias(name)

        def latest_non_null(name: str) -> Column:
            column = F.col(name)
            return F.max(
                F.when(
                    column.value.isNotNull() & (column.report_time >= cutoff), column
                )
            )

        snapshot = self.table.snapshot()
        recent_reports = rows.where(F.col("report_time") >= cutoff)
        merged = (
            recent_reports.select("icao24", *map(to_sortable_struct, self._VALUES))
            .unionByName(snapshot.read())
            .groupBy("icao24")
            .agg(*(latest_non_null(name).alias(name) for name in self._VALUES))
        )
        self.table.replace(snapshot, merged.where(F.col("lat").isNotNull()), batch)

    def read(self) -> DataFrame:
        return self.table.read().select(
            "icao24",
            F.col("lat.report_time").alias("updated_at"),
            *(F.col(name).value.alias(name) for name in self._VALUES),
        )


class PresenceSessionsJob(StreamJob):
    """Sessionize each aircraft's reports, ending a session at a gap of more than two hours.

    A session is a span with a first time, last time and report count, and spans can be merged. Each
    batch therefore only appends its own spans, and a late report extends a session or bridges two
    at read time. Compaction merges the spans within each day.
    """

    name = "presence_sessions"

    def __init__(self, warehouse: Warehouse, now: datetime | None = None):
        super().__init__(warehouse)
        self.now = now
        self.table = warehouse.table(
            self.name,
            "icao24 string, first_seen timestamp_ntz, last_seen timestamp_ntz, reports bigint",
            TimePartitioning("first_seen"),
            fold=self._joined_per_day,
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        reports = parse_reports_in_box(messages, "icao24").where(is_trackable())
        return reports.select("icao24", "report_time")

    def store(self, rows: DataFrame, batch: MicroBatch) -> None:
        self.table.append(
            aggregate_spans_per_period(rows, ["icao24"], "report_time", STATE_TTL),
            batch,
        )

    @staticmethod
    def _joined_per_day(spans: DataFrame) -> DataFrame:
        spans_with_date = spans.withColumn("date", utc_date("first_seen"))
        return sessionize(spans_with_date, ["icao24", "date"], STATE_TTL)

    def read(self) -> DataFrame:
        """Return all sessions, flagging as ``expired`` those inactive for over ``STATE_TTL``."""
        cutoff = timestamp_lit((self.now or utc_now()) - STATE_TTL)
        sessions = sessionize(self.table.read(), ["icao24"], STATE_TTL)
        return sessions.withColumn("expired", F.col("last_seen") < cutoff)


class BoxCrossingsJob(StreamJob):
    """Emit an event whenever a flight enters or leaves the bounding box.

    A late report can add or retract an event, so the track points are stored too. Each batch reads
    the stored points of its tracks within 15 minutes of its own points. It appends new events with
    a ``change`` of 1 and retractions with a ``change`` of -1.
    """

    name = "box_crossings"

    _EVENT = (*TRACK_KEYS, "crossed_at", "direction", "previous_at", "lat", "lon")

    def __init__(self, warehouse: Warehouse, box: BoundingBox = HOME_BOX):
        super().__init__(warehouse)
        self.box = box
        self.points = warehouse.minute_table(
            f"{self.name}_points",
            "icao24 string, callsign string, created_at timestamp_ntz, "
            "msg_offset bigint, topic_partition int, lat double, lon double",
            "created_at",
        )
        self.table = warehouse.table(
            self.name,
            "icao24 string, callsign string, crossed_at timestamp_ntz, direction string, "
            "previous_at timestamp_ntz, lat double, lon double, change bigint",
            TimePartitioning("crossed_at"),
            fold=self._net_changes,
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return (
            parse_reports(messages, *TRACK_KEYS)
            .where(is_trackable())
            .dropna(subset=["lat", "lon"])
            .select(
                *TRACK_KEYS,
                F.col("report_time").alias("created_at"),
                *ARRIVAL_ORDER_COLUMNS,
                "lat",
                "lon",
            )
        )

    def store(self, rows: DataFrame, batch: MicroBatch) -> None:
        nearby_points = self.points.read_around(rows, MAX_LEG_GAP)
        batch_tracks = rows.select(*TRACK_KEYS).distinct()
        stored_points = join_null_safe(
            nearby_points, batch_tracks, TRACK_KEYS, "left_semi"
        ).persist()
        try:
            changes = self._crossings(stored_points, -1).union(
                self._crossings(stored_points.union(rows), 1)
            )
            # Write the events first: once the points are stored, a retry would find no changes.
            self.table.append(self._net_changes(changes), batch)
            self.points.append(rows, batch)
        finally:
            stored_points.unpersist()

    def read(self) -> DataFrame:
        return self._net_changes(self.table.read()).drop("change")

    def _net_changes(self, changes: DataFrame) -> DataFrame:
        return summed(changes, self._EVENT).where(F.col("change") != 0)

    def _crossings(self, points: DataFrame, change: int) -> DataFrame:
        flagged_points = points.withColumn("inside", is_inside_box(self.box))
        return (
            with_track_window_columns(
                flagged_points,
                stored_order=ARRIVAL_ORDER_COLUMNS,
                previous=lag_in_leg("inside"),
            )
            .where(F.col("inside") != F.col("previous.inside"))
            .select(
                *TRACK_KEYS,
                F.col("created_at").alias("crossed_at"),
                F.when(F.col("inside"), "enter").otherwise("leave").alias("direction"),
                F.col("previous.created_at").alias("previous_at"),
                "lat",
                "lon",
                F.lit(change).alias("change"),
            )
        )
