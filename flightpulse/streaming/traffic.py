"""Streaming traffic metrics. No report is dropped for arriving late.

Metrics with a few rows per hour use streaming aggregations. Per-aircraft metrics would grow the
state store too large without a watermark, so they are appended to a table as partial aggregates.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.analytics.traffic import (
    aggregate_hourly_by_airline,
    compute_hourly_stats,
)
from flightpulse.functions.measures import (
    count_distinct_aircraft,
    partial_mean_aggs,
    merged_mean,
)
from flightpulse.functions.times import HOUR, floor_time, timestamp_lit
from flightpulse.operators.boxes import join_containing_boxes
from flightpulse.sources.messages import parse_reports, parse_reports_in_box
from flightpulse.sources.partitioning import TimePartitioning
from flightpulse.sources.table import MicroBatch
from flightpulse.sources.warehouse import Warehouse
from flightpulse.streaming.ingest import labelled_reports
from flightpulse.streaming.job import (
    StreamJob,
    sum_by_key,
    merge_into,
    summed,
    upsert_by_key,
)


class HourlyVolumeJob(StreamJob):
    """Count on-time reports in the home box per hour, and write the rest to a separate table.

    A report is on time if it arrived at or after its event time, within ``max_delay``. This is
    checked per message rather than with a watermark, so batch boundaries do not affect the result.
    """

    name = "hourly_volume"

    def __init__(self, warehouse: Warehouse, max_delay: timedelta = timedelta(hours=2)):
        super().__init__(warehouse)
        self.max_delay = max_delay
        self.table = warehouse.table(
            self.name,
            "hour_start timestamp_ntz, reports bigint",
            TimePartitioning("hour_start"),
        )
        self.set_aside = warehouse.table(
            "untimely_reports",
            "topic_partition int, msg_offset bigint, received_at timestamp_ntz, "
            "report_time timestamp_ntz, icao24 string, callsign string, "
            "lat double, lon double, velocity double, altitude double",
            TimePartitioning("received_at"),
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        report_time = F.col("report_time")
        is_on_time = F.col("received_at").between(
            report_time, report_time + F.lit(self.max_delay)
        )
        reports = parse_reports_in_box(
            messages, "icao24", "callsign", "velocity", "altitude"
        )
        return reports.withColumn("on_time", report_time.isNotNull() & is_on_time)

    def store(self, rows: DataFrame, batch: MicroBatch) -> None:
        self.set_aside.append(rows.where(~F.col("on_time")), batch)
        counts = (
            rows.where("on_time")
            .groupBy(floor_time("report_time", HOUR).alias("hour_start"))
            .agg(F.count("*").alias("reports"))
        )
        merge_into(self.table, counts, sum_by_key(["hour_start"]), batch)


class HourlyMartJob(StreamJob):
    """Maintain hourly report count, mean velocity and top airline, including late reports."""

    name = "live_hourly_stats"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse, airline_codes: DataFrame):
        super().__init__(warehouse)
        self.airline_codes = airline_codes
        daily_partitioning = TimePartitioning("stat_time")
        self.tallies = warehouse.table(
            f"{self.name}_tallies",
            "stat_time timestamp_ntz, airline string, reports bigint, "
            "velocity_sum double, velocity_count bigint",
            daily_partitioning,
        )
        self.table = warehouse.table(
            self.name,
            "stat_time timestamp_ntz, total_flights bigint, avg_velocity double, "
            "top_airline string",
            daily_partitioning,
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return aggregate_hourly_by_airline(
            labelled_reports(messages, self.airline_codes), "report_time"
        )

    def store(self, rows: DataFrame, batch: MicroBatch) -> None:
        affected_days = merge_into(
            self.tallies, rows, upsert_by_key(["stat_time", "airline"]), batch
        )
        if affected_days:
            hourly_stats = compute_hourly_stats(
                self.tallies.snapshot().only(affected_days).read()
            )
            snapshot = self.table.snapshot().only(affected_days)
            self.table.replace(snapshot, self.table.partitioning.gather(hourly_stats))


class AirlineStatusJob(StreamJob):
    """Compute report count, exact aircraft count and mean velocity per airline in sliding windows.

    Each batch only appends partial aggregates per aircraft and ``slide`` interval. At read time
    they are merged into windows that span ``slides`` intervals.
    """

    name = "airline_status"

    _KEYS = ("slide_start", "airline", "icao24")

    def __init__(
        self,
        warehouse: Warehouse,
        airline_codes: DataFrame,
        slide: timedelta = timedelta(minutes=5),
        slides: int = 3,
    ):
        super().__init__(warehouse)
        self.airline_codes = airline_codes
        self.slide = slide
        self.slides = slides
        self.table = warehouse.table(
            self.name,
            "slide_start timestamp_ntz, airline string, icao24 string, reports bigint, "
            "velocity_sum double, velocity_count bigint",
            TimePartitioning("slide_start"),
            fold=partial(summed, keys=self._KEYS),
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        slide_start = floor_time("report_time", self.slide).alias("slide_start")
        reports = labelled_reports(messages, self.airline_codes).dropna(
            subset="report_time"
        )
        return reports.select(slide_start, "airline", "icao24", "velocity")

    def store(self, rows: DataFrame, batch: MicroBatch) -> None:
        partial_aggregates = rows.groupBy(*self._KEYS).agg(
            F.count("*").alias("reports"), *partial_mean_aggs("velocity")
        )
        self.table.append(partial_aggregates, batch)

    def read(self, since: datetime | None = None) -> DataFrame:
        """Return all windows, or use partition pruning to read those starting from ``since``."""
        partial_aggregates = (
            self.table.read_range(since, datetime.max) if since else self.table.read()
        )
        window_starts = (
            F.col("slide_start") - F.lit(self.slide * offset)
            for offset in range(self.slides)
        )
        windows = (
            partial_aggregates.withColumn(
                "window_start", F.explode(F.array(*window_starts))
            )
            .groupBy("window_start", "airline")
            .agg(
                F.sum("reports").alias("reports"),
                count_distinct_aircraft().alias("aircraft"),
                merged_mean("velocity").alias("avg_velocity"),
            )
        )
        return (
            windows.where(F.col("window_start") >= timestamp_lit(since))
            if since
            else windows
        )


class BoxTrafficJob(StreamJob):
    """Maintain hourly report count and mean altitude per monitored bounding box, worldwide."""

    name = "box_traffic"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse, boxes: DataFrame):
        super().__init__(warehouse)
        self.boxes = boxes
        self.table = warehouse.table(
            self.name,
            "box_id bigint, hour_start timestamp_ntz, reports bigint, avg_altitude double",
            TimePartitioning("hour_start"),
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        reports = parse_reports(messages, "altitude").where(
            F.col("report_time").isNotNull()
        )
        return (
            join_containing_boxes(
                reports.withColumn("hour_start", floor_time("report_time", HOUR)),
                self.boxes,
            )
            .groupBy("box_id", "hour_start")
            .agg(F.count("*").alias("reports"), F.avg("altitude").alias("avg_altitude"))
        )

    def store(self, rows: DataFrame, batch: MicroBatch) -> None:
        merge_into(self.table, rows, upsert_by_key(["box_id", "hour_start"]), batch)
