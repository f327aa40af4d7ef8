"""Deduplicate redelivered reports by ICAO address and report time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.columns import salt
from flightpulse.functions.text import is_non_empty
from flightpulse.functions.times import utc_now, is_between
from flightpulse.operators.keyed import latest_per_key
from flightpulse.sources.messages import parse_reports
from flightpulse.sources.table import MicroBatch
from flightpulse.sources.topic import ARRIVAL_ORDER_COLUMNS
from flightpulse.sources.warehouse import Warehouse
from flightpulse.streaming.job import StreamJob

# Key on the raw epoch seconds so that reports with out-of-range timestamps remain distinct.
_DEDUP_KEYS = ["timestamp", "icao24"]


class TableDedupJob(StreamJob):
    """Append each report once, even if duplicates arrive late or its timestamp is out of range.

    Each batch is anti-joined against the target table, reading only the two key columns for the
    minutes that the batch covers. This avoids an unbounded state store.
    """

    name = "unique_reports"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = warehouse.minute_table(
            self.name,
            "icao24 string, report_time timestamp_ntz, topic_partition int, msg_offset bigint, "
            "callsign string, lat double, lon double, velocity double, altitude double, "
            "timestamp bigint",
            "report_time",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        reports = parse_reports(messages, "icao24", "callsign", "velocity", "altitude")
        return reports.where(is_non_empty("icao24") & F.isnotnull("timestamp")).drop(
            "received_at"
        )

    def store(self, rows: DataFrame, batch: MicroBatch) -> None:
        self._append_unseen(
            latest_per_key(rows, _DEDUP_KEYS, ARRIVAL_ORDER_COLUMNS), rows, batch
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("timestamp", "minute")

    def _append_unseen(
        self, deduplicated: DataFrame, possible_duplicates: DataFrame, batch: MicroBatch
    ) -> None:
        existing = self.table.read_around(possible_duplicates)
        self.table.append(deduplicated.join(existing, _DEDUP_KEYS, "left_anti"), batch)


class WatermarkDedupJob(TableDedupJob):
    """Deduplicate a live feed with a watermark, skipping the table lookup for recent reports.

    Spark's state store retains each key for ``watermark_delay`` after it is read. The watermark is
    based on processing time, so no message is dropped as late, however far its topic partition
    lags. A report more than ``fresh_within`` from now may have been evicted from state, so it is
    also checked against the table. A duplicate can therefore only get through if the producer's
    clock is ahead by nearly the full ``watermark_delay``.

    Spark shuffles a stream before deduplicating it. A salted first pass reduces the skew from a
    heavily duplicated key, whose rows would otherwise all go to one task.
    """

    name = "recently_unique_reports"

    def __init__(
        self,
        warehouse: Warehouse,
        watermark_delay: timedelta = timedelta(hours=12),
        fresh_within: timedelta = timedelta(hours=1),
    ):
        super().__init__(warehouse)
        self.memory = watermark_delay
        self.fresh_within = fresh_within

    def transform(self, messages: DataFrame) -> DataFrame:
        return (
            super()
            .transform(messages)
            .withColumns(
                {"salt": salt(*ARRIVAL_ORDER_COLUMNS), "read_at": F.current_timestamp()}
            )
            .withWatermark("read_at", f"{self.memory.total_seconds()} seconds")
            .dropDuplicatesWithinWatermark([*_DEDUP_KEYS, "salt"])
            .dropDuplicatesWithinWatermark(_DEDUP_KEYS)
        )

    def store(self, rows: DataFrame, batch: MicroBatch) -> None:
        now = utc_now()
        is_fresh = is_between(
            "report_time", now - self.fresh_within, now + self.fresh_within
        )
        self._append_unseen(rows, rows.where(~is_fresh.eqNullSafe(True)), batch)
