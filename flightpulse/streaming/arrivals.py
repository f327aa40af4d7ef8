"""Monitor the topic by arrival time, which is unaffected by producer clock skew."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.functions.times import floor_time
from flightpulse.sources.messages import decode
from flightpulse.sources.partitioning import TimePartitioning
from flightpulse.sources.table import MicroBatch
from flightpulse.sources.warehouse import Warehouse
from flightpulse.streaming.job import StreamJob, sum_by_key, merge_into


class ArrivalRateJob(StreamJob):
    """Count messages, malformed messages and payload bytes per topic partition and window.

    These metrics reveal stalled or faulty producers. Each batch's counts are added to the stored
    totals, so a message is counted no matter how far its partition lags. The table has one row per
    window and topic partition, regardless of traffic volume.
    """

    name = "arrival_rate"

    def __init__(
        self, warehouse: Warehouse, window_length: timedelta = timedelta(minutes=10)
    ):
        super().__init__(warehouse)
        self.length = window_length
        self.table = warehouse.table(
            self.name,
            "window_start timestamp_ntz, topic_partition int, messages bigint, "
            "unreadable bigint, value_bytes bigint",
            TimePartitioning("window_start"),
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return decode(messages, "timestamp").select(
            floor_time("received_at", self.length).alias("window_start"),
            "topic_partition",
            F.lit(1).alias("messages"),
            (~F.col("is_object")).cast("int").alias("unreadable"),
            F.coalesce(F.length("msg_value"), F.lit(0)).alias("value_bytes"),
        )

    def store(self, rows: DataFrame, batch: MicroBatch) -> None:
        merge_into(
            self.table, rows, sum_by_key(["window_start", "topic_partition"]), batch
        )
