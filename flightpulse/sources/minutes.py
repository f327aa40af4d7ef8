"""A table that lets streaming jobs look up minute ranges without scanning whole hourly partitions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightpulse.functions.times import HOUR, MINUTE, period_number, period_start
from flightpulse.sources.partitioning import TimePartitioning
from flightpulse.sources.table import MicroBatch, Table

# Maximum number of minute ranges in a filter. Above this, ranges are merged across the smallest
# gaps, so the rows in those gaps are read as well.
MAX_RANGES = 64


class MinuteTable(Table):
    """An hourly partitioned table with sorted files, small Parquet pages and a ``minute`` column.

    Spark can skip Parquet pages using statistics on numeric columns, but not on ``timestamp_ntz``.
    """

    page_rows = 512

    def __init__(self, spark: SparkSession, path: str, schema: str, time: str):
        super().__init__(
            spark, path, f"{schema}, minute bigint", TimePartitioning(time, HOUR)
        )

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> int:
        with_minute = df.withColumn(
            "minute", period_number(self.partitioning.column, MINUTE)
        )
        return super().append(self.partitioning.gather(with_minute), batch)

    def read_around(
        self, df: DataFrame, tolerance: timedelta = timedelta(0)
    ) -> DataFrame:
        """Read the stored rows whose time is within ``tolerance`` of any time in ``df``.

        Null times match each other. The result may include additional rows.
        """
        time_col = self.partitioning.column
        tolerance_minutes = -(-tolerance // MINUTE)
        input_minutes = df.select(
            period_number(time_col, MINUTE).alias("own")
        ).distinct()
        nearby_minutes = F.explode_outer(
            F.sequence(
                F.col("own") - tolerance_minutes, F.col("own") + tolerance_minutes
            )
        )
        minutes_by_hour = dict(
            input_minutes.select(nearby_minutes.alias("minute"))
            .withColumn(time_col, period_start("minute", MINUTE))
            .select(self.partitioning.start().alias("hour"), "minute")
            .groupBy("hour")
            .agg(F.collect_set(F.when(F.col("hour").isNotNull(), F.col("minute"))))
            .collect()
        )
        snapshot = self.snapshot().only(minutes_by_hour)
        minutes = sorted(
            minute for minutes in minutes_by_hour.values() for minute in minutes
        )
        in_range_df = (
            snapshot.covering()
            .read()
            .where(_in_any_range(_coalesce_minute_ranges(minutes)))
        )
        return in_range_df.union(snapshot.only([None]).read()).drop("minute")


def _coalesce_minute_ranges(minutes: Sequence[int]) -> list[tuple[int, int]]:
    gaps = [
        (before, after)
        for before, after in zip(minutes, minutes[1:])
        if after > before + 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    bounds = sorted(
        [*minutes[:1], *(bound for gap in widest_gaps for bound in gap), *minutes[-1:]]
    )
    return list(zip(bounds[::2], bounds[1::2]))


def _in_any_range(ranges: list[tuple[int, int]]) -> Column:
    """Build the range predicate as a balanced OR tree to limit Spark planner recursion depth."""
    if len(ranges) > 1:
        return _in_any_range(ranges[::2]) | _in_any_range(ranges[1::2])
    return F.col("minute").between(*ranges[0]) if ranges else F.lit(False)
