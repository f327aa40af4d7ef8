"""Base class and helpers for starting and restarting streams and merging batches into tables."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightpulse.operators.joins import join_null_safe
from flightpulse.sources.partitioning import Partition
from flightpulse.sources.table import MicroBatch, Table
from flightpulse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Takes a table's existing rows and a batch's changes, and returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class StreamJob(ABC):
    """Base class for jobs that stream topic messages into warehouse tables.

    The checkpoint is stored in the warehouse under ``name``. Spark replays an unfinished batch
    after a restart, so ``store`` must be idempotent.
    """

    name: str
    table: Table
    output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def transform(self, messages: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, rows: DataFrame, batch: MicroBatch) -> None:
        """Write one micro-batch of transformed rows, which are cached during the call."""

    def read(self) -> DataFrame:
        """Read the job's current output."""
        return self.table.read()

    def tables(self) -> list[Table]:
        """Return the tables owned by this job."""
        return [table for table in vars(self).values() if isinstance(table, Table)]

    def start(
        self, messages: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if None."""
        writer = (
            self.transform(messages)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.warehouse.checkpoint(self.name))
            .foreachBatch(self._on_batch)
        )
        return writer.trigger(**trigger(every)).start()

    def catch_up(self, messages: DataFrame) -> Self:
        """Process all available messages and stop."""
        self.start(messages).awaitTermination()
        return self

    def _on_batch(self, rows: DataFrame, batch_id: int) -> None:
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        rows.persist()
        try:
            self.store(rows, MicroBatch(query_id, batch_id))
        finally:
            rows.unpersist()


def trigger(every: timedelta | None) -> dict:
    if every is None:
        return {"availableNow": True}
    return {"processingTime": f"{every.total_seconds()} seconds"}


def run_with_restarts(
    start_query: Callable[[], StreamingQuery],
    max_restarts: int = 3,
    pause: timedelta = timedelta(seconds=30),
) -> int:
    """Run a streaming query to completion, restarting it on failure. Return the restart count.

    The exception is re-raised after ``max_restarts`` consecutive restarts fail to complete a batch.
    """
    restarts = consecutive_failures = 0
    while True:
        query = start_query()
        try:
            query.awaitTermination()
            return restarts
        except StreamingQueryException as exc:
            consecutive_failures = 1 if query.lastProgress else consecutive_failures + 1
            if consecutive_failures > max_restarts:
                raise
            log.warning(
                "restarting stream %s: %s", query.id, str(exc).partition("\n")[0]
            )
        restarts += 1
        time.sleep(pause.total_seconds())


def merge_into(
    table: Table, changes: DataFrame, merge_fn: MergeFunction, batch: MicroBatch
) -> set[Partition]:
    """Merge ``changes`` into ``table`` and return the affected partitions.

    Only those partitions are read and rewritten.
    """
    affected_partitions = table.partitioning.partitions_of(changes)
    if affected_partitions:
        snapshot = table.snapshot().only(affected_partitions)
        table.replace(
            snapshot,
            table.partitioning.gather(merge_fn(snapshot.read(), changes)),
            batch,
        )
    return affected_partitions


def sum_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that sums all non-key columns per key."""
    return lambda existing, changes: summed(existing.unionByName(changes), keys)


def summed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    sums = [
        F.sum(column).alias(column) for column in rows.columns if column not in keys
    ]
    return rows.groupBy(*keys).agg(*sums)


def upsert_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that upserts the changed rows by key."""

    def upsert(existing: DataFrame, changes: DataFrame) -> DataFrame:
        return join_null_safe(
            existing, changes.select(*keys), keys, "left_anti"
        ).unionByName(changes)

    return upsert
