"""Parquet tables with atomic commits.

Plain Parquet has no ``DELETE`` or ``MERGE``, and overwriting it in place loses rows if a job fails
midway. Instead, Spark writes every change to a new folder, and a small versioned JSON commit file
then lists the folders that make up the table::

    <table>/data/<write_id>/day=2025-11-02/part-....parquet
    <table>/commits/000000000007.json

Readers never see a partially applied change. Each commit also records the last micro-batch ID of
each stream, which makes writes idempotent when a batch is replayed.
"""

import json
import threading
import time
import uuid
from bisect import bisect_right
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightpulse.functions.times import is_between
from flightpulse.sources.files import Folder
from flightpulse.sources.partitioning import (
    Partition,
    TimePartitioning,
    partition_of_folder,
)

# Longest time a job is expected to read or write a table. Replaced files are retained this long.
MAX_JOB_DURATION = timedelta(hours=12)

DataFrameTransform = Callable[[DataFrame], DataFrame]


class ConcurrentWriteError(RuntimeError):
    """Another job committed a conflicting replacement first. The job is safe to retry."""


class RowCountMismatchError(RuntimeError):
    """The number of rows written differs from the expected count."""


class MicroBatch(NamedTuple):
    """Identifies a micro-batch by streaming query ID and batch ID."""

    stream: str
    number: int


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    made_at: float = 0.0
    last_replacement: int = 0
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Snapshot:
    """Some or all of a table's data folders at a specific version."""

    table: "Table"
    version: int
    folders: tuple[str, ...]

    def read(self) -> DataFrame:
        return self.table.spark.read.schema(self.table.schema).parquet(*self.paths())

    def paths(self) -> list[str]:
        return [f"{self.table.path}/data/{folder}" for folder in self.folders]

    def partitions(self) -> set[Partition]:
        return set(map(partition_of_folder, self.folders))

    def only(self, partitions: Iterable[Partition]) -> "Snapshot":
        """Prune the snapshot to the given partitions."""
        selected = set(partitions)
        return self.narrowed(lambda folder: partition_of_folder(folder) in selected)

    def covering(
        self, first: datetime = datetime.min, last: datetime = datetime.max
    ) -> "Snapshot":
        """Prune the snapshot to partitions overlapping the range from ``first`` to ``last``."""
        length = self.table.partitioning.length
        starts = self.partitions() - {None}
        return self.only(
            start for start in starts if first - start < length and start <= last
        )

    def narrowed(self, predicate: Callable[[str], bool]) -> "Snapshot":
        """Prune the snapshot to folders matching ``predicate``."""
        return Snapshot(
            self.table, self.version, tuple(filter(predicate, self.folders))
        )


class Table:
    """A versioned Parquet table at ``path``. It reads as empty until the first write.

    Tables that store partial aggregates provide ``fold``, a function that compaction applies to
    merge rows without changing the aggregated result.
    """

    # Maximum rows per Parquet page. When set, each file is also sorted by time.
    page_rows: int | None = None

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partitioning: TimePartitioning | None = None,
        longest_job: timedelta = MAX_JOB_DURATION,
        fold: DataFrameTransform | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partitioning = partitioning
        self.longest_job = longest_job
        self.fold = fold
        self._data = Folder(spark, f"{self.path}/data")
        self._commits = Folder(spark, f"{self.path}/commits")
        self._committing = threading.Lock()
        self._newest_seen = _Commit()
        self._own_writes: set[str] = set()
        self._own_writes_replaced_at: dict[str, float] = {}

    def snapshot(self) -> Snapshot:
        commit = self._last_commit()
        return Snapshot(self, commit.version, tuple(commit.folders))

    def read(self) -> DataFrame:
        return self.snapshot().read()

    def read_range(self, first: datetime, last: datetime) -> DataFrame:
        """Read the rows from ``first`` to ``last`` using partition pruning.

        Prefer this to filtering ``read()``: Spark ignores Parquet statistics for ``timestamp_ntz``.
        """
        df = self.snapshot().covering(first, last).read()
        return df.where(is_between(self.partitioning.column, first, last))

    def holds(self, batch: MicroBatch | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        last_batch_id = self.last_batch(batch.stream) if batch else None
        return last_batch_id is not None and batch.number <= last_batch_id

    def last_batch(self, query_id: str) -> int | None:
        """Return the streaming query's last committed batch ID, or None if it has none."""
        return self._last_commit().batches.get(query_id)

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> int:
        """Append ``df`` and return the row count, or 0 if the batch was already committed."""
        if self.holds(batch):
            return 0
        folders, row_count = self._write(df)
        if row_count:
            self._commit(folders, None, batch)
        return row_count

    def replace(
        self,
        snapshot: Snapshot,
        df: DataFrame,
        batch: MicroBatch | None = None,
        expected_rows: int | None = None,
        sort: bool = False,
    ) -> int:
        """Atomically replace the data in ``snapshot`` with ``df`` and return the row count.

        Rows appended since the snapshot was taken are preserved. If ``expected_rows`` is given, the
        row count of the new files is validated before committing. If ``sort`` is true, each file is
        sorted by time.
        """
        if self.holds(batch):
            return 0
        folders, row_count = self._write(df, sort)
        if expected_rows is not None:
            actual_rows = (
                Snapshot(self, snapshot.version, tuple(folders)).read().count()
            )
            if actual_rows != expected_rows:
                raise RowCountMismatchError(
                    f"{self.path}: wrote {actual_rows} rows, not {expected_rows}"
                )
        self._commit(folders, snapshot, batch)
        return row_count

    def overwrite(self, df: DataFrame) -> int:
        return self.replace(self.snapshot(), df)

    def unused_folders(self) -> list[str]:
        """List replaced folders and orphans of failed writes that are past the retention period.

        A job only deletes its own writes, so cleaning these up is left to the storage owner.
        """
        cutoff = time.time() - self.longest_job.total_seconds()
        latest_commit = self._last_commit()
        version_at_cutoff = bisect_right(
            range(1, latest_commit.version + 1),
            cutoff,
            key=lambda version: self._read_commit(version).made_at,
        )
        referenced = {
            *latest_commit.folders,
            *self._read_commit(version_at_cutoff).folders,
        }
        old_write_ids = (
            write_id
            for write_id in self._data.names()
            if _parse_write_timestamp(write_id) <= cutoff
        )
        folders = (
            folder
            for write_id in old_write_ids
            for folder in self._folders_of(write_id)
        )
        return [
            f"{self._data.path}/{folder}"
            for folder in folders
            if folder not in referenced
        ]

    def _read_commit(self, version: int) -> _Commit:
        if version == 0:
            return _Commit()
        return _Commit(
            **json.loads(self._commits.read_text(_format_commit_filename(version)))
        )

    def _last_commit(self) -> _Commit:
        """Find the latest commit by exponential search.

        Versions are contiguous, so there is no need to list every commit file.
        """
        commit = self._newest_seen
        version, step = commit.version, 1
        while step:
            if self._commits.exists(_format_commit_filename(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        if version != commit.version:
            commit = self._newest_seen = self._read_commit(version)
        return commit

    def _write(self, df: DataFrame, sort: bool = False) -> tuple[list[str], int]:
        write_id = f"{int(time.time())}-{uuid.uuid4().hex}"
        partition_columns = (
            self.partitioning.folder_columns() if self.partitioning else {}
        )
        observation = Observation()
        df = (
            df.to(self.schema)
            .observe(observation, F.count("*").alias("rows"))
            .withColumns(partition_columns)
        )
        if sort or self.page_rows:
            df = df.sortWithinPartitions(*partition_columns, self.partitioning.column)
        writer = df.write.partitionBy(*partition_columns)
        if self.page_rows:
            writer = writer.option("parquet.page.row.count.limit", self.page_rows)
        writer.parquet(f"{self._data.path}/{write_id}")
        row_count = observation.get["rows"]
        if not row_count:
            self._data.remove(write_id)
            return [], 0
        return self._folders_of(write_id), row_count

    def _folders_of(self, write_id: str) -> list[str]:
        folders = [write_id]
        for _ in self.partitioning.folder_columns() if self.partitioning else ():
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in self._data.names(folder)
            ]
        return folders

    def _commit(
        self, added: list[str], replaced: Snapshot | None, batch: MicroBatch | None
    ) -> None:
        removed = set(replaced.folders) if replaced else set()
        with self._committing:
            while True:
                latest = self._last_commit()
                if replaced and latest.last_replacement > replaced.version:
                    raise ConcurrentWriteError(
                        f"{self.path} changed after version {replaced.version}"
                    )
                commit = _Commit(
                    version=latest.version + 1,
                    made_at=time.time(),
                    last_replacement=(
                        latest.version + 1 if replaced else latest.last_replacement
                    ),
                    folders=[
                        folder for folder in latest.folders if folder not in removed
                    ]
                    + added,
                    batches=latest.batches
                    | ({batch.stream: batch.number} if batch else {}),
                )
                commit_json = json.dumps(asdict(commit))
                if self._commits.write_new_text(
                    _format_commit_filename(commit.version), commit_json
                ):
                    break
            self._newest_seen = commit
            self._own_writes |= _extract_write_ids(added)
            self._remove_own_replaced_writes(commit)

    def _remove_own_replaced_writes(self, commit: _Commit) -> None:
        """Delete this instance's replaced writes once the retention period has passed.

        This prevents a long-running stream from accumulating obsolete versions.
        """
        for write_id in self._own_writes - _extract_write_ids(commit.folders):
            replaced_at = self._own_writes_replaced_at.setdefault(
                write_id, commit.made_at
            )
            if commit.made_at - replaced_at > self.longest_job.total_seconds():
                self._data.remove(write_id)
                self._own_writes.remove(write_id)
                del self._own_writes_replaced_at[write_id]


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether a ``Table`` with at least one commit exists at ``path``."""
    return Folder(spark, path).exists(f"commits/{_format_commit_filename(1)}")


def _format_commit_filename(version: int) -> str:
    return f"{version:012}.json"


def _parse_write_timestamp(write_id: str) -> int:
    return int(write_id.partition("-")[0])


def _extract_write_ids(folders: Iterable[str]) -> set[str]:
    return {folder.partition("/")[0] for folder in folders}
