"""Compact the small files produced by streaming appends."""

import logging
import math
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightpulse.functions.columns import case_when
from flightpulse.functions.times import timestamp_lit
from flightpulse.sources.partitioning import Partition, partition_of_folder
from flightpulse.sources.table import Snapshot, Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 2**20

# Each output file is sorted by one task, whose memory scales with row count, not compressed size.
MAX_FILE_ROWS = 3_000_000

# Files whose combined size is below this are always compacted, regardless of row count.
ALWAYS_MERGED_BYTES = 64 * 2**20


class FolderSize(NamedTuple):
    files: int
    bytes: int


def get_folder_sizes(snapshot: Snapshot) -> dict[str, FolderSize]:
    """Return each folder's file count and size from Spark's file listing, without opening files."""
    if not snapshot.folders:
        return {}
    files_df = snapshot.table.spark.read.load(snapshot.paths(), format="binaryFile")
    sizes_df = files_df.groupBy(_extract_folder("path")).agg(
        F.count("*"), F.sum("length")
    )
    return {name: FolderSize(count, size) for name, count, size in sizes_df.collect()}


def count_files_per_partition(
    table: Table, listing: dict[str, FolderSize] | None = None
) -> Counter[Partition]:
    """Count the files in each partition.

    Pass an existing ``get_folder_sizes`` result as ``listing`` to avoid listing the files again.
    """
    file_counts = Counter()
    for folder, size in (listing or get_folder_sizes(table.snapshot())).items():
        file_counts[partition_of_folder(folder)] += size.files
    return file_counts


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    max_rows: int = MAX_FILE_ROWS,
    listing: dict[str, FolderSize] | None = None,
) -> int:
    """Compact each partition's small files and return the net reduction in file count.

    Output files are capped at roughly ``target_bytes`` or ``max_rows``. Folders whose files average
    at least half of either limit are skipped, so a run mostly processes data added since the last
    one. Output files are sorted by time for better compression, and their row count is validated
    before they replace the old files. Concurrent streaming appends are safe. Partial aggregates are
    merged during the rewrite.

    Pass an existing ``get_folder_sizes`` result as ``listing`` to avoid listing the files again.
    Folders written after that listing are left for the next run.
    """
    snapshot = table.snapshot()
    current_folders = set(snapshot.folders)
    candidate_folders = {
        folder: size
        for folder, size in (listing or get_folder_sizes(snapshot)).items()
        if folder in current_folders and size.bytes / size.files < target_bytes / 2
    }
    rows_per_folder = _count_rows_per_folder(
        snapshot.narrowed(lambda folder: folder in candidate_folders)
    )
    small_file_folders = {
        folder: size
        for folder, size in candidate_folders.items()
        if rows_per_folder[folder] / size.files < max_rows / 2
        or size.bytes < ALWAYS_MERGED_BYTES
    }
    file_counts = Counter()
    byte_counts = Counter()
    row_counts = Counter()
    for folder, size in small_file_folders.items():
        file_counts[partition_of_folder(folder)] += size.files
        byte_counts[partition_of_folder(folder)] += size.bytes
        row_counts[partition_of_folder(folder)] += rows_per_folder[folder]
    target_counts = {}
    for partition, size in byte_counts.items():
        files_for_row_limit = math.ceil(row_counts[partition] / max_rows)
        if size < ALWAYS_MERGED_BYTES:
            files_for_row_limit = min(files_for_row_limit, file_counts[partition] - 1)
        target_counts[partition] = max(
            math.ceil(size / target_bytes), files_for_row_limit
        )
    plan = {
        partition: count
        for partition, count in target_counts.items()
        if count < file_counts[partition]
    }
    if not plan:
        return 0

    to_compact = snapshot.only(plan).narrowed(
        lambda folder: folder in small_file_folders
    )
    df = table.fold(to_compact.read()) if table.fold else to_compact.read()
    repartitioned_df = df.repartitionById(
        sum(plan.values()), _assign_file_number(table, plan)
    )
    # Only merging partial aggregates changes the row count; otherwise reuse the input files' counts.
    expected_rows = (
        df.count()
        if table.fold
        else sum(rows_per_folder[folder] for folder in to_compact.folders)
    )
    table.replace(to_compact, repartitioned_df, expected_rows=expected_rows, sort=True)
    files_removed = sum(
        file_counts[partition] - count for partition, count in plan.items()
    )
    log.info(
        "%s: %d fewer files in %d partitions", table.path, files_removed, len(plan)
    )
    return files_removed


def _extract_folder(path: str) -> Column:
    return F.regexp_extract(path, r".*/data/(.+)/[^/]+$", 1)


def _count_rows_per_folder(snapshot: Snapshot) -> Counter[str]:
    """Count the rows in each folder from the file footers, without reading any column data."""
    if not snapshot.folders:
        return Counter()
    rows_per_file_df = (
        snapshot.read().groupBy(F.col("_metadata.file_path").alias("path")).count()
    )
    return Counter(
        dict(rows_per_file_df.groupBy(_extract_folder("path")).sum("count").collect())
    )


def _assign_file_number(table: Table, plan: dict[Partition, int]) -> Column:
    """Hash each row to an output file number within the range allocated to its partition."""
    cases, offset = [], 0
    for start, file_count in plan.items():
        in_partition = table.partitioning.start().eqNullSafe(
            start and timestamp_lit(start)
        )
        cases.append(
            (in_partition, offset + F.pmod(F.hash(*table.schema.names), file_count))
        )
        offset += file_count
    return case_when(cases)
