"""File and directory access on any file system Spark supports, using Spark's credentials."""

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Maximum micro-batch size per cluster core when processing a backlog of files.
BATCH_BYTES_PER_CORE = 128 * 2**20

# HDFS rejects a rename onto an existing path. Local file systems do not, so renames need a lock.
_PUBLISH_LOCK = threading.Lock()


def read_parquet(spark: SparkSession, schema: str, *paths: str) -> DataFrame:
    """Read Parquet files or directories recursively. The explicit schema avoids inference."""
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(*map(str, paths))
    )


def stream_parquet(
    spark: SparkSession, schema: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or the files under a directory as they arrive."""
    path = str(path)
    if Folder(spark, path).is_file():
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


class Folder:
    """A directory on a Hadoop-compatible file system, with entries addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._file_system.exists(self._locate(name))

    def is_file(self, name: str = "") -> bool:
        return self._file_system.isFile(self._locate(name))

    def create(self) -> None:
        self._file_system.mkdirs(self._locate(""))

    def names(self, subdir: str = "") -> list[str]:
        """List the entries Spark does not treat as hidden, sorted; empty if there is no directory."""
        if not self.exists(subdir):
            return []
        entries = self._file_system.listStatus(self._locate(subdir))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False and change nothing if it already exists."""

        def write(path: str) -> None:
            stream = self._file_system.create(self._hadoop_path(path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

        return self.publish(name, write)

    def publish(self, name: str, write_fn: Callable[[str], None]) -> bool:
        """Call ``write_fn`` with a hidden staging path, then atomically rename it to ``name``.

        Return False and discard the staged output if ``name`` already exists.
        """
        staging_name = f"_draft-{uuid.uuid4().hex}"
        write_fn(f"{self.path}/{staging_name}")
        with _PUBLISH_LOCK:
            if not self.exists(name) and self._rename(staging_name, name):
                return True
        self.remove(staging_name)
        if not self.exists(name):
            raise OSError(f"could not publish {name} in {self.path}")
        return False

    def _rename(self, old_name: str, new_name: str) -> bool:
        return self._file_system.rename(self._locate(old_name), self._locate(new_name))

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Use only for entries the caller created in this run."""
        self._file_system.delete(self._locate(name), True)
