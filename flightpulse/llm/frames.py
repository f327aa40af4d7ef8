"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from flightpulse.llm.arrays import slice_by_weight
from flightpulse.session import new_scratch_path
from flightpulse.sources.files import Folder

BATCH_BYTES = 2**20

# Per-row overhead added to the text size, so that batches of very short texts stay bounded too.
_ROW_OVERHEAD_BYTES = 256

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def columns_except(rows: DataFrame, *names: str) -> list[Column]:
    """Return the columns of ``rows``, excluding ``names`` (case-insensitive)."""
    excluded = {name.lower() for name in names}
    selected = (name for name in rows.columns if name.lower() not in excluded)
    return [F.col("`" + name.replace("`", "``") + "`") for name in selected]


def sanitised_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default is 64 MB, and each task holds several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def slice_texts(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of at most ``batch_bytes`` of text. An oversized text gets its own slice."""
    return slice_by_weight(_estimate_row_bytes(texts), batch_bytes)


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES


def rebatch_texts(batches: Iterator[pa.Array], batch_bytes: int) -> Iterator[pa.Array]:
    """Split or coalesce the incoming batches into batches sized by ``slice_texts``."""
    buffer, buffered_bytes = [], 0
    for texts in batches:
        buffer = [*buffer, texts]
        buffered_bytes = buffered_bytes + _estimate_row_bytes(texts).sum()
        if buffered_bytes > batch_bytes:
            texts = pa.concat_arrays(buffer)
            *full_batches, remainder = (
                texts[row_slice] for row_slice in slice_texts(texts, batch_bytes)
            )
            yield from full_batches
            buffer = [remainder]
            buffered_bytes = _estimate_row_bytes(remainder).sum()
    if buffered_bytes:
        yield pa.concat_arrays(buffer)


def with_text_results(
    docs: DataFrame,
    schema_ddl: str,
    compute: Callable[[pa.Array], tuple],
    text: Column | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to batches of texts.

    ``compute`` returns one array per column. Only the text leaves the JVM, and there is no shuffle.
    """
    configure_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_texts(batches, batch_bytes):
            results = pa.StructArray.from_arrays(compute(texts), schema.names).cast(
                arrow_type
            )
            yield from (results[row_slice] for row_slice in slice_texts(texts))

    # Wrap the UDF in a generator, or Spark would duplicate it into any filter on its result.
    results = F.inline(F.array(compute_udf(sanitised_text() if text is None else text)))
    return docs.select(*columns_except(docs, *schema.names), results)


def stored(rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Materialise ``rows`` as Parquet in shared storage, so the result survives executor loss.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    spark = rows.sparkSession
    path = f"{folder}/{name}" if folder else new_scratch_path(spark, name)
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder in shared storage for intermediate tables; delete it on exit."""
    folder = Folder(spark, new_scratch_path(spark, purpose))
    folder.create()
    try:
        yield folder.path
    finally:
        folder.remove("")
