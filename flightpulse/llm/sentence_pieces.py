"""SentencePiece encoding through a lookup table of distinct chunks, and decoding.

If no piece of a model spans a word and the whitespace marker after it, a text can be split at
that boundary, and its token ids are the concatenation of its chunks' ids.

1. Distinct chunks are counted across the corpus, and each repeated chunk is tokenized once.
2. The resulting table is shipped to the tasks, which look up the ids by position. No text is
   shuffled, and frequent words cannot cause data skew.

The table is size-limited and prioritises the most frequent chunks. Each task tokenizes and caches
missing chunks on demand, since shuffling a rare word costs more than tokenizing it.
"""

from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flightpulse.llm.arrays import Ragged, from_binary
from flightpulse.llm.frames import (
    BATCH_BYTES,
    columns_except,
    configure_arrow_batch_size,
    rebatch_texts,
    scratch_folder,
    stored,
    sanitised_text,
    with_text_results,
)
from flightpulse.llm.words import SPACE, WordSpans, dictionary_encode_words

WORD_BOUNDARY_MARKER = "▁"

# Size limit for the shared chunk table and, separately, for the entries each task adds to it.
# A smaller cache is slower but does not affect results.
MAX_CACHE_BYTES = 16 * 2**20

# The cache is scanned once per batch, so larger batches are more efficient.
_BATCH_BYTES = 2 * BATCH_BYTES

_CHUNKS_PER_CALL = 20_000

_CHUNK_CACHE_SCHEMA = pa.schema(
    {"chunk": pa.large_binary(), "ids": pa.list_(pa.int32())}
)

# Input that a normalising model would alter: repeated spaces, capitals, a tab and Unicode
# compatibility characters.
_NORMALIZATION_PROBE = "  A\tb  ﬁＡ "


def load_model(model_path: str) -> SentencePieceProcessor:
    """Load a model file. The model is serialized with the tasks, so only the driver needs it."""
    return SentencePieceProcessor(model_proto=Path(model_path).read_bytes())


def get_normal_pieces(model: SentencePieceProcessor) -> list[str]:
    """Return the model's pieces, excluding control, unknown, byte and unused pieces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = range(model.get_piece_size())
    return [
        model.id_to_piece(piece_id)
        for piece_id in ids
        if not any(check(piece_id) for check in special_checks)
    ]


class ChunkCache:
    """Per-task cache of token ids by chunk, seeded from ``shared_table`` and extended on misses."""

    def __init__(
        self,
        model: SentencePieceProcessor,
        max_bytes: int = MAX_CACHE_BYTES,
        shared_table: pa.Table = _CHUNK_CACHE_SCHEMA.empty_table(),
    ):
        _validate_chunkable_model(model)
        self._model, self._max_bytes = model, max_bytes
        self._shared = self._table = shared_table.cast(
            _CHUNK_CACHE_SCHEMA
        ).combine_chunks()

    def encode(self, batch: pa.Array) -> Ragged:
        unique_chunks, chunk_indices = _deduplicate_chunks(batch)
        ids = self._ids_of(unique_chunks).take(chunk_indices.values)
        return Ragged(
            ids.flatten().to_numpy(), ids.offsets.to_numpy()[chunk_indices.offsets]
        )

    def _ids_of(self, unique_chunks: pa.Array) -> pa.Array:
        if self._table.nbytes - self._shared.nbytes > self._max_bytes:
            self._table = self._shared
        # Build the hash table on the batch, which is the smaller side of the lookup.
        batch_indices = (
            pc.index_in(self._table["chunk"], unique_chunks).fill_null(-1).to_numpy()
        )
        cache_rows = np.full(len(unique_chunks), -1)
        cache_rows[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = unique_chunks.filter(cache_rows < 0)
        cache_rows[cache_rows < 0] = len(self._table) + np.arange(len(misses))
        new_entries = pa.table(
            [misses, _encode_chunks(self._model, misses)], schema=_CHUNK_CACHE_SCHEMA
        )
        self._table = pa.concat_tables([self._table, new_entries]).combine_chunks()
        return self._table["ids"].take(cache_rows).combine_chunks()


def _validate_chunkable_model(model: SentencePieceProcessor) -> None:
    if any(
        WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
        for piece in get_normal_pieces(model)
    ):
        raise ValueError("the model has pieces that cross white space")
    if model.normalize(
        _NORMALIZATION_PROBE
    ) != WORD_BOUNDARY_MARKER + _NORMALIZATION_PROBE.replace(" ", WORD_BOUNDARY_MARKER):
        raise ValueError(
            "the model must add a leading marker and keep the text as it is"
        )


def _encode_chunks(model: SentencePieceProcessor, chunks: pa.Array) -> pa.Array:
    chunk_strings = chunks.cast(pa.large_string())
    data_type = _CHUNK_CACHE_SCHEMA.field("ids").type
    batches = (
        chunk_strings[start : start + _CHUNKS_PER_CALL]
        .to_numpy(zero_copy_only=False)
        .tolist()
        for start in range(0, len(chunks), _CHUNKS_PER_CALL)
    )
    ids = [pa.array(model.encode(batch, num_threads=1), data_type) for batch in batches]
    return pa.chunked_array(ids, data_type).combine_chunks()


def build_frequent_chunk_table(
    docs: DataFrame, model: SentencePieceProcessor, max_bytes: int = MAX_CACHE_BYTES
) -> pa.Table:
    """Return ``chunk`` and ``ids`` for the most frequent repeated chunks, up to ``max_bytes``."""
    _validate_chunkable_model(model)
    configure_arrow_batch_size(docs.sparkSession)
    repeated_chunks = (
        docs.select(sanitised_text().alias("text"))
        .mapInArrow(_count_chunks, "chunk binary, count long")
        .groupBy("chunk")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") > 1)
        # Bucket counts on a log scale, so sizing the table collects at most 256 totals.
        .select("chunk", F.floor(4 * F.log2("count")).alias("grade"))
    )

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunks in batches:
            yield _encode_chunks(model, chunks)

    # Each entry stores the chunk's bytes, two offsets, and at most one id per byte plus one for
    # the marker.
    max_entry_bytes = 5 * F.octet_length("chunk").cast("long") + 16
    with scratch_folder(docs.sparkSession, "chunk-table") as scratch_dir:
        bucketed_chunks = stored(repeated_chunks, "chunks", scratch_dir)
        bucket_sizes = sorted(
            bucketed_chunks.groupBy("grade").agg(F.sum(max_entry_bytes)).collect(),
            reverse=True,
        )
        cumulative_sizes = accumulate(size for _, size in bucket_sizes)
        selected_buckets = [
            bucket
            for (bucket, _), total in zip(bucket_sizes, cumulative_sizes)
            if total <= max_bytes
        ]
        frequent_chunks = bucketed_chunks.where(F.col("grade").isin(selected_buckets))
        return frequent_chunks.select(
            "chunk", encode_udf("chunk").alias("ids")
        ).toArrow()


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial chunk counts, flushing whenever the buffer exceeds ``MAX_CACHE_BYTES``."""

    def merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
        by_chunk = pa.concat_tables(partial_counts).group_by("chunk", use_threads=False)
        sums = by_chunk.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        return sums.to_batches(_CHUNKS_PER_CALL)

    buffer = []
    for texts in rebatch_texts((batch["text"] for batch in batches), _BATCH_BYTES):
        unique_chunks, chunk_indices = _deduplicate_chunks(texts)
        counts = np.bincount(chunk_indices.values, minlength=len(unique_chunks))
        buffer.append(
            pa.table({"chunk": unique_chunks.cast(pa.binary()), "count": counts})
        )
        if sum(table.nbytes for table in buffer) > MAX_CACHE_BYTES:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _deduplicate_chunks(batch: pa.Array) -> tuple[pa.Array, Ragged]:
    texts = from_binary(batch)
    return dictionary_encode_words(texts, _find_chunks(texts))


def _find_chunks(texts: Ragged) -> WordSpans:
    """Split at the first space after each word, which the model restores as a leading marker.

    A space at the end of the text stays in the last chunk, since no later chunk would restore it.
    The model treats a literal marker as whitespace, so a space after one is not a split point.
    """
    data, non_empty = texts.values, texts.lengths > 0
    text_starts = texts.offsets[:-1][non_empty]
    text_ends = texts.offsets[1:][non_empty]
    is_split = data == SPACE
    is_split[1:] &= data[:-1] != SPACE
    first_byte, middle_byte, last_byte = WORD_BOUNDARY_MARKER.encode()
    is_split[3:] &= (
        (data[:-3] != first_byte)
        | (data[1:-2] != middle_byte)
        | (data[2:-1] != last_byte)
    )
    is_split[text_starts] = is_split[text_ends - 1] = False
    is_start = np.append(False, is_split)
    is_end = np.append(is_split, False)
    is_start[text_starts] = is_end[text_ends] = True
    chunk_starts = np.flatnonzero(is_start)
    return WordSpans(
        chunk_starts,
        np.flatnonzero(is_end),
        np.searchsorted(chunk_starts, texts.offsets),
    )


def _insert_special_id(ids: Ragged, positions: np.ndarray, special_id: int) -> Ragged:
    """Insert ``special_id`` once into each row of ``ids``, at the given flat ``positions``."""
    offsets = ids.offsets + np.arange(len(ids.offsets))
    return Ragged(np.insert(ids.values, positions, special_id), offsets)


def _decode_ids(model: SentencePieceProcessor, id_lists: pa.Array) -> pa.Array:
    def decode_row(ids: pa.ListScalar) -> str | None:
        return (
            model.decode(ids.values.drop_null().to_numpy().tolist())
            if ids.is_valid
            else None
        )

    return pa.array(map(decode_row, id_lists), pa.string())


def encode(
    docs: DataFrame,
    model_path: str,
    add_start: bool = False,
    add_end: bool = True,
    round_trip: bool = False,
    table_bytes: int = MAX_CACHE_BYTES,
) -> DataFrame:
    """Add ``ids``, identical to the sentencepiece library's encoding of the full, untruncated text.

    With ``round_trip``, the same pass also decodes the ids into a ``decoded`` column. Null text is
    encoded as an empty string, which yields only the requested start and end ids. Models that
    normalise text or have pieces spanning whitespace are rejected. The input is scanned twice,
    first by ``build_frequent_chunk_table``, whose result (at most ``table_bytes``) is shipped to
    every task.

    Duplicate rows are encoded independently, and empty input returns no rows. Other columns,
    including nulls, pass through unchanged unless an output column has the same name.
    """
    model = load_model(model_path)
    cache = ChunkCache(
        model, table_bytes, build_frequent_chunk_table(docs, model, table_bytes)
    )

    def encode_batch(texts: pa.Array) -> tuple:
        ids = cache.encode(texts)
        if add_start:
            ids = _insert_special_id(ids, ids.offsets[:-1], model.bos_id())
        if add_end:
            ids = _insert_special_id(ids, ids.offsets[1:], model.eos_id())
        id_lists = ids.as_lists()
        return (id_lists, _decode_ids(model, id_lists)) if round_trip else (id_lists,)

    result_schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return with_text_results(
        docs, result_schema, encode_batch, batch_bytes=_BATCH_BYTES
    )


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` column into ``decoded``, replacing any existing column of that name.

    A null list decodes to null and an empty list to an empty string. Null elements are skipped.
    An id outside the model's vocabulary raises an error.
    """
    model = load_model(model_path)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield _decode_ids(model, id_lists)

    return df.select(*columns_except(df, "decoded"), decode_udf("ids").alias("decoded"))
