"""Exact substring deduplication by merging Burrows-Wheeler transforms (BWTs).

No global index is built. Instead, the corpus is partitioned so that identical windows are always
compared (see ``fragments`` for the terminology):

1. Count the anchors. Fragments with a unique anchor cannot contain a repeat and are filtered out.
2. Shuffle the remaining fragments by anchor. Each task builds BWTs in shards, merges them by
   interleave refinement, and derives the repeated intervals from the common prefixes.
3. Salt frequent anchors to spread their fragments across tasks. Each salt bucket also emits a
   128-bit digest per distinct window, which detects repeats across buckets.
4. Join the repeated ranges back to their documents and remove them from the text.

A task's shuffle output depends on how its rows are batched. Rows are therefore fully sorted first,
so that the output is deterministic when a task is retried after an executor is lost.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from flightpulse.llm.arrays import (
    Ragged,
    slice_by_weight,
    from_binary,
    mix64,
    lengths_to_offsets,
    ranges,
    rebatch_by_group,
)
from flightpulse.llm.fragments import MIN_WINDOW_BYTES, compare_windows, find_fragments
from flightpulse.llm.frames import (
    BATCH_BYTES,
    columns_except,
    stored,
    slice_texts,
    with_text_results,
)

MIN_REPEAT_BYTES = 200

# Anchors with more fragments than this are salted to spread them across tasks.
GROUP_FRAGMENTS = 2048

# Approximate number of fragments per merge, chosen so that their symbols fit in 16 bits.
_MERGE_FRAGMENTS = 3000

# ``key`` is a hash of id and text, used as the join key. With ``doc_id`` it identifies a document.
_LOCATION_SCHEMA = "key long, doc_id long, start int"
_FRAGMENT_SCHEMA = f"group long, is_split boolean, anchor_offset int, bytes binary, places array<struct<{_LOCATION_SCHEMA}>>"
_RANGE_SCHEMA = f"{_LOCATION_SCHEMA}, end int, digest binary"
_RESULT_SCHEMA = (
    "n_bytes long, n_removed long, spans array<struct<start int, end int>>, kept binary"
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    whole_characters: bool = False,
    group_fragments: int = GROUP_FRAGMENTS,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Adds ``n_bytes`` (the UTF-8 length), ``n_removed``, ``spans`` (the maximal removed ranges as
    zero-based, end-exclusive byte offsets) and ``kept`` (the remaining bytes). All occurrences are
    removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries. With ``whole_characters``, spans are shrunk to character boundaries so that
    ``kept`` is valid UTF-8.

    Null texts are treated as empty, and long texts are not truncated. Duplicate rows count as
    repeats of each other, and rows with null or duplicate ids are each processed on their own text.
    Empty input returns no rows. Other columns are passed through unless an output column has the
    same name.
    """
    if min_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW_BYTES}")
    docs = docs.select(*columns_except(docs, "n_bytes", "n_removed", "spans", "kept"))
    aliases = [f"column_{index}" for index in range(len(docs.columns))]
    keyed_df = docs.select(F.xxhash64("doc_id", "text"), "*").toDF("key", *aliases)
    column_names = [name.lower() for name in docs.columns]
    id_col = aliases[column_names.index("doc_id")]
    text_col = aliases[column_names.index("text")]

    anchors_df = _find_shared_anchors(
        keyed_df.select("key", text_col), text_col, min_bytes, group_fragments
    )
    extract = partial(
        _extract_fragments, doc_id=id_col, text=text_col, window=min_bytes
    )
    # Both joins use all of ``keyed_df``, so that Spark shuffles the documents only once.
    fragments_df = (
        keyed_df.join(anchors_df, "key")
        .sortWithinPartitions("key")
        .mapInArrow(extract, _FRAGMENT_SCHEMA)
    )
    ranges_df = _repeated_ranges(fragments_df, min_bytes)
    doc_ranges = F.filter(
        "ranges", lambda byte_range: byte_range.doc_id.eqNullSafe(F.col(id_col))
    )
    result_cols = _remove_byte_ranges(
        F.col(text_col).cast("binary"), doc_ranges, whole_characters
    )
    return keyed_df.join(ranges_df, "key", "left").select(
        *(F.col(column).alias(name) for column, name in zip(aliases, docs.columns)),
        result_cols,
    )


def _find_shared_anchors(
    keyed_df: DataFrame, text: str, window: int, group_fragments: int
) -> DataFrame:
    """Return each key's non-unique ``anchors``, with the number of salt buckets in ``parts``."""

    def extract_anchors(batch: pa.Array) -> tuple:
        fragments = find_fragments(from_binary(batch), window)
        offsets = np.searchsorted(fragments.rows, np.arange(len(batch) + 1))
        return (Ragged(fragments.anchors, offsets).as_lists(),)

    anchors_df = with_text_results(
        keyed_df, "anchors array<long>", extract_anchors, F.col(text).cast("binary")
    ).select("key", F.explode("anchors").alias("anchor"))
    counts_df = anchors_df.groupBy("anchor").count().where(F.col("count") > 1)
    num_buckets = F.ceil(F.col("count") / group_fragments).cast("int")
    # Materialise first: Spark splits a skewed join only if neither side is directly an aggregation.
    shared_df = stored(
        counts_df.select("anchor", num_buckets.alias("parts")), "shared-anchors"
    )
    return (
        anchors_df.join(shared_df, "anchor")
        .groupBy("key")
        .agg(F.collect_set(F.struct("anchor", "parts")).alias("anchors"))
    )


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], doc_id: str, text: str, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield fragments with shared anchors, deduplicated per batch, with all their locations."""
    for docs in (batch[part] for batch in batches for part in slice_texts(batch[text])):
        texts = from_binary(docs[text])
        shared_anchors = docs["anchors"].flatten()
        fragments = find_fragments(texts, window)
        anchor_indices = pc.index_in(fragments.anchors, shared_anchors.field("anchor"))
        bucket_counts = (
            shared_anchors.field("parts").take(anchor_indices).fill_null(0).to_numpy()
        )
        candidates = np.flatnonzero(bucket_counts)
        for indices in (
            candidates[part]
            for part in slice_by_weight(fragments.lengths[candidates], BATCH_BYTES)
        ):
            rows, starts, lengths, anchor_offsets, anchors = (
                column[indices] for column in fragments
            )
            content = texts.values[ranges(texts.offsets[rows] + starts, lengths)]
            distinct, occurrences = _group_by_content(
                Ragged(content, lengths_to_offsets(lengths)).as_binary()
            )
            keys = docs["key"].take(rows)
            ids = docs[doc_id].take(rows).cast(pa.int64())
            locations = pa.StructArray.from_arrays(
                [keys, ids, starts.astype(np.int32)], ["key", "doc_id", "start"]
            ).take(occurrences.values)
            first_indices = occurrences.values[occurrences.offsets[:-1]]
            salt = mix64(
                (keys.to_numpy() + starts)[first_indices].view(np.uint64)
            ).view(np.int64)
            num_buckets = bucket_counts[indices[first_indices]]
            yield pa.record_batch(
                {
                    "group": anchors[first_indices] + salt % num_buckets,
                    "is_split": num_buckets > 1,
                    "anchor_offset": anchor_offsets[first_indices].astype(np.int32),
                    "bytes": distinct.cast(pa.binary()),
                    "places": Ragged(locations, occurrences.offsets).as_lists(),
                }
            )


def _group_by_content(fragments: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the distinct fragments in order of first occurrence, and the row indices of each."""
    encoded = fragments.dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_indices = Ragged(
        np.argsort(codes, kind="stable"), lengths_to_offsets(np.bincount(codes))
    )
    return encoded.dictionary, row_indices


def _repeated_ranges(fragments: DataFrame, window: int) -> DataFrame:
    """Return each key's byte ``ranges`` covered by repeated windows. Ranges may overlap.

    Duplicate rows share a key and produce the same ranges, so only distinct ranges are collected.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "group", _MERGE_FRAGMENTS):
            yield from _find_repeated_ranges(batch, window)

    sorted_df = fragments.repartition("group").sortWithinPartitions(
        "group", F.col("places")[0]
    )
    candidates_df = sorted_df.mapInArrow(search_partition, _RANGE_SCHEMA)
    is_confirmed = F.col("digest").isNull()
    # A digest has at most one row per salt bucket. Confirmed ranges just pass through the window,
    # partitioned by key to avoid skew on the null digest.
    bucket_count = F.count("*").over(
        Window.partitionBy("digest", F.when(is_confirmed, F.col("key")))
    )
    return (
        candidates_df.withColumn("is_repeated", is_confirmed | (bucket_count > 1))
        .where("is_repeated")
        .groupBy("key")
        .agg(F.collect_set(F.struct("doc_id", "start", "end")).alias("ranges"))
    )


def _find_repeated_ranges(
    batch: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated ranges for a batch of complete groups, then window digests for salted ones."""
    encoded = batch["bytes"].dictionary_encode()
    distinct = from_binary(encoded.dictionary)
    locations = batch["places"].flatten()
    rows = np.repeat(np.arange(len(batch)), batch["places"].value_lengths())
    codes = encoded.indices.to_numpy()[rows]
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    anchor_offsets = batch["anchor_offset"].to_numpy()[rows[first_indices]]
    is_repeated, is_first = compare_windows(distinct, anchor_offsets, counts, window)

    def build_range_batch(
        indices: np.ndarray,
        first_starts: np.ndarray,
        last_starts: np.ndarray,
        digests: pa.Array,
    ):
        shift = (
            locations.field("start").to_numpy()[indices]
            - distinct.offsets[codes[indices]]
        )
        return pa.record_batch(
            {
                "key": locations.field("key").take(indices),
                "doc_id": locations.field("doc_id").take(indices),
                "start": (shift + first_starts).astype(np.int32),
                "end": (shift + last_starts + window).astype(np.int32),
                "digest": digests,
            }
        )

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    run_offsets = np.searchsorted(run_starts, distinct.offsets)
    run_counts = np.diff(run_offsets)[codes]
    runs = ranges(run_offsets[codes], run_counts)
    indices = np.repeat(np.arange(len(locations)), run_counts)
    yield build_range_batch(
        indices,
        run_starts[runs],
        run_ends[runs] - 1,
        pa.nulls(len(indices), pa.binary()),
    )

    is_split = batch["is_split"].to_numpy(zero_copy_only=False)[rows[first_indices]]
    starts = np.flatnonzero(is_first & np.repeat(is_split, distinct.lengths))
    content = distinct.values.tobytes()
    digests = [
        xxhash.xxh3_128_digest(content[start : start + window])
        for start in starts.tolist()
    ]
    indices = first_indices[np.searchsorted(distinct.offsets, starts, "right") - 1]
    yield build_range_batch(indices, starts, starts, pa.array(digests, pa.binary()))


def _remove_byte_ranges(
    content: Column, byte_ranges: Column, whole_characters: bool
) -> Column:
    """Remove ``byte_ranges`` from ``content`` and return the result columns."""

    def remove_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple:
        spans = _merge_ranges(starts, ends)
        if whole_characters:
            spans = [_align_to_char_boundaries(text, *span) for span in spans]
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        remaining = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        return len(text), len(text) - len(remaining), spans, remaining

    schema = StructType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def remove_ranges_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, range_lists in batches:
            for part in slice_texts(texts):
                part_ranges = range_lists[part]
                offsets = lengths_to_offsets(
                    part_ranges.value_lengths().fill_null(0).to_numpy()
                )
                starts, ends = (
                    Ragged(
                        part_ranges.flatten().field(bound).to_numpy(), offsets
                    ).rows()
                    for bound in ("start", "end")
                )
                results = map(
                    remove_ranges, texts[part].fill_null(b"").to_pylist(), starts, ends
                )
                yield pa.array(results, arrow_type)

    return F.inline(F.array(remove_ranges_udf(content, byte_ranges)))


def _merge_ranges(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges. A merged range ends once no input range is open."""
    if not len(starts):
        return []
    starts, ends = np.sort(starts), np.sort(ends)
    is_run_start = np.append(True, starts[1:] > ends[:-1])
    return list(
        zip(starts[is_run_start].tolist(), ends[np.roll(is_run_start, -1)].tolist())
    )


def _align_to_char_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    def is_continuation_byte(offset: int) -> bool:
        return offset < len(text) and text[offset] & 0xC0 == 0x80

    while start < end and is_continuation_byte(start):
        start += 1
    while start < end and is_continuation_byte(end):
        end -= 1
    return start, end
