"""Burrows-Wheeler transforms (BWT) of string collections, merged by interleave refinement.

The merge follows Holt and McMillan, "Merging of Multi-String BWTs with Applications" (2014). As in
Egidi and Manzini, "Lightweight BWT and LCP Merging via the Gap Algorithm" (2017), the pass that
first separates two adjacent rows gives the length of their longest common prefix (LCP).

A collection is an array of positive symbols in which a zero terminates each string. Terminators
are treated as distinct and sort in string order, so a common prefix never extends past one.
"""

import numpy as np

from flightpulse.llm.arrays import mark_group_starts, lengths_to_offsets, ranges

END_SYMBOL = 0


def transform(collection: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the BWT and suffix array of one shard by prefix doubling."""
    is_end = collection == END_SYMBOL
    rank = np.where(
        is_end, np.cumsum(is_end), collection.astype(np.int64) + is_end.sum()
    )
    prefix_length = 1
    while True:
        rank_pairs = rank << 32
        rank_pairs[:-prefix_length] |= rank[prefix_length:]
        suffix_array = np.argsort(rank_pairs)
        is_group_start = mark_group_starts(rank_pairs[suffix_array])
        if is_group_start.all():
            return collection[suffix_array - 1], suffix_array
        rank[suffix_array] = np.cumsum(is_group_start)
        prefix_length *= 2


def merge(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the shards' rows so that they are sorted by their first ``depth`` symbols.

    Only the transforms are read; suffixes are never compared directly. Returns the interleave, as
    indices into the concatenated transforms, and each row's LCP with the previous row, capped at
    ``depth``.
    """
    symbols = np.concatenate(transforms)
    shard_starts = lengths_to_offsets([len(shard) for shard in transforms])[:-1]
    end_rows = ranges(
        shard_starts, [np.count_nonzero(shard == END_SYMBOL) for shard in transforms]
    )
    lf_mapping = np.concatenate(
        [
            start + _compute_lf_mapping(shard)
            for start, shard in zip(shard_starts, transforms)
        ]
    )
    first_symbol_differs = mark_group_starts(np.sort(symbols))
    first_symbol_differs[: len(end_rows)] = True

    interleave = np.arange(len(symbols))
    block_ids, lcp = np.zeros((2, len(symbols)), np.int32)
    for _ in range(depth):
        order = np.argsort(symbols.take(interleave), kind="stable")
        interleave = lf_mapping.take(interleave.take(order))
        interleave[: len(end_rows)] = end_rows
        is_block_start = first_symbol_differs | mark_group_starts(block_ids.take(order))
        if is_block_start.all():
            break
        lcp += ~is_block_start
        block_ids = np.cumsum(is_block_start, dtype=np.int32)
    return interleave, lcp


def _compute_lf_mapping(shard: np.ndarray) -> np.ndarray:
    """Map each BWT row to the row of the suffix that starts one symbol earlier."""
    lf_mapping = np.empty(len(shard), np.int64)
    lf_mapping[np.argsort(shard, kind="stable")] = np.arange(len(shard))
    return lf_mapping
