"""Split texts into fragments that co-locate identical windows, and detect duplicate windows.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* is its
minimizer: the seed (a shorter substring) with the smallest hash. Identical windows have the same
anchor at the same offset. A *fragment* is a run of consecutive windows that share one occurrence
of an anchor, so each window of a text belongs to exactly one fragment.
"""

from typing import NamedTuple

import numpy as np

from flightpulse.llm import bwt
from flightpulse.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mark_group_starts,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    ranges,
)

MIN_WINDOW_BYTES = 16

# Long enough that seeds rarely match by chance, and short enough for many windows to share one.
SEED_BYTES = 40

NUM_SHARDS = 4

# Anchors are computed in chunks that fit in the CPU cache.
_WINDOWS_PER_CHUNK = 2**15


class Fragments(NamedTuple):
    """Parallel arrays of each fragment's source row, byte range, anchor offset and anchor hash."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchor_offsets: np.ndarray
    anchors: np.ndarray


def find_fragments(texts: Ragged, window: int) -> Fragments:
    """Return the fragments of a batch of texts, in order. Texts shorter than a window have none."""
    words = sliding_uint64(texts.values)
    seed_words = min(SEED_BYTES, window // 2) // 8
    run_starts, anchor_positions = _find_anchor_changes(words, window, seed_words)

    eligible_rows = np.flatnonzero(texts.lengths >= window)
    text_start = texts.offsets[eligible_rows]
    text_end = texts.offsets[eligible_rows + 1] - window + 1
    first_run = np.searchsorted(run_starts, text_start, "right") - 1
    run_counts = np.searchsorted(run_starts, text_end) - first_run
    runs = ranges(first_run, run_counts)
    starts = np.maximum(run_starts[runs], np.repeat(text_start, run_counts))
    ends = np.minimum(
        np.append(run_starts, len(words))[runs + 1], np.repeat(text_end, run_counts)
    )

    anchor_hashes = np.zeros(len(runs), np.uint64)
    for word_idx in range(seed_words):
        anchor_hashes = mix64(
            anchor_hashes + GOLDEN_GAMMA + words[anchor_positions[runs] + 8 * word_idx]
        )
    return Fragments(
        np.repeat(eligible_rows, run_counts),
        starts - np.repeat(text_start, run_counts),
        ends - starts + window - 1,
        anchor_positions[runs] - starts,
        anchor_hashes.view(np.int64),
    )


def _find_anchor_changes(words: np.ndarray, window: int, seed_words: int):
    """Return the start and anchor position of each run of windows that share an anchor."""
    seeds_per_window = window - 8 * seed_words + 1
    position_mask = np.uint64(
        2 ** (_WINDOWS_PER_CHUNK + seeds_per_window).bit_length() - 1
    )
    run_starts = [np.zeros(0, np.int64)]
    positions = [np.zeros(0, np.int64)]
    for chunk_start in range(0, len(words) - window + 1, _WINDOWS_PER_CHUNK):
        chunk = (
            words[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1]
            * GOLDEN_GAMMA
        )
        chunk ^= chunk >> 32
        seed_hashes = np.zeros(len(chunk) - 8 * seed_words + 1, np.uint64)
        for word_idx in range(seed_words):
            seed_hashes += chunk[8 * word_idx :][: len(seed_hashes)]
            seed_hashes *= GOLDEN_GAMMA
        # Pack the position into the low bits so the minimum also gives the argmin (first on ties).
        seed_hashes = seed_hashes & ~position_mask | np.arange(
            len(seed_hashes), dtype=np.uint64
        )
        min_hashes = _sliding_minimum(seed_hashes, seeds_per_window)
        changes = np.flatnonzero(mark_group_starts(min_hashes))
        run_starts.append(chunk_start + changes)
        positions.append(
            chunk_start + (min_hashes[changes] & position_mask).astype(np.int64)
        )
    run_starts = np.concatenate(run_starts)
    positions = np.concatenate(positions)
    return (
        run_starts[mark_group_starts(positions)],
        positions[mark_group_starts(positions)],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def compare_windows(
    fragments: Ragged, anchor_offsets: np.ndarray, copy_counts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two byte masks: the starts of duplicate windows, and the starts of first occurrences.

    Fragments are distinct, and each represents ``copy_counts`` occurrences. Identical windows are
    aligned the same way around their anchors, so fragments are encoded as anchor-aligned symbols
    of up to eight bytes, and only suffixes at symbol boundaries are needed. A window then consists
    of a core of whole symbols, which the merged BWT groups into intervals, plus one symbol's worth
    of bytes split across its two edges.
    """
    width = max(size for size in range(1, 9) if window % size == 0)
    core_length = window // width - 1
    symbols, collection, byte_positions = _encode_symbols(
        fragments, -anchor_offsets % width, width
    )

    remaining_bytes = np.repeat(fragments.offsets[1:], fragments.lengths) - np.arange(
        len(byte_positions)
    )
    occurrences = np.zeros(len(symbols) * width, np.int32)
    occurrences[byte_positions] = np.repeat(copy_counts, fragments.lengths) * (
        remaining_bytes >= window
    )
    is_duplicate = occurrences > 1
    is_first = occurrences > 0

    core_starts, intervals = _find_repeated_intervals(collection, core_length)
    for leading_bytes in range(width):
        is_window = occurrences[core_starts * width - leading_bytes] > 0
        positions = core_starts[is_window]
        interval_ids = intervals[is_window]
        trailing_mask = np.uint64(256 ** (width - leading_bytes) - 1)
        edges = (
            symbols[positions - 1] & ~trailing_mask
            | symbols[positions + core_length] & trailing_mask
        )
        order = np.lexsort((edges, interval_ids))
        starts = positions[order] * width - leading_bytes
        is_new_group = mark_group_starts(interval_ids[order], edges[order])
        is_duplicate[starts[~(is_new_group & np.roll(is_new_group, -1))]] = True
        is_first[starts[~is_new_group]] = False
    return is_duplicate[byte_positions], is_first[byte_positions]


def _encode_symbols(fragments: Ragged, padding: np.ndarray, width: int):
    """Return the packed symbols, the collection of their ranks, and each byte's padded position."""
    offsets = lengths_to_offsets(-(-(padding + fragments.lengths) // width) + 1)
    byte_positions = ranges(offsets[:-1] * width + padding, fragments.lengths)
    padded = np.zeros(offsets[-1] * width, np.uint8)
    padded[byte_positions] = fragments.values
    symbols = sliding_uint64(padded)[::width] & np.uint64(256**width - 1)
    alphabet, ranks = np.unique(symbols, return_inverse=True)
    ranks = (ranks + 1).astype(np.min_scalar_type(len(alphabet)))
    ranks[offsets[1:] - 1] = bwt.END_SYMBOL
    return symbols, Ragged(ranks, offsets), byte_positions


def _find_repeated_intervals(
    collection: Ragged, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes whose first ``length`` symbols are not unique, and their interval ids.

    Strings are assigned to shards round-robin, so adjacent strings, which share an anchor, go to
    different shards. Each shard's sort therefore sees few long common prefixes, and the merge
    detects them instead.
    """
    shard_ids = collection.row_numbers() % NUM_SHARDS
    transforms, suffixes = [], []
    for shard_id in range(NUM_SHARDS):
        positions = np.flatnonzero(shard_ids == shard_id)
        shard_bwt, suffix_array = bwt.transform(collection.values[positions])
        transforms.append(shard_bwt)
        suffixes.append(positions[suffix_array])
    interleave, lcp = bwt.merge(transforms, length)
    matches_previous = lcp == length
    is_repeated = matches_previous | np.roll(matches_previous, -1)
    return (
        np.concatenate(suffixes)[interleave[is_repeated]],
        np.cumsum(~matches_previous)[is_repeated],
    )
