"""Word shingle sets as sorted arrays of 64-bit hashes, and their bitmap signatures."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightpulse.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mark_group_starts,
    sliding_uint64,
    from_binary,
    mix64,
    lengths_to_offsets,
    ranges,
)
from flightpulse.llm.words import WHITE_SPACE, WordSpans, find_words

# Minimum bitmap bits per shingle. The width is rounded up to a power-of-two number of 64-bit words.
BITS_PER_SHINGLE = 2

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def shingle_sets(batch: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's distinct shingle hashes in ascending order.

    A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
    """
    texts = from_binary(pc.ascii_lower(batch))
    words = find_words(texts, WHITE_SPACE)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that a short text still fills one shingle.
    starts = lengths_to_offsets(word_counts + shingle_words)
    padded_word_hashes = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded_word_hashes[ranges(starts[:-1], word_counts)] = _hash_words(
        texts.values, words
    )
    hashes = np.zeros(starts[-1], np.uint64)
    for word_offset in range(shingle_words):
        hashes *= GOLDEN_GAMMA
        hashes += padded_word_hashes[word_offset:][: len(hashes)]

    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingles = Ragged(
        mix64(hashes[ranges(starts[:-1], shingle_counts)]),
        lengths_to_offsets(shingle_counts),
    )
    for row in shingles.rows():
        row.sort()
    return shingles.where(mark_group_starts(shingles.values, shingles.row_numbers()))


def _hash_words(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Hash each word by summing its 8-byte block hashes, each salted with the remaining length."""
    block_counts = (words.ends - words.starts + 7) // 8
    offsets = lengths_to_offsets(block_counts)
    block_starts = np.repeat(
        words.starts - 8 * offsets[:-1], block_counts
    ) + 8 * np.arange(offsets[-1])
    remaining_bytes = np.repeat(words.ends, block_counts) - block_starts
    blocks = sliding_uint64(data)[block_starts] & _LOW_BYTE_MASKS.take(
        remaining_bytes, mode="clip"
    )
    return np.add.reduceat(
        mix64(blocks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA), offsets[:-1]
    )


def build_bitmap_signatures(shingles: Ragged) -> Ragged:
    """Build an XOR bitmap for each shingle set, following Sandes et al., "Bitmap Filter" (2020).

    Each shingle flips one bit, so the Hamming distance between two bitmaps is at most the size of
    the symmetric difference of their sets.
    """
    min_widths = np.maximum(shingles.lengths * BITS_PER_SHINGLE / 64, 1)
    widths = 1 << np.ceil(np.log2(min_widths)).astype(np.int64)
    offsets = lengths_to_offsets(widths)
    row_indices = shingles.row_numbers()
    word_indices = offsets[row_indices] + (
        (shingles.values >> 6).view(np.int64) & widths[row_indices] - 1
    )
    bitmaps = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (shingles.values & 63))
    return Ragged(bitmaps, offsets)


def compute_overlap_upper_bounds(
    signatures: list[np.ndarray], sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the intersection size of each pair of ``left`` and ``right`` sets.

    Wider bitmaps are XOR-folded to the narrowest width, which is equivalent to building them at
    that width.
    """
    width = min(map(len, signatures))
    folded = np.array(
        [
            np.bitwise_xor.reduce(signature.reshape(-1, width))
            for signature in signatures
        ]
    )
    right_bitmaps = folded[right]
    hamming_distances = [
        np.bitwise_count(bitmap ^ right_bitmaps).sum(1, dtype=np.int64)
        for bitmap in folded[left]
    ]
    left_sizes = sizes[left, None]
    right_sizes = sizes[right]
    return np.minimum(
        (left_sizes + right_sizes - np.array(hamming_distances)) // 2,
        np.minimum(left_sizes, right_sizes),
    )


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the elements common to two sorted, deduplicated arrays."""
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
