"""Per-tile processing for the Jaccard join. A tile holds one or two bounded blocks of documents."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from flightpulse.llm.arrays import mark_group_starts, from_binary, rebatch_by_group
from flightpulse.llm.shingles import (
    build_bitmap_signatures,
    intersection_size,
    compute_overlap_upper_bounds,
)

# Bit flags for a document's join side. Documents in a single-block tile are on both sides.
LEFT, RIGHT, BOTH = 1, 2, 3

_BATCH_ROWS = 1024


def meets_jaccard_threshold(overlap, left_size, right_size, similarity: Fraction):
    return (
        overlap * similarity.denominator
        >= (left_size + right_size - overlap) * similarity.numerator
    )


def _iter_candidate_pairs(
    tiles: pa.RecordBatch,
    signatures: list[np.ndarray],
    sizes: np.ndarray,
    similarity: Fraction,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's left and right row indices, and a mask of pairs passing the bitmap filter.

    Pairs with the same ``label`` are already in one connected component and are excluded.
    """
    sides = tiles["side"].to_numpy()
    labels = tiles["label"].to_numpy()
    tile_starts = np.flatnonzero(mark_group_starts(tiles["tile"].to_numpy()))
    for start, end in pairwise([*tile_starts.tolist(), len(tiles)]):
        left, right = (
            np.flatnonzero(sides[start:end] & side) for side in (LEFT, RIGHT)
        )
        if len(left) and len(right):
            set_sizes = sizes[start:end]
            overlap_bounds = compute_overlap_upper_bounds(
                signatures[start:end], set_sizes, left, right
            )
            candidate_mask = meets_jaccard_threshold(
                overlap_bounds, set_sizes[left, None], set_sizes[right], similarity
            )
            candidate_mask &= labels[start + left, None] != labels[start + right]
            if sides[start] == BOTH:
                candidate_mask &= left[:, None] < right
            yield start + left, start + right, candidate_mask


def screen(
    batches: Iterator[pa.RecordBatch], similarity: Fraction
) -> Iterator[pa.RecordBatch]:
    """Keep the rows that may have a match in their tile, based on ``size`` and ``bitmap``."""
    for tiles in rebatch_by_group(batches, "tile", _BATCH_ROWS):
        signatures = from_binary(tiles["bitmap"], np.uint64).rows()
        sizes = tiles["size"].to_numpy()
        has_candidate = np.zeros(len(tiles), bool)
        for left, right, candidate_mask in _iter_candidate_pairs(
            tiles, signatures, sizes, similarity
        ):
            has_candidate[left] |= candidate_mask.any(axis=1)
            has_candidate[right] |= candidate_mask.any(axis=0)
        yield tiles.select(["tile", "side", "doc_id", "label"]).filter(has_candidate)


def link(
    batches: Iterator[pa.RecordBatch], similarity: Fraction
) -> Iterator[pa.RecordBatch]:
    """Compare rows by ``shingles`` and yield a spanning forest of each tile's similar pairs.

    A pair is only intersected if its rows are still in different connected components, so each
    tile produces fewer edges than it has rows.
    """
    for tiles in rebatch_by_group(batches, "tile", _BATCH_ROWS):
        shingles = from_binary(tiles["shingles"], np.uint64)
        shingle_rows = shingles.rows()
        sizes = shingles.lengths
        edges = []
        labels = tiles["label"].to_numpy().copy()
        signatures = build_bitmap_signatures(shingles).rows()
        for left, right, candidate_mask in _iter_candidate_pairs(
            tiles, signatures, sizes, similarity
        ):
            tile_labels = labels[min(left[0], right[0]) : max(left[-1], right[-1]) + 1]
            for left_row, is_candidate in zip(left, candidate_mask):
                for right_row in right[
                    is_candidate & (labels[right] != labels[left_row])
                ]:
                    if labels[right_row] == labels[left_row]:
                        continue
                    overlap = intersection_size(
                        shingle_rows[left_row], shingle_rows[right_row]
                    )
                    if meets_jaccard_threshold(
                        overlap, sizes[left_row], sizes[right_row], similarity
                    ):
                        tile_labels[tile_labels == labels[left_row]] = labels[right_row]
                        edges.append((left_row, right_row))
        endpoints = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch(
            [tiles["doc_id"].take(indices) for indices in endpoints],
            ["doc_id", "other_id"],
        )
