"""NumPy and Arrow helpers for processing bounded-size batches within a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


class Ragged(NamedTuple):
    """A ragged array in a flat buffer, where row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sums_of(self, lookup_table: np.ndarray) -> np.ndarray:
        """Return, for each row, the sum of the ``lookup_table`` entries indexed by its values."""
        sums = np.zeros(len(self.offsets) - 1, lookup_table.dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            lookup_table.take(self.values), self.offsets[:-1][non_empty]
        )
        return sums

    def where(self, mask: np.ndarray) -> "Ragged":
        dropped_before = np.searchsorted(np.flatnonzero(~mask), self.offsets)
        return Ragged(self.values[mask], self.offsets - dropped_before)

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_binary(self) -> pa.Array:
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.Array, dtype=np.uint8) -> Ragged:
    """Read a string or binary column's bytes as ragged ``dtype`` rows. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return Ragged(values, (offsets - offsets[0]) // values.itemsize)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_group_start = np.zeros(len(columns[0]), bool)
    is_group_start[:1] = True
    for column in columns:
        is_group_start[1:] |= column[1:] != column[:-1]
    return is_group_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``.

    An item that exceeds the limit gets its own slice.
    """
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, end)
        start = end


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` into batches of up to ``max_rows``, keeping groups intact.

    A larger group is emitted as its own batch, so the caller must bound the group size.
    """
    pending_batches = []
    for batch in filter(len, batches):
        pending_batches.append(batch)
        if batch[key][-1] == pending_batches[0][key][0]:
            continue
        batch = pa.concat_batches(pending_batches)
        group_starts = np.flatnonzero(mark_group_starts(batch[key].to_numpy()))
        for group_slice in slice_by_weight(np.diff(group_starts), max_rows):
            yield batch[
                group_starts[group_slice.start] : group_starts[group_slice.stop]
            ]
        pending_batches = [batch[group_starts[-1] :]]
    if pending_batches:
        yield pa.concat_batches(pending_batches)
