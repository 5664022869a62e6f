"""NumPy helpers for ragged arrays: many short sequences stored as flat values plus offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the sequence that contains it."""
    return np.arange(len(offsets) - 1).repeat(np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length pair."""
    shifts = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def find_runs_from_changes(
    change_mask: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return run starts and lengths for ``size`` elements, given a mask of unequal neighbours."""
    is_boundary = np.ones(size + 1, bool)
    is_boundary[1:-1] = change_mask
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal values."""
    return find_runs_from_changes(values[1:] != values[:-1], len(values))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty one."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers.

    Uses a much faster plain sort when each key and its index can be packed into one int64.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return keys.argsort(kind="stable")
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def chunk_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of consecutive sequences with at most ``max_elements`` elements in total.

    A sequence that exceeds the limit gets its own slice.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(list_array: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array."""
    return list_array.flatten(), lengths_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )
