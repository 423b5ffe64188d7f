"""NumPy and Arrow array utilities used on executors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mix with full avalanche."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up values in a sorted array, returning a membership mask and the indices of matches."""
    if not len(sorted_array):
        return np.zeros(len(values), bool), np.zeros(0, np.int64)
    indices = np.searchsorted(sorted_array, values)
    found = sorted_array.take(indices, mode="clip") == values
    return found, indices[found]


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return an Arrow list column's flat values and list lengths, treating null lists as empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()


def numpy_to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list column with one row per NumPy array. Requires at least one array."""
    offsets = lengths_to_offsets([len(array) for array in arrays])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.concatenate(arrays)
    )


def arrow_to_list_array(arrays: Sequence[pa.Array]) -> pa.ListArray:
    """Build an Arrow list column with one row per Arrow array. Requires at least one array."""
    offsets = lengths_to_offsets([len(array) for array in arrays])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.concat_arrays(arrays)
    )
