"""NumPy helpers for hashing and for ragged arrays, which are stored as flat values plus per-row lengths."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so that any subset of bits can serve as a hash."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes, sorting is many times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def find(sorted_values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for `keys`, returning a mask of the keys found and their indices in `sorted_values`."""
    if not len(sorted_values):
        return np.zeros(len(keys), bool), np.zeros(0, np.intp)
    indices = sorted_values.searchsorted(keys)
    found = sorted_values.take(indices, mode="clip") == keys
    return found, indices[found]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat values, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate each row's `range(start, start + length)`. A start of 0 gives each value's index within its row."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the rows of a matrix by group ID."""
    return np.stack(
        [np.bincount(group_ids, column, n_groups) for column in values.T],
        axis=1,
        dtype=float,
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def as_blobs(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Serialize a ragged array to an Arrow binary array, which Spark transfers without per-element overhead."""
    values = np.ascontiguousarray(values)
    offsets = (lengths_to_offsets(lengths) * values[:1].nbytes).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def from_blobs(blobs: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize the output of `as_blobs` into a flat array."""
    return np.frombuffer(b"".join(blobs.to_numpy(zero_copy_only=False)), dtype)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
