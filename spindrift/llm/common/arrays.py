"""NumPy helpers for ragged arrays: variable-length values stored contiguously in a flat array."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each value, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the value that each flattened element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def get_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    return np.append(np.flatnonzero(mark_run_starts(*columns)), len(columns[0]))


def get_positions_in_runs(*columns: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of equal rows."""
    indices = np.arange(len(columns[0]))
    return indices - np.maximum.accumulate(
        np.where(mark_run_starts(*columns), indices, 0)
    )


def invert_permutation(permutation: np.ndarray) -> np.ndarray:
    """Return the inverse of a permutation."""
    inverse = np.empty(len(permutation), np.int64)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat array and its offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_list_array(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the elements and offsets of a numeric list array, treating nulls as empty."""
    lengths = np.asarray(pc.fill_null(pc.list_value_length(values), 0))
    return np.asarray(pc.list_flatten(values)), lengths_to_offsets(lengths)


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from a flat array and its offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def split_batches_by_keys(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Split sorted record batches wherever any key column changes."""
    for batch in batches:
        offsets = get_run_offsets(*(np.asarray(batch[key]) for key in keys)).tolist()
        yield from (batch[start:end] for start, end in zip(offsets, offsets[1:]))


def iter_slices_by_bytes(values: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a string or binary array into slices of about target_bytes, or one oversized value."""
    starts = lengths_to_offsets(np.asarray(pc.fill_null(pc.binary_length(values), 0)))[
        :-1
    ]
    offsets = get_run_offsets(starts // target_bytes).tolist()
    return map(slice, offsets, offsets[1:])
