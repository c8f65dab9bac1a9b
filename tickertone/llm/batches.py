"""Helpers for Python tasks: size-bounded Arrow batches and ragged arrays backed by NumPy.

A ragged array is a pair `(values, offsets)`, where row `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

import ctypes
import platform
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
SLICE_ROWS = 4096


def slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `max_bytes` in `column`. An oversized row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            max_rows = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = int(np.clip(max_rows, 1, SLICE_ROWS))
            yield batch.slice(start, num_rows)
            start += num_rows
    release_memory()


def release_memory() -> None:
    """Release freed memory to the OS, since a reused worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def enumerate_rows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's row index and position within that row, given the row lengths."""
    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    return row_idx, np.arange(len(row_idx)) - lengths_to_offsets(lengths)[row_idx]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def from_binary(column: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to a ragged array of `dtype`. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to a binary column without copying the values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list(column: pa.Array) -> list:
    """Convert a string or binary column to a list, several times faster than `to_pylist`."""
    return column.to_numpy(zero_copy_only=False).tolist()


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of overlapping byte pairs as little-endian 16-bit integers."""
    return np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=1)


def hash_rows(column: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value in a string or binary column, which must have no nulls."""
    values = to_list(column.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace into a ragged array of dictionary-encoded words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    words = parts.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty).dictionary_encode(),
        lengths_to_offsets(non_empty)[parts.offsets.to_numpy()],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
