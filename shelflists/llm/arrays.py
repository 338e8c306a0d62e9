"""Executor-side array helpers. Ragged arrays are stored as a flat array plus segment lengths."""

from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import zstandard

T = TypeVar("T")


def release_memory() -> None:
    """Return freed memory to the OS. Long-lived Python workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_memory_reuse(batches: Iterable[T]) -> Iterator[T]:
    """Yield a task's batches, reusing freed memory between them and releasing it after the last.

    The C allocator retains up to twice the largest block ever freed, if that block is under 32 MB.
    Allocating and freeing one up front avoids faulting the same pages in for every slice.
    """
    np.empty(16 << 20, np.uint8)
    yield from batches
    release_memory()


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment in the flat array."""
    return np.cumsum(lengths) - lengths


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, start + 1, ...`` of every segment."""
    return np.repeat(starts - segment_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def take_segments(
    values: np.ndarray, lengths: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Return the segments at ``indices``, concatenated."""
    byte_offsets = np.append(0, np.cumsum(lengths) * values.itemsize)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    selected = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).take(
        indices
    )
    return np.frombuffer(
        selected.buffers()[2][: selected.total_values_length], values.dtype
    )


def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, segment_offsets(lengths)[non_empty], dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Convert the segments to an Arrow list array."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit keys with the bijective SplitMix64 step."""
    keys = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    keys ^= keys >> np.uint64(30)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> np.uint64(31)
    return keys


def pack(values: np.ndarray) -> bytes:
    """Compress uint64 values, byte-shuffling them so that zero bytes take almost no space."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + stream.flush()


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decompress an array produced by ``pack``."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(dtype)
