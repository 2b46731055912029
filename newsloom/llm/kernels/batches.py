"""Helpers for converting between Arrow arrays and NumPy values/offsets, and for size-bounded slicing."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Slice size for per-character operations, chosen to keep intermediate arrays in the CPU cache.
SLICE_BYTES = 2**19


def offsets_from_sizes(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = offsets_from_sizes(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def split_row_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into ranges of roughly equal size. A range exceeds ``limit`` by at most one row."""
    split_points = np.linspace(0, offsets[-1], offsets[-1] // limit + 1, endpoint=False)
    return pairwise(
        np.unique([*np.searchsorted(offsets, split_points), len(offsets) - 1]).tolist()
    )


def to_raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and row offsets of a string or binary array."""
    if len(strings) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    is_large_type = pa.types.is_large_string(strings.type) or pa.types.is_large_binary(
        strings.type
    )
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(
        offsets,
        np.int64 if is_large_type else np.int32,
        strings.offset + len(strings) + 1,
    )
    base_offset = offsets[strings.offset]
    return (
        np.frombuffer(data, np.uint8)[base_offset : offsets[-1]],
        offsets[strings.offset :] - base_offset,
    )


def from_raw_bytes(
    kind: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build an Arrow array from data bytes and row offsets. Inverse of :func:`to_raw_bytes`."""
    return pa.Array.from_buffers(
        kind,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))],
    )


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of up to roughly ``limit`` bytes, without splitting any text."""
    return (
        texts[start:stop]
        for start, stop in split_row_ranges(to_raw_bytes(texts)[1], limit)
    )


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.uint32)


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a UTF-8 character."""
    return data.view(np.int8) >= -64


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
