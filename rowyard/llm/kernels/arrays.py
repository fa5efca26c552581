"""Helpers for processing batches of texts as flat arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NUM_CODE_POINTS = 0x110000


def bounded_slices(
    texts: pa.Array, max_bytes: int, row_overhead: np.ndarray | int = 0
) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes``, adding ``row_overhead`` bytes for each row.

    A row that exceeds the limit gets its own slice.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + row_overhead)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def character_starts(utf8: bytes) -> np.ndarray:
    """Return the byte offset of each character, followed by the total byte length."""
    return np.flatnonzero(np.frombuffer(utf8 + b"\0", np.uint8) & 0xC0 != 0x80)


def slice_strings(utf8: bytes, offsets: np.ndarray) -> pa.StringArray:
    """Return zero-copy substrings between consecutive byte offsets."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(utf8)
    )


def all_characters() -> pa.StringArray:
    """Return every code point as a string, for building lookup tables.

    Surrogates are replaced with U+FFFD.
    """
    points = np.arange(_NUM_CODE_POINTS, dtype="<u4")
    points[0xD800:0xE000] = 0xFFFD
    utf8 = points.tobytes().decode("utf-32-le").encode()
    return slice_strings(utf8, character_starts(utf8))
