"""Token file format: blocks of 32-bit ids, transposed into independently compressed planes.

A plane holds the same byte, or bit, of every id in a block. The high-order planes of token ids are
nearly constant, so they compress very well. All integers are little-endian:

    planes       one checksummed zstandard frame each, block by block, lowest plane first
    chunk index  the offset of each frame and the end of the last, as 64-bit integers
    trailer      number of ids (64 bits), ids per block (32), bits per plane (8), "TOKPLN01"
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

_MAGIC = b"TOKPLN01"
_TRAILER = struct.Struct("<QIB8s")


@dataclass(frozen=True)
class Layout:
    """The number of ids per block and the number of bits (1 or 8) of each id per plane."""

    block_ids: int = 1 << 16
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError(
                "A plane holds 1 or 8 bits of each id, and a block at least one id."
            )

    @property
    def planes(self) -> int:
        return 32 // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> np.ndarray:
        planes = ids.view(np.uint8).reshape(-1, 4).T
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return np.ascontiguousarray(planes)

    def from_planes(self, planes: np.ndarray, count: int) -> np.ndarray:
        if self.plane_bits == 1:
            bits = np.unpackbits(planes, axis=1, count=count)
            planes = np.packbits(bits, axis=0, bitorder="little")
        return np.stack(list(planes), axis=1).view("<u4").ravel()


class PlaneWriter:
    """Writes token ids to a stream, buffering at most one block."""

    def __init__(self, stream: pa.NativeFile, layout: Layout) -> None:
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._waiting = np.zeros(0, "<u4")
        self._frame_offsets = [0]
        self.n_ids = 0

    def append(self, ids: np.ndarray) -> None:
        self.n_ids += len(ids)
        buffer = np.concatenate([self._waiting, ids.astype("<u4")])
        block_size = self._layout.block_ids
        while len(buffer) >= block_size:
            self._write_block(buffer[:block_size])
            buffer = buffer[block_size:]
        self._waiting = buffer

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block(self._waiting)
        layout = self._layout
        self._stream.write(np.array(self._frame_offsets, "<u8").tobytes())
        self._stream.write(
            _TRAILER.pack(self.n_ids, layout.block_ids, layout.plane_bits, _MAGIC)
        )

    def _write_block(self, ids: np.ndarray) -> None:
        for plane in self._layout.to_planes(ids):
            frame = self._compressor.compress(plane)
            self._stream.write(frame)
            self._frame_offsets.append(self._frame_offsets[-1] + len(frame))


class PlaneReader:
    """Reads any range of ids from a token file, loading only the blocks that overlap it."""

    def __init__(self, file: pa.NativeFile) -> None:
        trailer_offset = max(file.size() - _TRAILER.size, 0)
        trailer = file.read_at(_TRAILER.size, trailer_offset)
        if not trailer.endswith(_MAGIC):
            raise ValueError(
                "This is not a token file, or it was not written to its end."
            )
        self.n_ids, block_ids, plane_bits, _ = _TRAILER.unpack(trailer)
        self._file = file
        self._layout = Layout(block_ids, plane_bits)
        index_bytes = 8 * (-(-self.n_ids // block_ids) * self._layout.planes + 1)
        index = file.read_at(index_bytes, trailer_offset - index_bytes)
        self._frame_offsets = np.frombuffer(index, "<u8").tolist()
        self._decompressor = zstandard.ZstdDecompressor()
        self._last_block = (-1, np.zeros(0, "<u4"))

    def read(self, start: int, count: int) -> np.ndarray:
        block_size = self._layout.block_ids
        end = start + count
        if not 0 <= start <= end <= self.n_ids:
            raise IndexError(
                f"The file has {self.n_ids} ids, so not those from {start} to {end}."
            )
        parts = [
            self._block(block_idx)[
                max(start - block_idx * block_size, 0) : end - block_idx * block_size
            ]
            for block_idx in range(start // block_size, -(-end // block_size))
        ]
        return np.concatenate([np.zeros(0, "<u4"), *parts])

    def _block(self, block_idx: int) -> np.ndarray:
        if self._last_block[0] != block_idx:
            layout = self._layout
            offsets = self._frame_offsets[
                block_idx * layout.planes : (block_idx + 1) * layout.planes + 1
            ]
            data = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
            frames = (
                data[a - offsets[0] : b - offsets[0]]
                for a, b in zip(offsets, offsets[1:])
            )
            planes = np.frombuffer(
                b"".join(map(self._decompressor.decompress, frames)), np.uint8
            )
            count = min(layout.block_ids, self.n_ids - block_idx * layout.block_ids)
            self._last_block = block_idx, layout.from_planes(
                planes.reshape(layout.planes, -1), count
            )
        return self._last_block[1]
