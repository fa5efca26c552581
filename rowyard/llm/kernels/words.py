"""Vectorised 64-bit hashing of words and word n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from rowyard.llm.kernels.arrays import lengths_to_offsets, concat_ranges

# The multipliers of the SplitMix64 finaliser, and the golden ratio as a 64-bit fraction.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Hashes(NamedTuple):
    """The hashes of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def split(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in zip(self.offsets, self.offsets[1:])
        ]


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values in place."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def find_words(
    texts: Sequence[bytes],
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the joined texts, word start and end offsets, and each text's first word index."""
    joined = b" ".join(texts) + b" " * 8
    data = np.frombuffer(joined, np.uint8)
    is_whitespace = (data == 32) | (data - np.uint8(9) < 5)
    boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return joined, starts, ends, np.searchsorted(starts, text_starts)


def hash_words(texts: Sequence[bytes], max_bytes: int | None = None) -> Hashes:
    """Split on ASCII whitespace and hash each word, truncated to ``max_bytes`` if given.

    Words of up to 16 bytes are hashed from their first and last eight bytes, so only longer words
    need an individual xxHash call.
    """
    joined, starts, ends, offsets = find_words(texts)
    ends = np.minimum(ends, starts + max_bytes) if max_bytes else ends
    lengths = ends - starts

    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    hashes = mix(uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64) * _GOLDEN_RATIO_64
    over_8_bytes = np.flatnonzero(lengths > 8)
    hashes[over_8_bytes] ^= uint64_view[ends[over_8_bytes] - 8]
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    bounds = zip(starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist())
    hashes[over_16_bytes] = np.array(
        [xxh3_64_intdigest(joined[a:b]) for a, b in bounds], np.uint64
    )
    return Hashes(mix(hashes), offsets)


def hash_windows(words: Hashes, width: int) -> Hashes:
    """Hash every window of ``width`` consecutive words, without crossing text boundaries."""
    n_windows = max(len(words.values) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes *= _GOLDEN_RATIO_64
        hashes += words.values[offset : offset + n_windows]
    counts = np.maximum(words.counts - width + 1, 0)
    return Hashes(
        mix(hashes[concat_ranges(words.offsets[:-1], counts)]),
        lengths_to_offsets(counts),
    )


def fingerprint_windows(
    words: Hashes, starts: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return two independent 64-bit hashes for the window at each word index in ``starts``."""
    hashes = [np.zeros(len(starts), np.uint64) for _ in _MIX_MULTIPLIERS]
    for offset in range(width):
        word_hashes = words.values[starts + offset]
        for acc, multiplier in zip(hashes, _MIX_MULTIPLIERS):
            acc += word_hashes
            acc *= multiplier
            acc ^= acc >> 32
    return [acc.view(np.int64) for acc in hashes]
