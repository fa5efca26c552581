"""Word shingle sets: sizes, fingerprints, MinHash signatures and exact Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from rowyard.llm.kernels.arrays import as_bytes, to_list_array, lengths_to_offsets
from rowyard.llm.kernels.words import Hashes, hash_windows, hash_words, mix

HASHES_PER_BATCH = 60
HASH_BITS = 8
_PARITY_BITS_PER_SHINGLE = 8


def shingle_sets(texts: pa.Array, width: int) -> Hashes:
    """Return the sorted, distinct shingle hashes of each text.

    A non-empty text with fewer than ``width`` words is padded to form one shingle.
    """
    words = hash_words([text.lower() for text in as_bytes(texts)])
    pad_counts = np.maximum(width - words.counts, 0) * (words.counts > 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_counts), 0)
    shingles = hash_windows(
        Hashes(padded, lengths_to_offsets(words.counts + pad_counts)), width
    )
    for text_shingles in shingles.split():
        text_shingles.sort()
    is_new = np.ones(len(shingles.values) + 1, bool)
    is_new[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_new[shingles.offsets] = True
    distinct_idx = np.flatnonzero(is_new[:-1])
    return Hashes(
        shingles.values[distinct_idx], np.searchsorted(distinct_idx, shingles.offsets)
    )


def fingerprints(sets: Hashes) -> list[bytes]:
    return [xxh3_128_digest(shingles.tobytes()) for shingles in sets.split()]


def signatures(sets: Hashes, n_batches: int) -> pa.ListArray:
    """Compute bit-sliced 8-bit MinHash signatures with ``n_batches * HASHES_PER_BATCH`` hashes.

    Each batch is stored as eight integers, where bit ``i`` of each belongs to the ``i``-th MinHash
    value. XORing two batches and ORing the results lets one popcount give the number of
    differing values.
    """
    non_empty = sets.counts > 0
    starts = sets.offsets[:-1][non_empty]
    values = (sets.values >> 32).astype(np.uint32)
    multipliers = mix(
        np.arange(1, n_batches * HASHES_PER_BATCH + 1, dtype=np.uint64)
    ).astype(np.uint32)
    minhashes = np.zeros((len(multipliers), len(non_empty)), np.uint64)
    permuted = np.empty_like(values)
    for row, multiplier in enumerate(multipliers | 1):
        minhashes[row, non_empty] = np.minimum.reduceat(
            np.multiply(values, multiplier, permuted), starts
        )

    minhashes = mix(minhashes).T.reshape(len(non_empty), n_batches, HASHES_PER_BATCH)
    lanes = np.arange(HASHES_PER_BATCH, dtype=np.uint64)
    bit_slices = np.stack(
        [((minhashes >> bit & 1) << lanes).sum(-1) for bit in range(HASH_BITS)], -1
    )
    return to_list_array(
        bit_slices.ravel().view(np.int64),
        np.arange(len(non_empty) + 1) * n_batches * HASH_BITS,
    )


def parity_bitmaps(sets: Hashes) -> pa.ListArray:
    """Build a bitmap of power-of-two length for each set, in which every shingle flips one bit."""

    def build_bitmap(shingles: np.ndarray) -> np.ndarray:
        n_bits = max(64, 1 << (_PARITY_BITS_PER_SHINGLE * len(shingles)).bit_length())
        flip_counts = np.bincount(
            shingles.view(np.int64) & n_bits - 1, minlength=n_bits
        )
        return np.packbits(flip_counts & 1).view(np.int64)

    return pa.array(
        [build_bitmap(shingles) for shingles in sets.split()], pa.list_(pa.int64())
    )


def meets_similarity_threshold(
    left_text: bytes, right_text: bytes, width: int, threshold_pct: int
) -> bool:
    """Check exact Jaccard similarity against the threshold, using shingles rather than hashes."""
    left = _shingles(left_text, width)
    right = _shingles(right_text, width)
    intersection_size = len(left & right)
    return 100 * intersection_size >= threshold_pct * (
        len(left) + len(right) - intersection_size
    )


def _shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))
