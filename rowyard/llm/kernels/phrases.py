"""Exact matching of short phrases on word boundaries."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

from rowyard.llm.kernels import arrays
from rowyard.llm.kernels.qgrams import NormalisedTexts, Match

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Scripts without spaces: Thai to Myanmar, Khmer, kana and Han. Any position may be a word boundary.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x109F),
    (0x1780, 0x17FF),
    (0x3000, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFF),
)


@cache
def _word_boundary_table() -> np.ndarray:
    table = np.zeros(0x110000, bool)
    table[arrays.code_points(" \uffff")] = True
    for first, last in _UNSPACED_SCRIPT_RANGES:
        table[first : last + 1] = True
    return table


def _iter_prefix_hashes(
    points: np.ndarray, starts: np.ndarray, max_length: int
) -> Iterator[np.ndarray]:
    """Yield the hashes of the first 1, 2, ... ``max_length`` code points from each start."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(max_length):
        hashes = (hashes + points.take(starts + offset, mode="clip")) * _MULTIPLIER
        yield hashes


class PhraseIndex:
    """An index of normalised phrase hashes by length. Every hit is verified against the phrase."""

    def __init__(self, phrases: Sequence[str]) -> None:
        self._numbers = defaultdict(list)
        for phrase_idx, phrase in enumerate(phrases):
            self._numbers[arrays.code_points(phrase).tobytes()].append(phrase_idx)
        lengths = np.array([len(phrase) for phrase in phrases])
        points = arrays.code_points("".join(phrases))
        starts = arrays.lengths_to_offsets(lengths)[:-1]
        prefixes = enumerate(_iter_prefix_hashes(points, starts, lengths.max()), 1)
        self._wanted = [hashes[lengths == length] for length, hashes in prefixes]

    def search(self, texts: Sequence[str]) -> Iterator[Match]:
        """Yield (text index, phrase index, start, end, 0) for each match.

        ``start`` and ``end`` are code point offsets into the original text, before normalisation.
        """
        normalised = NormalisedTexts(texts, 1)
        points = normalised.points
        is_boundary = _word_boundary_table().take(points)
        is_boundary[1:] |= is_boundary[:-1]
        starts = np.flatnonzero(is_boundary & (points != ord(" ")))
        for length, hashes in enumerate(
            _iter_prefix_hashes(points, starts, len(self._wanted)), 1
        ):
            hits = starts[np.isin(hashes, self._wanted[length - 1])]
            hits = hits[hits + length < len(points)]
            hits = hits[is_boundary[hits + length]]
            columns = (hits, *normalised.unfold(hits, hits + length))
            for hit, row, start, end in zip(*(column.tolist() for column in columns)):
                for phrase_idx in self._numbers.get(
                    points[hit : hit + length].tobytes(), ()
                ):
                    yield row, phrase_idx, start, end, 0
