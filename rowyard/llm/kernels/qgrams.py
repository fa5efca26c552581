"""Approximate matching of item windows in texts within an edit distance, using q-gram filtering.

By the q-gram lemma, a window of m characters that matches with at most k edits shares at least
m + 1 - q(k + 1) of its q-grams with the text, and its alignment stays on k + 1 adjacent diagonals.
Diagonals are grouped into strips of that width, so each alignment lies within a band of two
adjacent strips. In bands that share enough q-grams with an item, each window is filtered again with
the same bound on grams of half the length. Only windows that pass are aligned. Neither filter
produces false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowyard.llm.kernels import arrays

# A Unicode noncharacter, used to separate texts and pad item chunks.
_TEXT_SEPARATOR = "\uffff"
_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_TABLE_BITS = 24
_HITS_AT_ONCE = 1 << 19
_ALIGNMENT_BATCH_SIZE = 1 << 11
# Long items are split into overlapping chunks, each covering all windows at this many offsets.
_OFFSETS_PER_PIECE = 1 << 8

Match = tuple[int, int, int, int, int]


@cache
def _normalisation_table() -> np.ndarray:
    characters = arrays.all_characters()
    lowered = pa.ListArray.from_arrays([0, len(characters)], pc.utf8_lower(characters))
    code_points = arrays.code_points(pc.binary_join(lowered, "")[0].as_py())
    table = np.where(np.asarray(pc.utf8_is_alnum(characters)), code_points, ord(" "))
    table[ord(_TEXT_SEPARATOR)] = ord(_TEXT_SEPARATOR)
    return table


def _normalise_text(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised code points and a mask of the input characters that were retained."""
    code_points = _normalisation_table().take(arrays.code_points(text))
    keep_mask = code_points != ord(" ")
    keep_mask[1:] |= keep_mask[:-1]
    return code_points[keep_mask], keep_mask


def fold(text: str) -> str:
    """Lowercase the text, collapse each non-alphanumeric run to one space and trim the ends."""
    return (
        _normalise_text(text.replace(_TEXT_SEPARATOR, " "))[0]
        .tobytes()
        .decode("utf-32-le")
        .strip()
    )


class NormalisedTexts:
    """Texts concatenated into one array of normalised code points, with separators around each."""

    def __init__(self, texts: Sequence[str], gap_chars: int) -> None:
        gap = _TEXT_SEPARATOR * gap_chars
        self.points, keep_mask = _normalise_text(gap + gap.join(texts) + gap)
        self._lengths = np.array([len(text) for text in texts], np.int64)
        self._bounds = arrays.lengths_to_offsets(self._lengths + gap_chars) + gap_chars
        self._origins = np.flatnonzero(keep_mask)

    def unfold(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Map normalised spans to their text index and start and end offsets in the original."""
        rows = (
            np.searchsorted(self._bounds, self._origins[(starts + ends) // 2], "right")
            - 1
        )
        raw_starts = np.maximum(self._origins[starts] - self._bounds[rows], 0)
        raw_ends = np.minimum(
            self._origins[ends - 1] + 1 - self._bounds[rows], self._lengths[rows]
        )
        return rows, raw_starts, raw_ends


def _windows(
    item: str, q: int, error_rate: float, window_chars: Sequence[int], exact_words: int
) -> np.ndarray:
    """Return (start, length, max edits) for each window of an item, sorted by start."""
    sizes = {min(size, len(item)) for size in window_chars} or {len(item)}
    windows = []
    for size in sizes:
        # Cap the edits, or the q-gram threshold would be too low to filter out any candidates.
        max_edits = min(int(size * error_rate), size // q - 2)
        windows += [(start, size, max_edits) for start in range(len(item) - size + 1)]
    if exact_words:
        starts = arrays.lengths_to_offsets(
            [len(word) + 1 for word in item.split(" ")]
        ).tolist()
        spans = (
            (start, stop - 1 - start)
            for start, stop in zip(starts, starts[exact_words:])
        )
        # Longer word spans already contain one of the character windows.
        windows += [(start, size, 0) for start, size in spans if size < min(sizes)]
    return np.array(sorted(windows), np.int32)


class PassageIndex:
    """A hash index of the q-grams in normalised items. Collisions only add extra candidates.

    A window of each length in ``window_chars`` slides over every offset of an item. If no lengths
    are given, the whole item must match. Each sequence of ``exact_words`` consecutive words is also
    a window, which must match exactly.
    """

    def __init__(
        self,
        items: Sequence[str],
        q: int,
        error_rate: float,
        window_chars: Sequence[int] = (),
        exact_words: int = 0,
    ) -> None:
        item_ids, chunks, windows = [], [], []
        for item_id, item in enumerate(items):
            item_windows = _windows(item, q, error_rate, window_chars, exact_words)
            for group in np.split(
                item_windows,
                np.flatnonzero(np.diff(item_windows[:, 0] // _OFFSETS_PER_PIECE)) + 1,
            ):
                item_ids.append(item_id)
                chunks.append(item[group[0, 0] : (group[:, 0] + group[:, 1]).max()])
                windows.append(group - np.array([group[0, 0], 0, 0], np.int32))
        self._q = q
        self._items = np.array(item_ids)
        self._lengths = np.array([len(chunk) for chunk in chunks])
        self._width = int(self._lengths.max())
        self._windows = np.concatenate(windows)
        self._window_counts = np.array([len(group) for group in windows])
        self._first_windows = arrays.lengths_to_offsets(self._window_counts)[:-1]
        _, sizes, max_edits = self._windows.T
        self._min_shared = np.minimum.reduceat(
            sizes + 1 - q * (max_edits + 1), self._first_windows
        )
        self._strip = int(max_edits.max()) + 1

        padded = arrays.code_points(
            "".join(text.ljust(self._width, _TEXT_SEPARATOR) for text in chunks)
        )
        self._pieces = padded.reshape(-1, self._width)
        positions = arrays.concat_ranges(
            np.arange(len(chunks)) * self._width, self._lengths - q + 1
        )
        self._table_bits = min(len(positions).bit_length() + 4, _MAX_TABLE_BITS)
        slots = self._slots(padded)[positions]
        self._owners, self._positions = np.divmod(
            positions[np.argsort(slots)], self._width
        )
        occupied, self._counts = np.unique(slots, return_counts=True)
        self._firsts = arrays.lengths_to_offsets(self._counts)
        self._is_taken = np.zeros(1 << self._table_bits, bool)
        self._entry_of = np.zeros(1 << self._table_bits, np.int32)
        self._is_taken[occupied], self._entry_of[occupied] = True, np.arange(
            len(occupied)
        )

    def search(self, texts: Sequence[str]) -> Iterator[Match]:
        """Yield (text, item, start, end, edits), with code point offsets into the original text.

        Each window is yielded once per band it matches in. A chunk that matches exactly yields a
        single match covering all its windows.
        """
        normalised = NormalisedTexts(texts, 2 * self._strip)
        for bands in self._candidate_bands(normalised.points):
            for chunk_ids, starts, ends, edits in self._occurrences(
                normalised.points, *bands
            ):
                rows, raw_starts, raw_ends = normalised.unfold(starts, ends)
                columns = (rows, self._items[chunk_ids], raw_starts, raw_ends, edits)
                yield from zip(*(column.tolist() for column in columns))

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        n_grams = max(len(code_points) - self._q + 1, 0)
        hashes = np.zeros(n_grams, np.uint32)
        for offset in range(self._q):
            hashes += code_points[offset : offset + n_grams]
            hashes *= _MULTIPLIER
        return hashes >> 32 - self._table_bits

    def _candidate_bands(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate bands as (chunk ids, lowest diagonals).

        The input is scanned in overlapping segments sized by hit count, so repetitive texts do not
        increase memory usage.
        """
        slots = self._slots(code_points)
        positions = np.flatnonzero(self._is_taken.take(slots))
        entries = self._entry_of[slots[positions]]
        hit_offsets = arrays.lengths_to_offsets(self._counts[entries])
        bounds = np.unique(
            np.searchsorted(hit_offsets, range(0, hit_offsets[-1], _HITS_AT_ONCE))
        )
        for start, next_start in zip(bounds, [*bounds[1:], len(positions)]):
            end = np.searchsorted(
                positions, positions[next_start - 1] + self._width + self._strip
            )
            chunk_ids, diagonals = self._count_bands(
                positions[start:end], entries[start:end]
            )
            for batch_start in range(0, len(chunk_ids), _ALIGNMENT_BATCH_SIZE):
                batch = slice(batch_start, batch_start + _ALIGNMENT_BATCH_SIZE)
                yield chunk_ids[batch], diagonals[batch]

    def _count_bands(
        self, positions: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        counts = self._counts[entries]
        grams = arrays.concat_ranges(self._firsts[entries], counts)
        offset = self._width + self._strip
        strips = (
            np.repeat(positions + offset, counts) - self._positions[grams]
        ) // self._strip
        keys, strip_hits = np.unique(
            self._owners[grams] << 32 | strips, return_counts=True
        )
        min_hits = self._min_shared[keys >> 32]
        band_hits = strip_hits.copy()
        band_hits[:-1] += strip_hits[1:] * (np.diff(keys) == 1)
        bands = np.union1d(
            keys[band_hits >= min_hits], keys[strip_hits >= min_hits] - 1
        )
        return bands >> 32, (bands & 0xFFFFFFFF) * self._strip - offset

    def _occurrences(
        self, code_points: np.ndarray, chunk_ids: np.ndarray, diagonals: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the chunk ids, starts, ends and edit distances of matches in the given bands."""
        q = self._q // 2
        exact_offsets, cumulative_hits = self._compare(
            code_points, chunk_ids, diagonals, q
        )
        exact = np.flatnonzero(exact_offsets >= 0)
        inexact = np.flatnonzero(exact_offsets < 0)
        starts = diagonals[exact] + exact_offsets[exact]
        yield chunk_ids[exact], starts, starts + self._lengths[
            chunk_ids[exact]
        ], np.zeros_like(exact)

        counts = self._window_counts[chunk_ids[inexact]]
        bands = np.repeat(inexact, counts)
        windows = arrays.concat_ranges(self._first_windows[chunk_ids[inexact]], counts)
        offsets, sizes, max_edits = self._windows[windows].T
        hits = (
            cumulative_hits[bands, offsets + sizes - q + 1]
            - cumulative_hits[bands, offsets]
        )
        candidates = np.flatnonzero(hits >= sizes + 1 - q * (max_edits + 1))
        for batch_start in range(0, len(candidates), _ALIGNMENT_BATCH_SIZE):
            batch = candidates[batch_start : batch_start + _ALIGNMENT_BATCH_SIZE]
            batch_chunk_ids = chunk_ids[bands[batch]]
            min_diagonals = diagonals[bands[batch]] + offsets[batch]
            positions = batch_chunk_ids * self._width + offsets[batch]
            edits, starts, ends = self._align(
                code_points, positions, sizes[batch], min_diagonals
            )
            is_match = edits <= max_edits[batch]
            yield batch_chunk_ids[is_match], starts[is_match], ends[is_match], edits[
                is_match
            ]

    def _compare(
        self,
        code_points: np.ndarray,
        chunk_ids: np.ndarray,
        diagonals: np.ndarray,
        q: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each band's exact-match offset (-1 if none) and cumulative q-gram hit counts."""
        band_width = 2 * self._strip
        n_grams = self._width - q + 1
        text = code_points.take(
            diagonals[:, None] + np.arange(self._width + band_width), mode="clip"
        )
        patterns = self._pieces[chunk_ids]
        is_padding = patterns == ord(_TEXT_SEPARATOR)
        exact_offsets = np.full(len(chunk_ids), -1)
        hits = np.zeros((len(chunk_ids), n_grams + 1), bool)
        for offset in range(band_width):
            is_equal = text[:, offset : offset + self._width] == patterns
            exact_offsets[(is_equal | is_padding).all(axis=1)] = offset
            hits[:, 1:] |= reduce(
                np.logical_and, (is_equal[:, i : i + n_grams] for i in range(q))
            )
        return exact_offsets, hits.cumsum(axis=1)

    def _align(
        self,
        code_points: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the edit distance, start and end of each window's best banded alignment."""
        band_width = 2 * self._strip
        max_length = int(lengths.max())
        text = code_points.take(
            np.arange(max_length + band_width)[:, None] + diagonals, mode="clip"
        )
        patterns = self._pieces.take(
            np.arange(max_length)[:, None] + positions, mode="clip"
        )
        # Each cell encodes edits * band_width + its path's starting distance from the top diagonal.
        # Ties go to the latest start, so a match includes little of the text preceding a quote.
        offsets = np.arange(band_width, dtype=np.int32)[:, None]
        costs = np.repeat(offsets[::-1], len(positions), axis=1)
        edit_cost = np.int32(band_width)
        final_costs = costs.copy()
        for row in range(max_length):
            row_costs = (
                costs + (text[row : row + band_width] != patterns[row]) * edit_cost
            )
            np.minimum(row_costs[:-1], costs[1:] + edit_cost, out=row_costs[:-1])
            costs = (
                np.minimum.accumulate(row_costs - offsets * edit_cost)
                + offsets * edit_cost
            )
            completed = np.flatnonzero(lengths == row + 1)
            final_costs[:, completed] = costs[:, completed]
        edits, top_distance = np.divmod(final_costs.min(axis=0), band_width)
        return (
            edits,
            diagonals + band_width - 1 - top_distance,
            diagonals + final_costs.argmin(axis=0) + lengths,
        )
