"""Block and probe hashing for repeated passage detection, and extension of hits into matches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rowyard.llm.kernels.arrays import (
    as_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from rowyard.llm.kernels.words import (
    Hashes,
    find_words,
    fingerprint_windows,
    hash_windows,
    hash_words,
)


def list_blocks(batch: pa.RecordBatch, block_words: int) -> list[np.ndarray]:
    """Return the hash, doc_id and position of each text's non-overlapping blocks."""
    hashes, doc_ids, positions = _windows(batch, block_words)
    selected = np.flatnonzero(positions % block_words == 0)
    return [hashes[selected], doc_ids[selected], positions[selected]]


def list_probes(
    batch: pa.RecordBatch, block_words: int, low: int, high: int
) -> list[np.ndarray]:
    """Return the hash, doc_id and position of rolling windows with a hash in ``[low, high]``."""
    hashes, doc_ids, positions = _windows(batch, block_words)
    selected = np.flatnonzero((hashes >= low) & (hashes <= high))
    return [hashes[selected], doc_ids[selected], positions[selected]]


def _windows(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, ...]:
    windows = hash_windows(hash_words(as_bytes(batch["text"])), width)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), windows.counts)
    return (
        windows.values.view(np.int64),
        doc_ids,
        concat_ranges(0, windows.counts).astype(np.int32),
    )


def cut_excerpts(batch: pa.RecordBatch) -> list:
    """Return doc_id, start, length, source_id, source_start and words for each requested span.

    A span surrounds a run of hits, so it may extend past either end of either text.
    """
    joined, starts, ends, offsets = find_words(as_bytes(batch["text"]))
    doc_ids, shifts, source_starts, lengths = map(
        np.asarray, batch["wanted"].flatten().flatten()
    )
    rows = np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths())
    low = offsets[rows] + np.maximum(source_starts, 0)
    high = np.minimum(offsets[rows] + source_starts + lengths, offsets[rows + 1])
    non_empty = low < high
    bounds = zip(starts[low[non_empty]].tolist(), ends[high[non_empty] - 1].tolist())
    metadata = (
        doc_ids,
        source_starts + shifts,
        lengths,
        batch["source_id"].to_numpy()[rows],
        source_starts,
    )
    return [
        *(column[non_empty] for column in metadata),
        [joined[start:end] for start, end in bounds],
    ]


def extend_hits(batch: pa.RecordBatch, min_words: int) -> list:
    """Extend hits into repeats by comparing texts with their excerpts word by word.

    Returns doc_id, text_key, repeats and open (unresolved) windows. A window that contains a hit
    but differs from its excerpt may still occur in a later source, so it stays open unless it
    lies within a repeat of an earlier document.
    """
    *metadata, excerpts = batch["excerpts"].flatten().flatten()
    starts, lengths, source_ids, source_starts = map(np.asarray, metadata)
    text_words = hash_words(as_bytes(batch["text"]))
    excerpt_words = hash_words(as_bytes(excerpts))
    rows = np.repeat(np.arange(len(batch)), batch["excerpts"].value_lengths())
    text_starts = text_words.offsets[rows]
    text_ends = text_words.offsets[rows + 1]

    # Align each excerpt word with a position in the batch's flattened word array.
    excerpt_ids = np.repeat(np.arange(len(rows)), excerpt_words.counts)
    positions = concat_ranges(
        text_starts + starts + np.maximum(-source_starts, 0), excerpt_words.counts
    )
    is_equal = (
        np.append(text_words.values, np.uint64(0)).take(positions, mode="clip")
        == excerpt_words.values
    )
    equal_cumsum = lengths_to_offsets(is_equal)
    matches = np.flatnonzero(
        equal_cumsum[min_words:] - equal_cumsum[:-min_words] == min_words
    )
    excerpt_ids = excerpt_ids[matches]
    positions = positions[matches]
    in_bounds = (positions >= text_starts[excerpt_ids]) & (
        positions + min_words <= text_ends[excerpt_ids]
    )
    in_bounds &= matches + min_words <= excerpt_words.offsets[excerpt_ids + 1]
    excerpt_ids = excerpt_ids[in_bounds]
    positions = positions[in_bounds]

    low = np.minimum(text_starts + np.maximum(starts, 0), text_ends)
    high = np.maximum(
        np.minimum(text_starts + starts + lengths, text_ends) - min_words + 1, low
    )
    size = len(text_words.values) + 1
    candidate_counts = np.cumsum(
        np.bincount(low, minlength=size) - np.bincount(high, minlength=size)
    )
    is_open = candidate_counts > np.bincount(positions, minlength=size)
    is_earlier = (source_ids < batch["doc_id"].to_numpy()[rows])[excerpt_ids]
    is_open[positions[is_earlier]] = False

    excerpt_ids, first_pos, last_pos = _find_maximal_runs(
        excerpt_ids[is_earlier], positions[is_earlier]
    )
    start = first_pos - text_starts[excerpt_ids]
    end = last_pos + min_words - text_starts[excerpt_ids]
    source = (
        source_ids[excerpt_ids],
        source_starts[excerpt_ids] + start - starts[excerpt_ids],
    )
    repeats = dict(
        zip(("start", "end", "source_id", "source_start"), (start, end, *source))
    )
    open_windows = _describe_windows(text_words, np.flatnonzero(is_open), min_words)
    return [
        batch["doc_id"],
        batch["text_key"],
        _group_by_text(text_words, first_pos, repeats),
        open_windows,
    ]


def _find_maximal_runs(
    excerpt_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the excerpt, first and last position of each match run not contained in another."""
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (np.diff(positions) != 1) | (np.diff(excerpt_ids) != 0)
    excerpt_ids = excerpt_ids[is_boundary[:-1]]
    first_pos = positions[is_boundary[:-1]]
    last_pos = positions[is_boundary[1:]]
    order = np.lexsort((-last_pos, first_pos))
    order = order[np.diff(np.maximum.accumulate(last_pos[order]), prepend=-1) > 0]
    return excerpt_ids[order], first_pos[order], last_pos[order]


def _describe_windows(words: Hashes, positions: np.ndarray, width: int) -> pa.ListArray:
    text_starts = words.offsets[np.searchsorted(words.offsets, positions, "right") - 1]
    fingerprint = pa.StructArray.from_arrays(
        fingerprint_windows(words, positions, width), ["a", "b"]
    )
    return _group_by_text(
        words,
        positions,
        {"position": positions - text_starts, "fingerprint": fingerprint},
    )


def _group_by_text(words: Hashes, positions: np.ndarray, columns: dict) -> pa.ListArray:
    """Group rows into one list of structs per text. ``positions`` must be sorted ascending."""
    structs = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return to_list_array(structs, np.searchsorted(positions, words.offsets))


def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove word spans from each text and return n_words (before removal) and kept_text.

    Each text's spans must be sorted by position.
    """
    word_counts, kept_texts = [], []
    for text, text_spans in zip(as_bytes(texts), spans.to_pylist()):
        words = text.split()
        word_counts.append(len(words))
        for span in reversed(text_spans):
            del words[span["start"] : span["end"]]
        kept_texts.append(b" ".join(words))
    columns = pa.array(word_counts, pa.int64()), pa.array(kept_texts, pa.binary())
    return pa.StructArray.from_arrays(columns, ["n_words", "kept_text"])
