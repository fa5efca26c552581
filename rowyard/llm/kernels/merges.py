"""Rank-based byte pair encoding (BPE): the lowest-ranked adjacent pair is merged first."""

from __future__ import annotations

import base64
import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowyard.llm.kernels.arrays import (
    as_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)

_NO_MERGE = np.iinfo(np.int32).max
_MAX_LOCKSTEP_BYTES = 96
_LOCKSTEP_PIECES = 1 << 14


class Vocabulary:
    """A BPE vocabulary parsed from a rank file with one base64 token and its rank per line."""

    def __init__(self, rank_file: bytes) -> None:
        entries = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

        pairs = sorted(
            (self._ranks[token[:split]] << 32 | self._ranks[token[split:]], rank)
            for token, rank in self._ranks.items()
            for split in range(1, len(token))
            if token[:split] in self._ranks and token[split:] in self._ranks
        )
        sentinel = (np.iinfo(np.int64).max, _NO_MERGE)
        self._pair_keys, self._pair_ranks = np.array(
            [*pairs, sentinel], np.int64
        ).T.copy()

    def encode(self, pieces: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each piece. Pieces already in the vocabulary skip merging."""
        pieces = pieces.cast(pa.binary())
        is_long = pc.greater(pc.binary_length(pieces), _MAX_LOCKSTEP_BYTES)
        is_unbatched = np.asarray(pc.or_(is_long, pc.is_in(pieces, self.tokens)))
        batched = as_bytes(pieces.filter(~is_unbatched))
        batched_ids = [
            self._merge_in_lockstep(batched[start : start + _LOCKSTEP_PIECES])
            for start in range(0, len(batched), _LOCKSTEP_PIECES)
        ]
        unbatched_ids = [
            self._merge_one(piece) for piece in as_bytes(pieces.filter(is_unbatched))
        ]
        encoded = pa.concat_arrays(
            [*batched_ids, pa.array(unbatched_ids, pa.list_(pa.int32()))]
        )
        return encoded.take(
            np.where(
                is_unbatched,
                len(batched) + is_unbatched.cumsum(),
                (~is_unbatched).cumsum(),
            )
            - 1
        )

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pair_keys, keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], _NO_MERGE
        )

    def _merge_in_lockstep(self, pieces: list[bytes]) -> pa.ListArray:
        """Encode a batch of pieces, applying one merge to every unfinished piece per iteration.

        Each token is stored at the position of its first byte.
        """
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        offsets = lengths_to_offsets(lengths)
        ids = self._byte_ids[np.frombuffer(b"".join(pieces) + b"\0", np.uint8)]
        positions = np.arange(len(ids))
        prev_pos = positions - 1
        next_pos = positions + 1
        is_active = positions < offsets[-1]
        is_piece_start = np.zeros(len(ids), bool)
        is_piece_start[offsets] = True

        def update_candidates(left: np.ndarray) -> None:
            """Store each pair's merge rank, with its position in the low bits as a tiebreaker."""
            right = next_pos[left]
            ranks = np.where(
                is_piece_start[right], _NO_MERGE, self._merged(ids[left], ids[right])
            )
            candidates[left] = ranks << 32 | left

        candidates = np.empty(offsets[-1], np.int64)
        update_candidates(positions[:-1])
        starts = offsets[:-1]
        while len(starts):
            best = np.minimum.reduceat(
                candidates[concat_ranges(starts, lengths)],
                lengths_to_offsets(lengths)[:-1],
            )
            can_merge = best >> 32 != _NO_MERGE
            starts = starts[can_merge]
            lengths = lengths[can_merge]
            best = best[can_merge]
            left = best & 0xFFFFFFFF
            right = next_pos[left]
            ids[left], is_active[right], candidates[right] = (
                best >> 32,
                False,
                _NO_MERGE << 32,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            update_candidates(
                np.concatenate([left, prev_pos[left[~is_piece_start[left]]]])
            )
        return to_list_array(ids[is_active], lengths_to_offsets(is_active)[offsets])

    def _merge_one(self, piece: bytes) -> list[int]:
        """Encode one piece using a heap, which keeps the cost near linear in the piece length."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        size = len(piece)
        token_ends = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        candidates = []

        def push_candidate(start: int) -> None:
            if start >= 0 and token_ends[start] < size:
                end = token_ends[token_ends[start]]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(candidates, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while candidates:
            _, start, end = heapq.heappop(candidates)
            middle = token_ends[start]
            if middle and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_pos[end] = end, 0, start
                push_candidate(start)
                push_candidate(prev_pos[start])
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(token_ends[:size])
            if end
        ]
