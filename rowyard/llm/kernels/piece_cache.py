"""Token id cache for pre-tokenized pieces, so a frequent piece is encoded only once per worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CAPACITY_BYTES = 32 << 20
_MAX_CACHED_PIECE_BYTES = 64


class PieceCache:
    """An LFU cache of token ids by piece. When full, it evicts the least frequently used half."""

    def __init__(
        self,
        encode: Callable[[pa.StringArray], pa.ListArray],
        capacity_bytes: int = CAPACITY_BYTES,
    ) -> None:
        self._encode = encode
        self._capacity_bytes = capacity_bytes
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    @property
    def size_bytes(self) -> int:
        return self._pieces.nbytes + self._ids.nbytes + self._uses.nbytes

    def encode(self, pieces: pa.ListArray) -> pa.ListArray:
        """Encode each text's list of pieces as a list of token ids."""
        n_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays(
            [self._pieces, pieces.values]
        ).dictionary_encode()
        indices = dict_encoded.indices[n_cached:]
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(dict_encoded.dictionary[n_cached:])]
        )
        self._pieces = dict_encoded.dictionary
        ids = self._ids.take(indices)

        use_counts = np.bincount(indices.to_numpy(), minlength=len(self._pieces))
        use_counts[:n_cached] += self._uses
        self._uses = use_counts
        while self.size_bytes > self._capacity_bytes and len(self._pieces):
            self._evict()
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def _evict(self) -> None:
        cacheable = np.flatnonzero(
            pc.binary_length(self._pieces).to_numpy() <= _MAX_CACHED_PIECE_BYTES
        )
        retained = cacheable[
            np.argsort(-self._uses[cacheable], kind="stable")[: len(cacheable) // 2]
        ]
        self._pieces, self._ids = self._pieces.take(retained), self._ids.take(retained)
        self._uses = self._uses[retained]
