"""Byte-level BPE encoding and decoding, without a shuffle.

A vectorised scan pre-tokenizes texts into pieces; each distinct piece is merged once per worker.
Token ids match those of the tiktoken library for the same rank file, without special tokens.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, sha2, size

from rowyard.llm.corpus import read_documents, text_or_empty, with_derived_columns
from rowyard.llm.execution import apply_to_text, ship_library
from rowyard.llm.kernels.arrays import bounded_slices, to_list_array, lengths_to_offsets
from rowyard.llm.kernels.merges import Vocabulary
from rowyard.llm.kernels.piece_cache import PieceCache
from rowyard.llm.kernels.pretokenizer import split_pieces
from rowyard.llm.vocabularies import broadcast_vocabulary, installed_vocabulary

# The scan is fastest on batches that fit in the CPU cache, the piece cache on much larger ones.
_SCAN_BYTES = 1 << 17
_ENCODE_BYTES = 2 << 20
_CACHE_BYTES = 8 << 20


class _Codec:
    def __init__(self, rank_file: str) -> None:
        vocabulary = Vocabulary(rank_file.encode())
        self._tokens = vocabulary.tokens
        self._token_bytes = pc.binary_length(vocabulary.tokens).fill_null(0).to_numpy()
        self._cache = PieceCache(vocabulary.encode, _CACHE_BYTES)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = [
            split_pieces(texts[row_slice])
            for row_slice in bounded_slices(texts, _SCAN_BYTES)
        ]
        return self._cache.encode(pa.concat_arrays(pieces))

    def offsets(self, ids: pa.ListArray) -> pa.ListArray:
        bounds = ids.offsets.to_numpy()
        starts = lengths_to_offsets(self._token_bytes[ids.values.to_numpy()]).astype(
            np.int32
        )
        return to_list_array(
            starts[:-1] - np.repeat(starts[bounds[:-1]], np.diff(bounds)), bounds
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        bounds = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.if_else(
            ids.is_valid(), pc.binary_join(to_list_array(tokens, bounds), b""), None
        )


@lru_cache(maxsize=1)
def _get_codec(rank_file: str) -> _Codec:
    """Return the worker's codec, which is reused across tasks along with its piece cache."""
    return _Codec(rank_file)


def encode_documents(
    documents: DataFrame, rank_file: str, decode: bool = False
) -> DataFrame:
    """Add token ``ids`` and ``offsets``, each token's starting byte offset in the UTF-8 text.

    If ``decode`` is set, the ids are also decoded to a binary ``decoded`` column in the same pass.
    Rows are encoded independently, regardless of their ids or duplicates. Null or empty text
    produces no tokens, and special tokens are encoded as ordinary text.
    """
    spark = documents.sparkSession
    ranks = broadcast_vocabulary(spark, rank_file)
    fields = {"ids": "array<int>", "offsets": "array<int>"}
    if decode:
        fields["decoded"] = "binary"

    def encode(texts: pa.Array) -> pa.StructArray:
        codec = _get_codec(ranks.value)
        ids = codec.encode(texts)
        decoded = [codec.decode(ids)] if decode else []
        return pa.StructArray.from_arrays(
            [ids, codec.offsets(ids), *decoded], list(fields)
        )

    result_type = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    encoded = apply_to_text(spark, encode, text_or_empty(), result_type, _ENCODE_BYTES)
    return with_derived_columns(
        documents, encoded, lambda result: {name: result[name] for name in fields}
    )


def decode_ids(spark: SparkSession, ids: Column, rank_file: str) -> Column:
    """Decode token ids to bytes; return null if the array is null or has a null or unknown id."""
    ship_library(spark)
    ranks = broadcast_vocabulary(spark, rank_file)

    def decode(id_lists: pa.Array) -> pa.Array:
        return _get_codec(ranks.value).decode(id_lists)

    return arrow_udf(decode, "binary")(ids)


def multilingual_rank_file() -> str:
    return installed_vocabulary("byte_bpe_multi_50k.tiktoken")


def token_digests() -> list[Column]:
    """Return the n_tokens, ids_sha256 and decoded_sha256 columns for round-tripped documents."""
    ids_csv = array_join(col("ids").cast("array<string>"), ",")
    return [
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def encode_and_decode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded bytes."""
    encoded = encode_documents(
        read_documents(spark, data_dir), multilingual_rank_file(), decode=True
    )
    return encoded.select("doc_id", *token_digests())
