"""Test byte-level BPE against tiktoken as the reference implementation."""

import base64
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import col

from rowyard.llm import bpe
from rowyard.llm.corpus import read_documents
from rowyard.llm.kernels.arrays import all_characters
from rowyard.llm.kernels.merges import Vocabulary
from rowyard.llm.kernels.piece_cache import PieceCache
from rowyard.llm.kernels.pretokenizer import split_pieces
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    verify_and_collect_results,
)
from tests.support import to_multiset, create_df

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def rank_file():
    return Path(bpe.multilingual_rank_file().removeprefix("file://")).read_bytes()


@pytest.fixture(scope="module")
def library(rank_file):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def generate_edge_case_texts(count):
    rng = random.Random(0)
    fragments = [*"''' \n\tstmdrevlS1½.é語😀\x1c\x85\u3000\u0301", "  ", "'ll", "the"]
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]


def test_pretokenizer_matches_regex():
    texts = generate_edge_case_texts(20_000)
    assert split_pieces(pa.array(texts)).to_pylist() == [
        regex.findall(PATTERN, t) for t in texts
    ]


@pytest.mark.parametrize(
    ("pattern", "example"), [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")]
)
def test_character_classes_match_tiktoken_for_all_code_points(pattern, example):
    characters = all_characters().to_pylist()
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    class_encoder = tiktoken.Encoding(
        "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    piece_counts = split_pieces(
        pa.array([example + char for char in characters])
    ).value_lengths()
    same_class_chars = {
        char for char, count in zip(characters, piece_counts.to_numpy()) if count == 1
    }
    assert same_class_chars == set(
        bytes(class_encoder.encode_ordinary("".join(characters))).decode()
    )


def test_short_and_long_pieces_match_tiktoken_under_cache_eviction(rank_file, library):
    cache = PieceCache(Vocabulary(rank_file).encode, capacity_bytes=5_000)
    rng = random.Random(1)
    for alphabet in ("a", "ab", "etaoinsh", "=-", "語é"):
        pieces = [
            "".join(rng.choices(alphabet, k=length)) for length in range(0, 300, 3)
        ]
        texts = pieces + generate_edge_case_texts(300)
        token_ids = cache.encode(split_pieces(pa.array(texts))).to_pylist()
        assert token_ids == [library.encode_ordinary(text) for text in texts]
        assert cache.size_bytes <= 5_000


def test_edge_case_documents_match_tiktoken_and_round_trip(spark, library):
    rows = [*make_edge_case_documents(), (1, "it's <|endoftext|>")]
    encoded_df = bpe.encode_documents(
        create_documents_df(spark, rows), bpe.multilingual_rank_file(), decode=True
    )
    actual = verify_and_collect_results(encoded_df, "ids", "offsets", "decoded")
    assert to_multiset(row[:2] for row in actual) == to_multiset(rows)
    for _, text, token_ids, offsets, decoded in actual:
        assert token_ids == library.encode_ordinary(text or "")
        assert decoded == (text or "").encode()
        tokens = [
            decoded[start:end] for start, end in zip(offsets, [*offsets[1:], None])
        ]
        assert tokens == library.decode_tokens_bytes(token_ids)


def test_unknown_and_null_ids_decode_to_null(spark, library):
    token_id_lists = [library.encode_ordinary("né"), [], None, [1, None], [-1], [10**6]]
    decoded_col = bpe.decode_ids(spark, col("ids"), bpe.multilingual_rank_file())
    actual = (
        create_df(spark, "ids array<int>", zip(token_id_lists))
        .coalesce(1)
        .select(decoded_col)
        .collect()
    )
    assert [row[0] for row in actual] == ["né".encode(), b"", None, None, None, None]


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.encode_documents(
            create_documents_df(spark, []), bpe.multilingual_rank_file()
        ).collect()
        == []
    )


def test_sample_digests_match_tiktoken(spark, sample_dir, library):
    def build_expected_row(doc_id, text):
        token_ids = library.encode_ordinary(text or "")
        hash_inputs = (",".join(map(str, token_ids)), text or "")
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    documents = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    expected = to_multiset(build_expected_row(*row) for row in documents)
    assert to_multiset(bpe.encode_and_decode_corpus(spark, sample_dir)) == expected
