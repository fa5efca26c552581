"""Test that token files round-trip the exact token IDs produced by the tokenizers library."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from rowyard.llm.corpus import read_documents
from rowyard.llm.kernels.planes import Layout, PlaneReader, PlaneWriter
from rowyard.llm.token_files import (
    read_token_files,
    store_corpus_tokens,
    write_token_files,
)
from rowyard.llm.vocabularies import installed_vocabulary
from tests.llm.support import create_documents_df, make_edge_case_documents
from tests.support import to_multiset

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def encode(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(
        installed_vocabulary(tokenizer_name).removeprefix("file://")
    )
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def serialise_token_ids(token_ids, layout):
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout)
    for chunk in np.array_split(token_ids, 3):
        writer.append(chunk)
    writer.finish()
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("count", [0, 1, 12, 13, 39, 40])
def test_all_token_ranges_round_trip(plane_bits, count):
    token_ids = np.random.default_rng(count).integers(
        2**32, size=count, dtype=np.uint32
    )
    reader = PlaneReader(
        pa.BufferReader(serialise_token_ids(token_ids, Layout(13, plane_bits)))
    )
    for start in range(count + 1):
        for end in range(start, count + 1):
            assert (
                reader.read(start, end - start).tolist()
                == token_ids[start:end].tolist()
            )
    with pytest.raises(IndexError):
        reader.read(count, 1)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_unused_bits_add_negligible_storage_overhead(plane_bits):
    token_ids = np.random.default_rng(0).integers(2**12, size=200_000)
    assert (
        len(serialise_token_ids(token_ids, Layout(plane_bits=plane_bits)))
        < 1.02 * len(token_ids) * 12 / 8
    )


def test_corrupt_or_truncated_file_raises():
    content = bytearray(serialise_token_ids(np.arange(1_000), Layout()))
    with pytest.raises(ValueError):
        PlaneReader(pa.BufferReader(bytes(content[:-1])))
    # Flip one bit to simulate corruption.
    content[40] ^= 1
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(pa.BufferReader(bytes(content))).read(0, 1)


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_TOKENIZER, True), (BYTE_TOKENIZER, False)]
)
def test_stores_all_edge_case_documents_in_doc_id_order(
    spark, as_on_large_data, tmp_path, name, by_word
):
    rows = [
        *make_edge_case_documents(),
        (1, " It's e\u0301 \u0301 ΟΔΟΣ.'s a!?b,<|endoftext|>x. 12.5\x85\u3000end "),
    ]
    output_dir = str(tmp_path / "a b%20")
    layout = Layout(1_000, 1 if by_word else 8)
    tokenizer_file = installed_vocabulary(name)
    write_token_files(
        create_documents_df(spark, rows), output_dir, tokenizer_file, 2, by_word, layout
    )
    # Simulate a partial file left by a task attempt on a lost executor.
    (tmp_path / "a b%20" / "tokens" / "00000000-lost.tok").write_bytes(b"unfinished")

    stored_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    doc_ids, texts = zip(*rows)
    assert to_multiset((row.doc_id, row.ids) for row in stored_rows) == to_multiset(
        zip(doc_ids, encode(name, texts))
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(filter(None, doc_ids)),
    ]
    end_offsets = [row.start + len(row.ids) for row in stored_rows]
    assert [row.start for row in stored_rows] == [0, *end_offsets[:-1]]


def test_empty_input_writes_empty_token_store(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []),
        str(tmp_path),
        installed_vocabulary(WORD_TOKENIZER),
        2,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_checksums_match_tokenizers_library_on_sample(spark, sample_dir):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    doc_ids, texts = zip(*sorted(rows))
    expected, start = [], 0
    for doc_id, token_ids in zip(doc_ids, encode(WORD_TOKENIZER, texts)):
        expected.append(
            (
                doc_id,
                start,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4").tobytes()),
            )
        )
        start += len(token_ids)
    assert to_multiset(store_corpus_tokens(spark, sample_dir)) == to_multiset(expected)
