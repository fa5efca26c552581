"""Write and read a corpus as compressed, seekable token id files for training.

Output directory layout:

    tokens/     one token file per task (see ``kernels.planes``), sorted by ascending doc_id
    documents/  Parquet: each document's file, offset within that file and token count
    files/      Parquet: each file's start offset in the global token sequence; written last

Each task attempt writes a uniquely named file, and Spark commits the index rows of only one
attempt, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, make_valid_utf8
from tokenizers import Tokenizer

from rowyard.files import Folder
from rowyard.llm.corpus import select_keyed_texts, read_documents
from rowyard.llm.execution import ship_library
from rowyard.llm.kernels.arrays import bounded_slices, to_list_array, lengths_to_offsets
from rowyard.llm.kernels.piece_cache import PieceCache
from rowyard.llm.kernels.planes import Layout, PlaneReader, PlaneWriter
from rowyard.llm.vocabularies import broadcast_vocabulary, installed_vocabulary
from rowyard.operators.intermediate import MaterializedResult
from rowyard.operators.skew import lookup_join
from rowyard.session import new_scratch_path

END_ID = 2

_DOCUMENT_INDEX_SCHEMA = "doc_id bigint, file string, offset bigint, n_tokens bigint"
_FILE_INDEX_SCHEMA = "file string, file_start bigint"
_ENCODE_BATCH_BYTES = 6 << 20
_TOKENIZER_CALL_BYTES = 1 << 12
_IDS_PER_READ = 1 << 21

Batches = Iterator[pa.RecordBatch]


def write_token_files(
    documents: DataFrame,
    location: str,
    tokenizer_file: str,
    eos_id: int,
    by_word: bool = False,
    layout: Layout = Layout(),
) -> None:
    """Encode each text with a ``tokenizers`` file, append ``eos_id`` and write to a new location.

    ``by_word`` encodes each distinct word only once. This is much faster and produces the same ids
    if the tokenizer discards whitespace and splits letters from trailing punctuation.

    A null or empty text produces only the EOS token. All rows are written, including duplicates.
    Null doc_ids sort first, and ties are broken by text_key. Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_library(spark)
    location = Folder(spark, location).location
    definition = broadcast_vocabulary(spark, tokenizer_file)

    def write_partition(batches: Batches) -> Batches:
        encode = _build_encoder(definition.value, by_word)
        return _write_file(batches, f"{location}/tokens", encode, eos_id, layout)

    sort_keys = ("doc_id", "text_key")
    ordered = (
        select_keyed_texts(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    texts = ordered.select("doc_id", make_valid_utf8("text").alias("text"))
    texts.mapInArrow(write_partition, _DOCUMENT_INDEX_SCHEMA).write.parquet(
        f"{location}/documents"
    )

    # The unpartitioned window sees only one row per task, and file names sort in partition order.
    sizes = (
        _read_index(spark, location)
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("size"))
    )
    start = F.sum("size").over(Window.orderBy("file")) - col("size")
    sizes.select("file", start.alias("file_start")).write.parquet(f"{location}/files")


def read_token_files(
    spark: SparkSession, location: str, packed: bool = False
) -> DataFrame:
    """Return doc_id, start (global token offset), n_tokens and ids for each document.

    ``ids`` is an array, or binary little-endian 32-bit integers if ``packed`` is set.
    """
    ship_library(spark)
    location = Folder(spark, location).location
    files = MaterializedResult(
        spark.read.schema(_FILE_INDEX_SCHEMA).parquet(f"{location}/files")
    )
    index = lookup_join(_read_index(spark, location), files, "file")
    index = index.withColumn("start", col("file_start") + col("offset"))
    ids_type = "binary" if packed else "array<int>"
    return index.sortWithinPartitions("start").mapInArrow(
        partial(_read_files, folder=f"{location}/tokens", packed=packed),
        f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
    )


def _read_index(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(_DOCUMENT_INDEX_SCHEMA).parquet(f"{location}/documents")


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))


@lru_cache(maxsize=1)
def _build_encoder(
    definition: str, by_word: bool
) -> Callable[[pa.Array], pa.ListArray]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(tokenizer.encode, add_special_tokens=False)

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [encode(text).ids for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    def encode_words(words: pa.StringArray) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for rows in bounded_slices(words, _TOKENIZER_CALL_BYTES):
            word_batch = words[rows].to_numpy(zero_copy_only=False).tolist()
            encoded = encode(word_batch, is_pretokenized=True)
            counts = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(word_batch)
            )
            chunks.append(
                to_list_array(
                    np.array(encoded.ids, np.int32), lengths_to_offsets(counts)
                )
            )
        return pa.concat_arrays(chunks)

    if not by_word:
        return encode_texts
    cache = PieceCache(encode_words)
    return lambda texts: cache.encode(_split_words(texts))


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split on whitespace and before trailing punctuation to improve the word cache hit rate."""
    spaced = pc.replace_substring_regex(
        texts.cast(pa.string()), "([A-Za-z])([.,;:!?])", r"\1 \2"
    )
    return pc.ascii_split_whitespace(spaced)


def _write_file(
    batches: Batches,
    folder: str,
    encode: Callable[[pa.Array], pa.ListArray],
    eos_id: int,
    layout: Layout,
) -> Batches:
    """Write a partition's texts to one token file and yield their index rows."""
    if (first_batch := next(batches, None)) is None:
        return
    file_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.tok"
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{file_name}") as stream:
        writer = PlaneWriter(stream, layout)
        for batch in chain([first_batch], batches):
            for rows in bounded_slices(batch["text"], _ENCODE_BATCH_BYTES):
                ids = encode(batch["text"][rows])
                bounds = ids.offsets.to_numpy().astype(np.int64)
                counts = np.diff(bounds) + 1
                offsets = writer.n_ids + lengths_to_offsets(counts)[:-1]
                writer.append(np.insert(ids.values.to_numpy(), bounds[1:], eos_id))
                columns = [
                    batch["doc_id"][rows],
                    pa.repeat(file_name, len(ids)),
                    offsets,
                    counts,
                ]
                yield pa.record_batch(columns, ["doc_id", "file", "offset", "n_tokens"])
        writer.finish()


def _read_files(batches: Batches, folder: str, packed: bool) -> Batches:
    """Read the token ids for sorted index rows, one file chunk at a time."""
    file_system, path = _resolve_filesystem(folder)
    for batch in batches:
        names, offsets, counts = (
            batch.select(["file", "offset", "n_tokens"]).to_pydict().values()
        )
        chunk_keys = [
            (name, offset // _IDS_PER_READ) for name, offset in zip(names, offsets)
        ]
        for (name, _), row_indices in groupby(
            range(len(batch)), chunk_keys.__getitem__
        ):
            rows = list(row_indices)
            with file_system.open_input_file(f"{path}/{name}") as file:
                reader = PlaneReader(file)
                token_arrays = [reader.read(offsets[row], counts[row]) for row in rows]
            if packed:
                ids = pa.array([arr.tobytes() for arr in token_arrays], pa.binary())
            else:
                ids = pa.array(
                    [arr.view("<i4") for arr in token_arrays], pa.list_(pa.int32())
                )
            yield batch.select(["doc_id", "start", "n_tokens"]).take(
                rows
            ).append_column("ids", ids)


def store_corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's offset, length and checksum."""
    location = new_scratch_path(spark, "tokens")
    tokenizer_file = installed_vocabulary("word_bpe_49k.json")
    documents = read_documents(spark, data_dir)
    write_token_files(documents, location, tokenizer_file, END_ID, by_word=True)
    stored = read_token_files(spark, location, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))
