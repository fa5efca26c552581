"""Deduplicate passages that occur in an earlier document, using fixed-size blocks as anchors.

Each text is split into blocks of half the window size, so every window contains a full block.

1. The first occurrence of each block is its anchor. Only anchors are indexed.
2. Every block-sized sliding window probes the index. Each probe has at most one hit, so the number
   of hits is linear rather than quadratic in the number of documents sharing a passage.
3. Hits on consecutive blocks are merged into runs. The source words around each run are joined to
   the probing text and compared word by word to find maximal exact matches.
4. Two later occurrences of a block may share context that the anchor lacks. The window then stays
   open (unresolved) in both, so matching open windows to each other finds all remaining duplicates.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    dense_rank,
    inline,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from rowyard.llm import corpus
from rowyard.llm.execution import map_texts, materialise
from rowyard.llm.groups import salted_join, with_group_aggregates
from rowyard.llm.kernels import anchors as kernels
from rowyard.operators.spans import merge_intervals
from rowyard.operators.unions import union_by_name

_WINDOWS_SCHEMA = "hash bigint, doc_id bigint, position int"
_EXTENDED_SCHEMA = (
    "doc_id bigint, text_key bigint, "
    "repeats array<struct<start bigint, end bigint, source_id bigint, source_start bigint>>, "
    "open_windows array<struct<position bigint, fingerprint struct<a bigint, b bigint>>>"
)
_EXCERPTS_SCHEMA = "doc_id bigint, start int, length int, source_id bigint, source_start int, words binary"
_WORDS_PER_REQUEST = 1 << 17
_BYTES_PER_WORD = 8


def find_repeats(
    documents: DataFrame, min_words: int = 13, passes: int = 3
) -> DataFrame:
    """Find passages of at least ``min_words`` words that occur in a document with a smaller id.

    Returns doc_id, text_key, start and end (word offsets, end exclusive), source_id and
    source_start. The spans cover every duplicate window and may overlap. Probes are shuffled in
    ``passes`` hash ranges, which reduces peak disk usage at the cost of one scan per pass.
    """
    if min_words < 1 or passes < 1:
        raise ValueError("A window needs a word, and the search a pass.")
    block_words = (min_words + 1) // 2
    texts = corpus.select_keyed_texts(documents).filter(col("doc_id").isNotNull())
    hits = _probe_anchors(texts.drop("text_key"), block_words, passes)
    excerpts = _fetch_excerpts(
        _merge_hits_into_runs(hits, block_words, min_words), texts
    )
    extend = partial(kernels.extend_hits, min_words=min_words)
    extended = materialise(
        map_texts(texts.join(excerpts, "doc_id"), extend, _EXTENDED_SCHEMA)
    )
    repeats = extended.select("doc_id", "text_key", inline("repeats"))
    return repeats.unionByName(_match_open_windows(extended, min_words))


def _probe_anchors(texts: DataFrame, block_words: int, passes: int) -> DataFrame:
    """Return doc_id, position, source_id and source_start for windows with an earlier anchor."""
    blocks = map_texts(
        texts, partial(kernels.list_blocks, block_words=block_words), _WINDOWS_SCHEMA
    )
    location = struct("doc_id", "position")
    earliest = (
        blocks.groupBy("hash")
        .agg(F.min(location).alias("first"))
        .select("hash", "first.*")
    )
    anchors = materialise(earliest.toDF("hash", "source_id", "source_start"))
    is_after_anchor = (col("doc_id") > col("source_id")) | (
        (col("doc_id") == col("source_id")) & (col("position") > col("source_start"))
    )

    def probe_hash_range(low: int, high: int) -> DataFrame:
        probe = partial(
            kernels.list_probes, block_words=block_words, low=low, high=high
        )
        index = anchors.filter(col("hash").between(low, high))
        hits = (
            map_texts(texts, probe, _WINDOWS_SCHEMA)
            .join(index, "hash")
            .filter(is_after_anchor)
        )
        return materialise(hits.drop("hash"))

    bounds = [(i << 64) // passes - (1 << 63) for i in range(passes + 1)]
    return union_by_name(
        probe_hash_range(low, end - 1) for low, end in zip(bounds, bounds[1:])
    )


def _merge_hits_into_runs(
    hits: DataFrame, block_words: int, min_words: int
) -> DataFrame:
    """Merge hits on consecutive blocks into runs, padded to cover every window containing a hit."""
    alignment_keys = ["doc_id", "source_id", "shift"]
    shifted = hits.withColumn("shift", col("position") - col("source_start"))
    rank = dense_rank().over(
        Window.partitionBy(*alignment_keys).orderBy("source_start")
    )
    with_run_id = shifted.withColumn("run", col("source_start") - rank * block_words)
    start = F.min("source_start") - (min_words - block_words)
    length = F.max("source_start") + min_words - start
    runs = with_run_id.groupBy(*alignment_keys, "run").agg(
        start.alias("first"), length.alias("length")
    )
    return materialise(runs.drop("run"))


def _fetch_excerpts(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect source excerpts per probing document, spreading skewed sources across tasks."""
    sized_runs = with_group_aggregates(
        runs, "source_id", "doc_id", demand=(F.sum, "length")
    )
    salt = pmod(xxhash64("doc_id", "shift"), ceil(col("demand") / _WORDS_PER_REQUEST))
    ranges = collect_list(struct("doc_id", "shift", "first", "length")).alias("wanted")
    size = (F.sum("length") * _BYTES_PER_WORD).alias("extra_bytes")
    requests = materialise(
        sized_runs.groupBy("source_id", salt.alias("piece")).agg(ranges, size)
    )
    sources = texts.select(col("doc_id").alias("source_id"), "text")
    requests_with_text = salted_join(requests, sources, "source_id", "piece")
    excerpts = materialise(
        map_texts(requests_with_text, kernels.cut_excerpts, _EXCERPTS_SCHEMA)
    )
    excerpt = struct(*excerpts.drop("doc_id").columns)
    return excerpts.groupBy("doc_id").agg(collect_list(excerpt).alias("excerpts"))


def _match_open_windows(extended: DataFrame, min_words: int) -> DataFrame:
    windows = extended.select("doc_id", "text_key", inline("open_windows"))
    location = struct("doc_id", "position")
    matched = with_group_aggregates(
        windows, "fingerprint", "doc_id", first=(F.min, location)
    )
    return matched.filter("first.doc_id < doc_id").select(
        "doc_id",
        "text_key",
        col("position").alias("start"),
        (col("position") + min_words).alias("end"),
        col("first.doc_id").alias("source_id"),
        col("first.position").alias("source_start"),
    )


def drop_repeated_passages(
    documents: DataFrame, min_words: int = 13, passes: int = 3
) -> DataFrame:
    """Add n_words, n_removed, removed (word spans) and kept_text (remaining words, space-joined).

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is in a window
    of ``min_words`` words that also occurs in the original text of a document with a smaller id.
    Duplicates within a document or between rows with the same id are therefore kept. Rows with a
    null id are excluded from matching. A null or empty text has no words.
    """
    repeats = find_repeats(documents, min_words, passes)
    keys = ["doc_id", "text_key"]
    spans = merge_intervals(
        repeats.select(*keys, "start", "end").toDF(*keys, "low", "high"), keys, reach=0
    )
    span = struct(col("low").alias("start"), col("high").alias("end"))
    doc_spans = spans.groupBy(*keys).agg(sort_array(collect_list(span)).alias("spans"))
    return corpus.with_joined_results(
        documents, materialise(doc_spans), _build_substring_dedup_columns
    )


def _build_substring_dedup_columns(found: Column) -> dict[str, Column]:
    spans = coalesce(found["spans"], array())
    remove_spans_udf = arrow_udf(
        kernels.remove_spans, "n_words bigint, kept_text binary"
    )
    deduplicated = remove_spans_udf(corpus.text_or_empty().cast("binary"), spans)
    lengths = transform(spans, lambda span: span.end - span.start)
    return {
        "n_words": deduplicated["n_words"],
        "n_removed": aggregate(lengths, lit(0).cast("bigint"), lambda acc, x: acc + x),
        "removed": spans,
        "kept_text": deduplicated["kept_text"].cast("string"),
    }


def dedup_corpus_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and a checksum of the remaining text."""
    return drop_repeated_passages(corpus.read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )
