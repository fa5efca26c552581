"""Detect documents that contain benchmark items, allowing for typos and case or punctuation changes.

Items are normalised and broadcast in size-limited blocks, without splitting any item. Each block
takes one scan of the corpus (see ``kernels.qgrams``, and ``kernels.phrases`` for short items).
Only the matches are shuffled.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from rowyard.llm import corpus
from rowyard.llm.execution import apply_to_text, map_texts, materialise
from rowyard.llm.groups import salted_join
from rowyard.llm.kernels.phrases import PhraseIndex
from rowyard.llm.kernels.qgrams import PassageIndex, fold
from rowyard.operators.unions import union_by_name

_MATCHES_SCHEMA = (
    "doc_id bigint, text_key bigint, item_id bigint, start int, end int, edits int"
)


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a benchmark item. Character counts refer to normalised text.

    A passage or excerpt of m characters, starting at any offset in the item, must match within
    ``min(m * error_rate, m // q - 2)`` edits. An excerpt is about 13 words long; the longer passage
    also tolerates clustered edits. Shorter items are matched in full. An exact match of
    ``exact_words`` consecutive words also counts, regardless of its length.

    Items shorter than ``min_item_chars`` must match exactly, on word boundaries. If such an item
    occurs in more than ``common_texts`` distinct texts, and these exceed ``common_share`` of the
    corpus, it is treated as a common phrase: its matches are reported but not flagged as leaks.
    """

    passage_chars: int = 100
    min_item_chars: int = 32
    error_rate: float = 0.1
    q: int = 8
    excerpt_chars: int = 75
    exact_words: int = 13
    common_texts: int = 10
    common_share: float = 0.001

    def __post_init__(self) -> None:
        if not 4 <= 2 * self.q <= self.min_item_chars <= self.passage_chars:
            raise ValueError("Need 4 <= 2 * q <= min_item_chars <= passage_chars.")
        if self.excerpt_chars < 2 * self.q or 2 * self.exact_words <= self.q:
            raise ValueError("Need 2 * q <= excerpt_chars and q < 2 * exact_words.")
        if self.error_rate < 0:
            raise ValueError("The error rate cannot be negative.")

    def is_short(self, item: str) -> bool:
        return len(item) < self.min_item_chars

    def index(self, items: Sequence[str]) -> PassageIndex | PhraseIndex:
        """Build a search index over normalised items, which must be all short or all long."""
        if self.is_short(items[0]):
            return PhraseIndex(items)
        window_chars = self.passage_chars, self.excerpt_chars
        return PassageIndex(
            items, self.q, self.error_rate, window_chars, self.exact_words
        )


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of normalised items and their ids. Each worker builds the index lazily."""

    item_ids: tuple[int | None, ...]
    items: tuple[str, ...]
    quotation: MatchCriteria

    @cached_property
    def _index(self) -> PassageIndex | PhraseIndex:
        return self.quotation.index(self.items)

    def search(self, batch: pa.RecordBatch) -> list:
        spans = {}
        for row_idx, item_idx, start, end, edits in self._index.search(
            batch["text"].to_pylist()
        ):
            key = row_idx, self.item_ids[item_idx]
            min_start, max_end, min_edits = spans.get(key, (start, end, edits))
            spans[key] = min(min_start, start), max(max_end, end), min(min_edits, edits)
        matches = [(*key, *span) for key, span in spans.items()]
        row_indices, *columns = (
            [match[field] for match in matches] for field in range(5)
        )
        keys = batch.select(["doc_id", "text_key"]).take(
            pa.array(row_indices, pa.int64())
        )
        return [*keys.columns, *columns]


def mark_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    block_passages: int = 20_000,
) -> DataFrame:
    """Add ``contaminated`` and ``quotes`` by matching against a benchmark of (item_id, text).

    ``quotes`` has one entry per matched item: item_id, the start and end (in code points) of the
    span covering its matches, and their minimum edit distance. A row is contaminated if it matches
    any item that is not a common phrase. Rows are evaluated independently, regardless of their ids
    or duplicates. Documents and items with no letters or digits never match. Items with the same
    id, including null, are treated as one. Each corpus scan searches for a block of items totalling
    about ``block_passages`` passages in length.
    """
    texts = corpus.select_keyed_texts(documents).withColumn(
        "text", make_valid_utf8("text")
    )
    long_matches = [
        documents.sparkSession.createDataFrame([], _MATCHES_SCHEMA).limit(0)
    ]
    short_matches = []
    for block in _iter_benchmark_blocks(benchmark, criteria, block_passages):
        (short_matches if criteria.is_short(block.items[0]) else long_matches).append(
            _search_block(texts, block)
        )
    matches = union_by_name(long_matches).withColumn("leak", lit(True))
    if short_matches:
        matches = matches.unionByName(
            _flag_short_item_leaks(
                union_by_name(short_matches), texts.count(), criteria
            )
        )
    matches = matches.groupBy("doc_id", "text_key", "item_id").agg(
        *(F.min(name).alias(name) for name in ("start", "edits")),
        *(F.max(name).alias(name) for name in ("end", "leak")),
    )
    quotes = sort_array(collect_list(struct("item_id", "start", "end", "edits")))
    results = matches.groupBy("doc_id", "text_key").agg(
        quotes.alias("quotes"), F.max("leak").alias("leak")
    )

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "contaminated": coalesce(result["leak"], lit(False)),
            "quotes": coalesce(result["quotes"], array()),
        }

    return corpus.with_joined_results(documents, results, build_columns)


def _flag_short_item_leaks(
    matches: DataFrame, corpus_size: int, criteria: MatchCriteria
) -> DataFrame:
    """Add ``leak`` to short-item matches, false for common phrases. Duplicate texts count once."""
    keyed_matches = matches.withColumns(
        {"item": struct("item_id"), "copy": xxhash64("doc_id")}
    )
    text_counts = keyed_matches.groupBy("item").agg(
        count_distinct("text_key").alias("texts")
    )
    max_texts = max(criteria.common_texts, criteria.common_share * corpus_size)
    joined = salted_join(keyed_matches, text_counts, "item", "copy")
    return joined.select(*matches.columns, (col("texts") <= max_texts).alias("leak"))


def _iter_benchmark_blocks(
    benchmark: DataFrame, criteria: MatchCriteria, block_passages: int
) -> Iterator[_BenchmarkBlock]:
    def normalise_items(items: pa.Array) -> pa.Array:
        return pa.array(map(fold, items.to_pylist()), pa.string())

    normalised = apply_to_text(
        benchmark.sparkSession, normalise_items, corpus.text_or_empty(), "string"
    )
    rows = benchmark.select(col("item_id").cast("bigint"), normalised).toLocalIterator()
    blocks, block_chars = defaultdict(list), Counter()
    for item_id, item in rows:
        if not item:
            continue
        is_short = criteria.is_short(item)
        blocks[is_short].append((item_id, item))
        block_chars[is_short] += max(len(item), criteria.passage_chars)
        if block_chars[is_short] >= block_passages * criteria.passage_chars:
            del block_chars[is_short]
            yield _BenchmarkBlock(*zip(*blocks.pop(is_short)), criteria)
    for block in blocks.values():
        yield _BenchmarkBlock(*zip(*block), criteria)


def _search_block(texts: DataFrame, block: _BenchmarkBlock) -> DataFrame:
    broadcast_block = texts.sparkSession.sparkContext.broadcast(block)
    try:
        return materialise(
            map_texts(
                texts,
                lambda batch: broadcast_block.value.search(batch),
                _MATCHES_SCHEMA,
            )
        )
    finally:
        broadcast_block.destroy()


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and matches, formatted as item:start:end:edits."""
    documents = corpus.read_documents(spark, data_dir)
    marked = mark_contaminated(documents, corpus.read_benchmark(spark, data_dir))
    formatted_quotes = transform(
        "quotes",
        lambda quote: concat_ws(
            ":", quote.item_id, quote.start, quote.end, quote.edits
        ),
    )
    return marked.select(
        "doc_id",
        "contaminated",
        size("quotes").cast("bigint").alias("n_items"),
        array_join(formatted_quotes, ",").alias("quotes"),
    )
