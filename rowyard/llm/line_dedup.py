"""Line-level deduplication of boilerplate such as menus, footers and licence notices.

The corpus is added to a ``LineIndex`` in batches by descending doc_id, so each line is retained in
the first document it is seen in. Only hashes are shuffled until the last step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from rowyard.functions.binding import bind
from rowyard.functions.text import lower_ascii
from rowyard.llm import corpus
from rowyard.llm.execution import materialise
from rowyard.llm.groups import with_group_aggregates
from rowyard.llm.line_index import LineIndex
from rowyard.operators.unions import union_by_name
from rowyard.session import new_scratch_path


def hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return doc_id, text_key, line_no and a 128-bit line_hash for each normalised line.

    Lines shorter than ``min_chars`` after trimming and rows with a null doc_id are skipped.
    """
    exploded = posexplode(split(corpus.text_or_empty(), "\n")).alias("line_no", "line")
    lines = documents.select(*corpus.row_key(), exploded).filter(
        col("doc_id").isNotNull()
    )
    stripped = btrim("line", lit(corpus.BLANKS))
    dedup_key = lower_ascii(stripped)
    line_hash = unhex(substring(sha2(dedup_key, 256), 1, 32)).alias("line_hash")
    eligible_lines = lines.filter(length(stripped) >= min_chars)
    return eligible_lines.select("doc_id", "text_key", "line_no", line_hash)


def drop_common_lines(
    documents: DataFrame, min_chars: int = 20, min_documents: int = 3, batches: int = 4
) -> DataFrame:
    """Add n_lines, n_dropped and kept_text, the remaining lines joined by newlines.

    A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. If a
    key has at least ``min_chars`` code points and appears in at least ``min_documents`` documents,
    its lines are dropped from all but the one with the largest doc_id. ``batches`` does not affect
    the result.

    A null or empty text counts as one empty line. Rows that share a doc_id count as one document.
    Rows with a null doc_id are neither counted nor changed.
    """
    spark = documents.sparkSession
    lines = materialise(hash_lines(documents, min_chars))
    index = LineIndex(spark, new_scratch_path(spark, "line-index"))
    numbered_batches = enumerate(_split_by_id_descending(lines, batches))
    duplicates = union_by_name(
        index.add(batch_id, batch) for batch_id, batch in numbered_batches
    )

    positions = collect_list(struct("text_key", "line_no")).alias("places")
    duplicates_by_doc = materialise(
        duplicates.groupBy("line_hash", "doc_id").agg(positions)
    )
    with_counts = with_group_aggregates(
        duplicates_by_doc, "line_hash", "doc_id", others=(F.sum, lit(1))
    )
    common_lines = with_counts.filter(col("others") + 1 >= min_documents)
    dropped_lines = (
        common_lines.select("doc_id", inline("places"))
        .groupBy("doc_id", "text_key")
        .agg(collect_set("line_no").alias("dropped"))
    )
    return corpus.with_joined_results(
        documents, dropped_lines, _build_line_dedup_columns
    )


def _split_by_id_descending(lines: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split lines into doc_id ranges with roughly equal row counts, highest range first."""
    doc_id = col("doc_id")
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    boundaries = sorted(
        set(lines.agg(percentile_approx(doc_id, quantiles)).first()[0] or ())
    )[:-1]
    batches = []
    for boundary in reversed(boundaries):
        batches.append(lines.filter(doc_id > boundary))
        lines = lines.filter(doc_id <= boundary)
    return [*batches, lines]


def _build_line_dedup_columns(found: Column) -> dict[str, Column]:
    text = corpus.text_or_empty()
    lines = split(text, "\n")

    def build_kept_text(line_array: Column) -> Column:
        kept_indices = array_except(
            sequence(lit(0), size(line_array) - 1), found["dropped"]
        )
        return array_join(transform(kept_indices, lambda i: line_array[i]), "\n")

    return {
        "n_lines": size(lines).cast("bigint"),
        "n_dropped": coalesce(array_size(found["dropped"]), lit(0)).cast("bigint"),
        "kept_text": when(found.isNull(), text).otherwise(bind(lines, build_kept_text)),
    }


def dedup_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a checksum of the remaining text."""
    return drop_common_lines(corpus.read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )
