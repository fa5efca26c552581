"""Corpus pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared
directory and read back, so losing an executor only requires recomputing the current stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from rowyard.llm import bpe, corpus, toxicity
from rowyard.llm.decontamination import mark_contaminated
from rowyard.llm.execution import materialise
from rowyard.llm.line_dedup import drop_common_lines
from rowyard.llm.near_dedup import mark_near_duplicates

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a ``doc`` struct so operators cannot overwrite them."""
    other_cols = [docs[i] for i, name in enumerate(docs.columns) if name != "text"]
    return docs.select("doc_id", "text", struct(*other_cols).alias("doc"))


def _unnest_columns(rows: DataFrame, original: DataFrame) -> DataFrame:
    columns = (
        name if name == "text" else col("doc")[name].alias(name)
        for name in original.columns
    )
    return rows.select(*columns)


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic. Keep all rows if the labels lack either class."""
    return toxicity.drop_toxic(docs, toxicity.read_training_labels(spark, sf_dir))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove common lines from each text and update n_chars, keeping rows that become empty.

    Rows with no lines removed are unchanged, so null text stays null.
    """
    changed = col("n_dropped") > 0
    kept_text = col("kept_text")
    n_chars = when(changed, length(kept_text)).otherwise(col("doc.n_chars"))
    updates = {
        "text": when(changed, kept_text).otherwise(col("text")),
        "doc": col("doc").withField("n_chars", n_chars),
    }
    return _unnest_columns(
        drop_common_lines(_nest_columns(docs)).withColumns(updates), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id per near-duplicate cluster, plus all rows with no words or no ID."""
    return _unnest_columns(
        mark_near_duplicates(_nest_columns(docs)).filter("kept"), docs
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with benchmark text. Null and empty texts are kept."""
    flagged = mark_contaminated(
        _nest_columns(docs), corpus.read_benchmark(spark, sf_dir)
    )
    return _unnest_columns(flagged.filter("NOT contaminated"), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token IDs with checksums of the IDs and decoded text. Treat null text as empty."""
    encoded = bpe.encode_documents(docs, bpe.multilingual_rank_file(), decode=True)
    return encoded.select("doc_id", *bpe.token_digests(), "ids")


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result."""
    docs = corpus.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
