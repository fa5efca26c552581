"""Corpus table readers and column expressions shared by all text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from rowyard.sources.tables import repartition_if_small

BLANKS = " \t\n\x0b\x0c\r"

ColumnBuilder = Callable[[Column], dict[str, Column]]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus from ``data_dir``: doc_id, text, lang, source, n_chars."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return repartition_if_small(documents, data_dir, "documents", "doc_id")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``quality`` or ``toxic`` labels as doc_id and label. Not all documents are labelled."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", col(label_col).alias("label"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training: item_id, text."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Keep one label per document, preferring 1 over 0 and dropping all other labels."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def row_key() -> list[Column]:
    """Return the composite key (doc_id, text_key), which handles null or duplicate ids."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_key"),
    ]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select doc_id, text_key and text, replacing null text with an empty string."""
    return documents.select(*row_key(), text_or_empty().alias("text"))


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_derived_columns(
    documents: DataFrame, value: Column, build_columns: ColumnBuilder
) -> DataFrame:
    """Add several columns derived from a single expensive expression."""
    temp_col = temp_column_name()
    return (
        documents.withColumn(temp_col, value)
        .withColumns(build_columns(col(temp_col)))
        .drop(temp_col)
    )


def with_joined_results(
    documents: DataFrame, results: DataFrame, build_columns: ColumnBuilder
) -> DataFrame:
    """Left-join ``results``, which must be unique on ``row_key``, and add columns derived from it.

    ``build_columns`` receives the matching result as a struct, or null for unmatched rows.
    """
    id_col = temp_column_name()
    key_col = temp_column_name()
    result_col = temp_column_name()
    result = col(result_col)
    keyed = documents.withColumns(dict(zip((id_col, key_col), row_key())))
    join_condition = col(id_col).eqNullSafe(result["doc_id"]) & (
        col(key_col) == result["text_key"]
    )
    joined = keyed.join(
        results.select(struct("*").alias(result_col)), join_condition, "left"
    )
    return joined.withColumns(build_columns(result)).drop(id_col, key_col, result_col)
