"""Unsupervised clustering of free-text error messages into recurring templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from rowyard.functions.error_text import WILDCARD, error_shape, split_shape
from rowyard.operators.intermediate import materialize
from rowyard.operators.skew import lookup_join
from rowyard.sources.tables import read_table

# A position is variable if otherwise identical errors have at least this many distinct words there.
MIN_VARIANTS = 4


def _aggregate_letter_stats(rows: DataFrame, group_col: str) -> DataFrame:
    return rows.groupBy(group_col).agg(
        F.sum("letters").alias("letters"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example_letter_id").alias("example_letter_id"),
    )


def _with_signature(shapes: DataFrame) -> DataFrame:
    """Add a signature that XORs each shape's positional word hashes. Wildcards hash to zero."""

    def hash_word(word: Column, position: Column) -> Column:
        return when(word == WILDCARD, 0).otherwise(xxhash64(word, position))

    signature = aggregate(
        "hashes", xxhash64(size("hashes")), lambda a, b: a.bitwiseXOR(b)
    )
    hashed = shapes.withColumn("hashes", transform(split_shape("shape"), hash_word))
    return hashed.withColumn("signature", signature)


def _find_variable_positions(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Return the word position most likely to be a variable in each shape, if any.

    XORing a word's hash out of a signature is equivalent to replacing that word with a wildcard.
    Grouping on the resulting signature finds similar shapes without pairwise comparisons.
    """
    candidates = (
        shapes.select(
            "signature", "letters", posexplode("hashes").alias("position", "hash")
        )
        .filter("hash != 0")
        .selectExpr("signature", "letters", "position", "signature ^ hash AS family")
    )
    clusters = (
        candidates.unionByName(
            shapes.selectExpr("signature AS family", "letters"),
            allowMissingColumns=True,
        )
        .groupBy("family")
        .agg(
            F.sum("letters").alias("support"),
            count("position").alias("variants"),
            bool_or(isnull("position")).alias("seen_masked"),
        )
        .filter(col("variants") >= when(col("seen_masked"), 1).otherwise(min_variants))
    )
    best = max_by("position", struct("support", "family")).alias("position")
    return (
        lookup_join(candidates, materialize(clusters), "family")
        .groupBy("signature")
        .agg(best)
    )


def error_templates(
    dead_letters: DataFrame, min_variants: int = MIN_VARIANTS
) -> DataFrame:
    """Return error templates with their record count, first and last occurrence, and an example.

    Recognizable values are masked first. Other words are masked if otherwise identical errors have
    a wildcard or many distinct words at that position. Each iteration masks at most one word per
    template, until convergence. Records without error text map to the empty template.
    """
    initial_stats = dead_letters.select(
        error_shape(col("error_text")).alias("shape"),
        lit(1).alias("letters"),
        col("failed_ts").alias("first_seen"),
        col("failed_ts").alias("last_seen"),
        col("letter_id").alias("example_letter_id"),
    )
    masked_words = transform(
        split_shape("shape"),
        lambda word, i: when(i == col("position"), WILDCARD).otherwise(word),
    )
    shapes = initial_stats
    while True:
        shapes = materialize(
            _with_signature(_aggregate_letter_stats(shapes, "shape"))
        ).rows
        positions = materialize(_find_variable_positions(shapes, min_variants)).rows
        if positions.isEmpty():
            break
        with_position = shapes.join(positions, "signature", "left")
        shapes = with_position.withColumn("shape", concat_ws(" ", masked_words))
    templates = shapes.drop("hashes", "signature").withColumnRenamed(
        "shape", "template"
    )
    return templates.select(xxhash64("template").alias("template_id"), "*")


def group_error_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dead letters by error template. A recent ``first_seen`` indicates a new error type."""
    return error_templates(
        read_table(spark, data_dir, "dead_letters", spread_by="letter_id")
    )
