"""Classify dead-letter causes from error text, training on manually labelled records."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnull,
    lit,
    log,
    log1p,
    max_by,
    struct,
    when,
    xxhash64,
    zip_with,
)

from rowyard.functions.error_text import error_shape, split_shape
from rowyard.operators.intermediate import MaterializedResult, materialize
from rowyard.operators.skew import lookup_join
from rowyard.sources.tables import read_table

TRAIN_BEFORE = datetime(2025, 3, 8, tzinfo=timezone.utc)
# Jelinek-Mercer smoothing: the weight of a term's overall frequency in its per-cause likelihood.
SMOOTHING = 0.1


@dataclass(frozen=True)
class CauseModel:
    """Naive Bayes model stored as a sparse table with one row per observed (term, cause) pair.

    Each weight is a log-likelihood ratio relative to a cause never seen with that term. Unobserved
    pairs therefore have zero weight, so the model scales to any number of terms and causes.
    """

    weights: MaterializedResult
    commonest_cause: str

    def predict(self, dead_letters: DataFrame) -> DataFrame:
        """Add ``predicted_cause`` based only on ``error_text``, scoring each error shape once."""
        normalized = dead_letters.withColumn("shape", error_shape(col("error_text")))
        terms = _explode_terms(normalized.select("shape").distinct())
        score = (F.sum("weight") + F.max("log_prior")).alias("score")
        scores = (
            lookup_join(terms, self.weights, "term")
            .groupBy("shape_id", "cause")
            .agg(score)
        )
        best_cause = max_by("cause", struct("score", "cause")).alias("predicted_cause")
        predictions = materialize(scores.groupBy("shape_id").agg(best_cause))
        keyed = normalized.withColumn("shape_id", xxhash64("shape"))
        cause = coalesce("predicted_cause", lit(self.commonest_cause)).alias(
            "predicted_cause"
        )
        return lookup_join(keyed, predictions, "shape_id", "left").select(
            *dead_letters.columns, cause
        )


def _explode_terms(shapes: DataFrame) -> DataFrame:
    """Explode each ``shape`` into one row per distinct unigram or bigram."""
    words = split_shape("shape")
    bigrams = zip_with(
        array_prepend(words, ""), words, lambda a, b: concat_ws(" ", a, b)
    )
    term = explode(array_distinct(concat(words, bigrams))).alias("term")
    return (
        shapes.withColumn("shape_id", xxhash64("shape")).select("*", term).drop("shape")
    )


def train(labelled: DataFrame) -> CauseModel | None:
    """Fit a model on ``error_text`` term counts per ``cause``. Return None for empty input.

    Records that differ only in masked values are aggregated into one weighted example.
    """
    shape = error_shape(col("error_text")).alias("shape")
    examples = materialize(labelled.groupBy(shape, "cause").count()).rows
    causes = materialize(
        examples.groupBy("cause").agg(F.sum("count").alias("of_cause"))
    )
    mode_expr = max_by("cause", struct("of_cause", "cause"))
    total, most_frequent_cause = causes.rows.agg(F.sum("of_cause"), mode_expr).first()
    if total is None:
        return None

    pair_counts = (
        _explode_terms(examples)
        .groupBy("term", "cause")
        .agg(F.sum("count").alias("of_both"))
    )
    pair_counts = materialize(pair_counts).rows
    terms = materialize(
        pair_counts.groupBy("term").agg(F.sum("of_both").alias("of_term"))
    )
    lift = col("of_both") / col("of_cause") * total / col("of_term")
    # Use decimals so that scores do not depend on summation order.
    weights = lookup_join(
        lookup_join(pair_counts, causes, "cause"), terms, "term"
    ).select(
        "term",
        "cause",
        log1p(lift * (1 - SMOOTHING) / SMOOTHING).cast("decimal(8,5)").alias("weight"),
        log("of_cause").cast("decimal(8,5)").alias("log_prior"),
    )
    return CauseModel(materialize(weights), most_frequent_cause)


def classify(
    dead_letters: DataFrame, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train on labels before the cutoff and predict all causes. Later labels form the test set."""
    subset = (
        when(isnull("cause"), "unlabelled")
        .when(col("failed_ts") < train_before, "train")
        .otherwise("test")
    )
    split = dead_letters.select(
        "letter_id", "error_text", "cause", subset.alias("subset")
    )
    model = train(split.filter(col("subset") == "train"))
    if model is None:
        return split.selectExpr(
            "letter_id", "subset", "CAST(NULL AS string) AS predicted_cause"
        )
    return model.predict(split).select("letter_id", "subset", "predicted_cause")


def classify_dead_letters(
    spark: SparkSession, data_dir: str, *, at: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict each dead letter's cause, training on labelled records that failed before ``at``."""
    return classify(
        read_table(spark, data_dir, "dead_letters", spread_by="letter_id"), at
    )
