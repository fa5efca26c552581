"""Score text toxicity with a small convolutional network and apply per-language thresholds.

The model is trained on a bounded sample and has a fixed size of 16 MiB. Scores depend only on the
text. The rejection threshold is calibrated per language on all labelled documents.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    explode,
    floor,
    lit,
    make_valid_utf8,
    min_by,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from rowyard.llm import corpus
from rowyard.llm.execution import (
    SLICE_BYTES,
    apply_to_text,
    materialise,
    release_memory,
    ship_library,
)
from rowyard.llm.kernels.arrays import as_bytes, bounded_slices
from rowyard.llm.kernels.convnet import ConvNet, embedding_rows
from rowyard.operators.intermediate import materialize
from rowyard.operators.skew import lookup_join

DEFAULT_THRESHOLD = 0.3

_THRESHOLD_STEPS = 100
# Regularise towards the default threshold: a deviation must save this many errors per unit.
_DISTANCE_PENALTY = 4

Example = tuple[np.ndarray, int]


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_bytes: int = 32 << 20,
    steps: int = 600,
) -> ConvNet:
    """Train a classifier in a single task on full texts labelled 0 or 1, sampled by doc_id hash.

    Each class gets half of ``max_examples`` and ``max_bytes``, and the intercept is then corrected
    for the true class prior. Texts are deduplicated within each class. If either class is missing,
    the model gives every text the same low score.
    """
    labels = corpus.deduplicate_labels(labels).join(
        documents.select("doc_id"), "doc_id", "semi"
    )
    labels = materialise(labels.withColumn("draw", xxhash64("doc_id")))
    clean, toxic = (
        labels.filter(col("label") == label).orderBy("draw").limit(max_examples // 2)
        for label in (0, 1)
    )
    text = make_valid_utf8(corpus.text_or_empty()).alias("text")
    sample = documents.select("doc_id", text).join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    positive_rate = labels.agg(avg("label")).first()[0]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model := _fit(
            list(_select_examples(batches, max_bytes // 2)), positive_rate, steps
        ):
            yield pa.record_batch(
                [[zlib.compress(pickle.dumps(model), 1)]], ["network"]
            )
        release_memory()

    ship_library(documents.sparkSession)
    sorted_sample = sample.repartition(1).sortWithinPartitions("draw", "text")
    fitted = sorted_sample.mapInArrow(fit, "network binary").collect()
    return (
        pickle.loads(zlib.decompress(fitted[0].network))
        if fitted
        else ConvNet(prior=0.01)
    )


def _select_examples(
    batches: Iterator[pa.RecordBatch], bytes_per_class: int
) -> Iterator[Example]:
    """Yield distinct examples in input order, skipping any that exceed the class's byte budget."""
    budget = [bytes_per_class, bytes_per_class]
    seen = set()
    for batch in batches:
        for row_slice in bounded_slices(batch["text"], SLICE_BYTES):
            texts = batch["text"][row_slice]
            labels = batch["label"][row_slice].to_pylist()
            for text, features, label in zip(
                as_bytes(texts), embedding_rows(texts), labels
            ):
                if (
                    len(text) <= budget[label]
                    and (key := (label, xxh3_128_digest(text))) not in seen
                ):
                    seen.add(key)
                    budget[label] -= len(text)
                    yield features, label


def _fit(
    examples: list[Example], positive_rate: float | None, steps: int
) -> ConvNet | None:
    labels = np.array([label for _, label in examples])
    if len(set(labels)) < 2:
        return None
    model = ConvNet(prior=labels.mean())
    model.fit([features for features, _ in examples], labels, steps)
    model.intercept += _logit(positive_rate) - _logit(labels.mean())
    return model


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def score_toxicity(documents: DataFrame, model: ConvNet) -> DataFrame:
    """Add a ``score`` from 0 to 1 based on each row's full text, treating null as empty."""
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.round(broadcast_model.value.score(embedding_rows(texts)), 6))

    return documents.withColumn(
        "score", apply_to_text(spark, score, corpus.text_or_empty(), "double")
    )


def _language_key() -> Column:
    return coalesce(col("lang"), lit(""))


def calibrate_thresholds(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the error-minimising threshold per labelled lang, treating a null lang as empty."""
    score_bin = floor(col("score") * _THRESHOLD_STEPS).alias("step")
    binned = scored.select("doc_id", _language_key().alias("lang"), score_bin)
    labelled = binned.join(corpus.deduplicate_labels(labels), "doc_id")
    candidates = (
        labelled.groupBy("lang", "step", "label")
        .count()
        .withColumn("cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1))))
    )
    is_misclassified = (col("step") >= col("cut")) != (col("label") == 1)
    threshold = (col("cut") / _THRESHOLD_STEPS).alias("threshold")
    errors = F.sum(col("count") * is_misclassified.cast("int")).alias("errors")
    cost = col("errors") + _DISTANCE_PENALTY * F.abs(
        col("threshold") - DEFAULT_THRESHOLD
    )
    best_threshold = min_by("threshold", struct(cost, "threshold")).alias("threshold")
    return (
        candidates.groupBy("lang", threshold)
        .agg(errors)
        .groupBy("lang")
        .agg(best_threshold)
    )


def apply_toxicity_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add each row's per-language ``threshold`` (or the default) and a ``rejected`` flag."""
    join_key = corpus.temp_column_name()
    threshold_col = corpus.temp_column_name()
    lookup = materialize(
        thresholds.select("lang", "threshold").toDF(join_key, threshold_col)
    )
    packed = scored.select(struct("*").alias("row"), _language_key().alias(join_key))
    joined = lookup_join(packed, lookup, join_key, "left").select(
        "row.*", threshold_col
    )
    threshold = coalesce(col(threshold_col), lit(DEFAULT_THRESHOLD))
    output_columns = {"threshold": threshold, "rejected": col("score") >= threshold}
    return joined.withColumns(output_columns).drop(threshold_col)


def _verdicts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    scored = score_toxicity(documents, train_classifier(documents, labels))
    scores = materialise(scored.select(*corpus.row_key(), "lang", "score"))
    return apply_toxicity_thresholds(scores, calibrate_thresholds(scores, labels))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labels and filter out rejected rows, preserving all input columns.

    Rows with the same id and text are kept or dropped together.
    """
    rejected = (
        _verdicts(documents, labels).filter("rejected").select("doc_id", "text_key")
    )
    keep_col = corpus.temp_column_name()
    flagged = corpus.with_joined_results(
        documents, rejected.distinct(), lambda result: {keep_col: result.isNull()}
    )
    return flagged.filter(keep_col).drop(keep_col)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.read_labels(spark, data_dir, "toxic").filter(~is_held_out())


def score_corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and predictions at the default and per-language thresholds."""
    documents = corpus.read_documents(spark, data_dir)
    return _verdicts(documents, read_training_labels(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )
