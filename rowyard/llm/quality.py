"""Quality filtering with two base rules and a learned decision list, using only Spark SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from rowyard.functions.binding import bind
from rowyard.llm import corpus
from rowyard.llm.decision_list import DecisionList, learn_decision_list
from rowyard.llm.execution import materialise

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Features available to the learned rules, as (numerator, denominator) pairs of counts.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
}


def measure_texts(documents: DataFrame) -> DataFrame:
    """Add ``counts``, a struct of statistics over each full text, all zero if it is null or empty.

    Words are split on ASCII whitespace, and blank lines are ignored. n_dup_lines counts lines that
    duplicate an earlier line. n_repeat_words counts words covered by a repeated word trigram.
    """
    text = corpus.text_or_empty()
    words = corpus.split_words(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    # Strip lowercase letters and whitespace, the bulk of a text, so character counts scan less data.
    other_chars = regexp_replace(text, r"[a-z\s]+", "")
    parts = struct(
        words.alias("words"), lines.alias("lines"), other_chars.alias("marks")
    )
    return documents.withColumn("counts", bind(parts, _build_counts_struct))


def _build_counts_struct(parts: Column) -> Column:
    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(parts["marks"], f"[^{char_class}]+", ""))

    words, lines = parts["words"], parts["lines"]
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > 3, bind(words, _count_repeated_words)
        ).otherwise(0),
        "n_lines": size(lines),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_digits": count_chars(r"\p{Nd}"),
        "n_punctuation": count_chars(r"\p{P}"),
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    All trigrams are sorted by a 32-bit hash to find candidate duplicates. Only those few are then
    sorted by text and compared exactly.
    """

    def get_trigram(start: Column) -> Column:
        return concat_ws(" ", words[start], words[start + 1], words[start + 2])

    def unpack_start(entry: Column) -> Column:
        return entry.bitwiseAND(0xFFFFFFFF).cast("int")

    packed_hashes = transform(
        sequence(lit(0), size(words) - 3),
        lambda i: shiftleft(xxhash64(get_trigram(i)), 32).bitwiseOR(i),
    )
    candidates = _filter_duplicate_keys(
        packed_hashes, lambda entry: shiftright(entry, 32)
    )
    trigrams = transform(
        transform(candidates, unpack_start),
        lambda i: struct(get_trigram(i).alias("words"), i.alias("start")),
    )
    starts = _filter_duplicate_keys(trigrams, lambda entry: entry["words"])["start"]
    return size(
        array_distinct(flatten(transform(starts, lambda i: sequence(i, i + 2))))
    )


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by their key first."""

    def select_duplicates(sorted_entries: Column) -> Column:
        repeat_indices = F.filter(
            sequence(lit(1), size(sorted_entries) - 1),
            lambda i: key(sorted_entries[i]) == key(sorted_entries[i - 1]),
        )
        indices = array_distinct(
            flatten(transform(repeat_indices, lambda i: array(i - 1, i)))
        )
        return when(
            size(sorted_entries) > 1, transform(indices, lambda i: sorted_entries[i])
        )

    return coalesce(bind(sort_array(entries), select_duplicates), array())


def _ratios() -> dict[str, Column]:
    counts = col("counts")
    return {
        name: try_divide(counts[num], counts[denom])
        for name, (num, denom) in RATIOS.items()
    }


def _fails_base_rules() -> Column:
    n_words = col("counts.n_words")
    n_repeated = col("counts.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)


def learn_quality_rules(text_stats: DataFrame, labels: DataFrame) -> DecisionList:
    """Train a decision list to predict label 0 on all labelled texts that pass the base rules."""
    features = (
        text_stats.filter(~_fails_base_rules())
        .withColumns(_ratios())
        .select("doc_id", *RATIOS)
    )
    examples = materialise(features.join(corpus.deduplicate_labels(labels), "doc_id"))
    return learn_decision_list(examples, list(RATIOS), col("label") == 0)


def apply_quality_rules(text_stats: DataFrame, rules: DecisionList) -> DataFrame:
    """Add base_failed, rule (the first learned rule to reject an otherwise passing text) and kept.

    Each row is evaluated on its own text, regardless of its doc_id or any duplicate rows. A null or
    empty text fails the base rules.
    """
    rule = when(~_fails_base_rules(), rules.first_match(_ratios()))
    return text_stats.withColumns(
        {
            "base_failed": _fails_base_rules(),
            "rule": rule,
            "kept": ~_fails_base_rules() & rule.isNull(),
        }
    )


def filter_corpus_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned rules."""
    documents = corpus.read_documents(spark, data_dir)
    text_stats = materialise(measure_texts(documents).select("doc_id", "counts"))
    rules = learn_quality_rules(
        text_stats, corpus.read_labels(spark, data_dir, "quality")
    )
    count_columns = (f"counts.{name}" for name in BASE_COUNTS)
    return apply_quality_rules(text_stats, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rule"
    )
