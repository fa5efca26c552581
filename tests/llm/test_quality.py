"""Test quality metrics against a brute-force reference, and learned rules on held-out data."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from rowyard.llm import quality
from rowyard.llm.corpus import read_documents, read_labels
from rowyard.llm.decision_list import DecisionList, learn_decision_list
from rowyard.llm.execution import materialise
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    verify_and_collect_results,
    split_words,
)
from tests.support import to_multiset, create_df, get_physical_plan, collect_records

EXAMPLES_SCHEMA = "a double, b double, c double, bad boolean"


def brute_force_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    starts = [i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(3)}
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    counts = sum(map(len, words)), n_symbols, len(lines) - len(set(lines))
    return (
        len(words),
        *counts,
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_and_base_rules_match_brute_force_without_python_udfs_or_shuffles(
    spark,
):
    rng, alphabet = random.Random(0), [*"aab#<É😀", *"    \n\n\t\r\x0b\u00a0"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(200)]
    texts += [
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "z " * 30_000,
        generate_text(0, 49),
        generate_text(0, 50),
    ]
    texts += [
        f"{generate_text(1, 15)} {generate_text(2, n_middle_words)} {generate_text(1, 15)}"
        for n_middle_words in (29, 30)
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    result_df = quality.apply_quality_rules(
        quality.measure_texts(create_documents_df(spark, rows)), DecisionList()
    )
    results = verify_and_collect_results(
        result_df, "counts", "base_failed", "kept", "rule"
    )
    assert to_multiset(row[:2] for row in results) == to_multiset(rows)
    for _, text, counts, base_failed, kept, rule in results:
        assert (
            *(counts[name] for name in quality.BASE_COUNTS),
            base_failed,
        ) == brute_force_quality_metrics(text)
        assert (kept, rule) == (not base_failed, None)
    assert not any(
        operator in get_physical_plan(result_df) for operator in ("Python", "Exchange")
    )


def test_learns_conjunction_and_threshold_from_noisy_labels(spark):
    def generate_examples(count, noise_rate):
        for _ in range(count):
            a = rng.random()
            b = rng.uniform(-50, 50)
            c = rng.choice([rng.random(), None, math.nan])
            is_bad = (a > 0.6 and b <= -10) or (c or 0) > 0.8
            yield a, b, c, is_bad != (rng.random() < noise_rate)

    rng = random.Random(0)
    train_df = create_df(
        spark,
        EXAMPLES_SCHEMA,
        [*generate_examples(3_000, 0.03), (math.inf, 0.0, 0.0, None)],
    )
    decision_list = learn_decision_list(train_df, ["a", "b", "c"], col("bad"))
    assert [
        {condition.statistic for condition in rule.conditions}
        for rule in decision_list.rules[:2]
    ] == [
        {"a", "b"},
        {"c"},
    ]
    held_out_df = create_df(spark, EXAMPLES_SCHEMA, generate_examples(1_000, 0))
    assert (
        held_out_df.filter(
            decision_list.first_match(held_out_df).isNotNull() == col("bad")
        ).count()
        >= 980
    )


@pytest.mark.parametrize("labels", [[], [True] * 9, [False] * 9, [None] * 9])
def test_learns_no_rules_when_a_class_is_missing(spark, labels):
    train_df = create_df(
        spark,
        EXAMPLES_SCHEMA,
        [(float(n), 0.0, None, is_bad) for n, is_bad in enumerate(labels)],
    )
    assert learn_decision_list(train_df, ["a", "b", "c"], col("bad")) == DecisionList()


def test_empty_input_returns_no_rows(spark):
    metrics_df = quality.measure_texts(create_documents_df(spark, []))
    labels_df = create_df(spark, "doc_id bigint, label int", [(1, 0), (None, None)])
    assert quality.apply_quality_rules(
        metrics_df, quality.learn_quality_rules(metrics_df, labels_df)
    ).isEmpty()


def test_learned_rules_generalise_to_held_out_sample(spark, sample_dir):
    metrics_df = materialise(quality.measure_texts(read_documents(spark, sample_dir)))
    labels_df = read_labels(spark, sample_dir, "quality")
    rules = quality.learn_quality_rules(metrics_df, labels_df.filter("doc_id % 2 = 0"))
    result_df = quality.apply_quality_rules(metrics_df, rules).filter(
        "doc_id % 2 = 1 AND NOT base_failed"
    )
    confusion_matrix = to_multiset(
        result_df.join(labels_df, "doc_id").select("label", "kept")
    )
    assert confusion_matrix[1, True] >= 0.98 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, False] > confusion_matrix[0, True]


def test_query_metrics_match_brute_force_on_sample(spark, sample_dir):
    texts = dict(read_documents(spark, sample_dir).select("doc_id", "text").collect())
    results = collect_records(quality.filter_corpus_by_quality(spark, sample_dir))
    expected = (
        (doc_id, *brute_force_quality_metrics(text)) for doc_id, text in texts.items()
    )
    assert to_multiset(list(row.values())[:7] for row in results) == to_multiset(
        expected
    )
    assert all(
        row["kept"] == (not row["base_failed"] and not row["rule"]) for row in results
    )
