"""Learn an ordered list of threshold rules from labelled features by sequential covering.

Each rule is grown on two thirds of the examples (the growing set), adding one condition at a time
by information gain. It is then pruned to the prefix that scores best on the remaining third (the
pruning set). The examples it covers are removed, and the next rule is learned from the rest. Each
step is a single aggregation over all examples and collects only a histogram to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    isnan,
    lit,
    log10,
    pmod,
    rint,
    struct,
    when,
    xxhash64,
)

from rowyard.session import cached

Values = Column | DataFrame | Mapping[str, Column]


@dataclass(frozen=True, order=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, values: Values) -> Column:
        """Evaluate the condition. Null and NaN values give false, so the result is never null."""
        value = values[self.statistic]
        meets_threshold = (
            value > self.threshold if self.above else value <= self.threshold
        )
        return meets_threshold & ~isnan(value) & value.isNotNull()

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...] = ()

    def covers(self, values: Values) -> Column:
        return reduce(
            lambda acc, cond: acc & cond.holds(values), self.conditions, lit(True)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """A list of rules in evaluation order, each covering a subset of the positive rows."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, values: Values) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null."""
        case = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case = case.when(rule.covers(values), str(rule))
        return case


def learn_decision_list(
    examples: DataFrame,
    feature_cols: Sequence[str],
    target: Column,
    min_precision: float = 0.8,
    min_support: int = 2,
    max_rules: int = 16,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules that cover the rows where ``target`` is true. Null targets are ignored.

    Training stops at the first rule whose precision is below ``min_precision``, overall or on the
    pruning set, or that covers fewer than ``min_support`` positive rows. Empty or single-class
    input produces no rules. Ties between conditions are broken by the gap around the threshold.
    """
    features = [col(name).cast("double").alias(name) for name in feature_cols]
    rows = examples.select(*features, target.alias("_target")).filter(
        col("_target").isNotNull()
    )
    # Hash the feature values so that duplicate examples fall in the same split.
    rows = rows.withColumn("_prunes", pmod(xxhash64(*feature_cols), 3) == 0)
    rules = []
    with cached(rows):
        while len(rules) < max_rules:
            uncovered = rows.filter(
                DecisionList(tuple(rules)).first_match(rows).isNull()
            )
            grown_rule = _grow_rule(
                uncovered.filter("NOT _prunes"), feature_cols, max_conditions
            )
            if not (
                rule := _prune_rule(uncovered, grown_rule, min_precision, min_support)
            ):
                break
            rules.append(rule)
    return DecisionList(tuple(rules))


def _grow_rule(
    rows: DataFrame, feature_cols: Sequence[str], max_conditions: int
) -> Rule:
    rule = Rule()
    while len(rule.conditions) < max_conditions:
        histogram = _build_histogram(rows.filter(rule.covers(rows)), feature_cols)
        gain, _, condition, is_pure = max(
            _candidate_splits(histogram), default=(0, 0, None, True)
        )
        if gain <= 0:
            break
        rule = Rule((*rule.conditions, condition))
        if is_pure:
            break
    return rule


def _build_histogram(rows: DataFrame, feature_cols: Sequence[str]) -> list[Row]:
    """Count rows by feature and value, rounded to two significant digits to limit the bin count."""
    value = col("value")
    bin_width = F.pow(10, floor(log10(F.abs(value))) - 1)
    binned = when(value == 0, 0.0).when(
        F.abs(value) < math.inf, rint(value / bin_width) * bin_width
    )
    counts = (
        rows.unpivot("_target", list(feature_cols), "statistic", "value")
        .groupBy("statistic", binned.alias("value"))
        .agg(count_if("_target").alias("hits"), count("*").alias("size"))
    )
    return sorted(
        counts.coalesce(1).collect(), key=lambda row: (row.statistic, row.value or 0)
    )


def _candidate_splits(
    histogram: list[Row],
) -> Iterator[tuple[float, float, Condition, bool]]:
    """Yield each split's gain, relative gap, condition, and whether it covers only positives."""
    for feature, group in groupby(histogram, lambda row: row.statistic):
        bins = list(group)
        prior = sum(row.hits for row in bins) / sum(row.size for row in bins)
        non_null_bins = [row for row in bins if row.value is not None]
        for above, sorted_bins in ((False, non_null_bins), (True, non_null_bins[::-1])):
            positives = total = 0
            for current_bin, next_bin in zip(sorted_bins, sorted_bins[1:]):
                positives = positives + current_bin.hits
                total = total + current_bin.size
                if positives:
                    a, b = current_bin.value, next_bin.value
                    condition = Condition(feature, above, float(f"{(a + b) / 2:.3g}"))
                    gap = abs(a - b) / (abs(a) + abs(b))
                    yield positives * math.log2(
                        positives / total / prior
                    ), gap, condition, positives == total


def _prune_rule(
    rows: DataFrame, grown_rule: Rule, min_precision: float, min_support: int
) -> Rule | None:
    """Return the best rule prefix on the pruning set, or None if no prefix meets the thresholds."""
    prefixes = [
        Rule(grown_rule.conditions[: end + 1])
        for end in range(len(grown_rule.conditions))
    ]
    if not prefixes:
        return None
    target = col("_target")
    is_holdout = col("_prunes")
    masks = {
        "hits": target,
        "size": lit(True),
        "new_hits": target & is_holdout,
        "new_size": is_holdout,
    }

    def count_covered(rule: Rule) -> Column:
        covered = rule.covers(rows)
        return struct(
            *(count_if(covered & mask).alias(name) for name, mask in masks.items())
        )

    def score_candidate(candidate: tuple[Rule, Row]) -> int:
        _, counts = candidate
        return counts.new_hits - (counts.new_size - counts.new_hits)

    candidates = [
        (rule, counts)
        for rule, counts in zip(
            prefixes, rows.agg(*map(count_covered, prefixes)).first()
        )
        if counts.hits >= max(min_support, min_precision * counts.size)
        and counts.new_hits >= min_precision * counts.new_size
    ]
    return max(candidates, key=score_candidate)[0] if candidates else None
