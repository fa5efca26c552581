"""Trace dead-letter resubmission chains back to the original failure using pointer jumping.

Each record tracks a path of ``depth`` hops to the ancestor ``last_id``, whose parent is
``next_id``. A path is resolved, with a null ``next_id``, when that parent is null or missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull

from rowyard.operators.intermediate import MaterializedResult, materialize
from rowyard.operators.skew import lookup_join
from rowyard.operators.unions import union_by_name
from rowyard.sources.tables import read_table

# Broadcast joins need no shuffle, so several jumps can run in a single iteration.
_MAX_JUMPS_WITHOUT_SHUFFLE = 7


def _extend_paths(pending: DataFrame, known_paths: MaterializedResult) -> DataFrame:
    """Extend each pending path with the known path that starts at its ``next_id``."""
    lookup = known_paths.narrowed(
        "letter_id AS next_id",
        "last_id AS then_last",
        "next_id AS then_next",
        "depth AS steps",
    )
    for _ in range(_MAX_JUMPS_WITHOUT_SHUFFLE if known_paths.can_be_broadcast() else 1):
        pending = lookup_join(pending, lookup, "next_id", "left").selectExpr(
            "letter_id",
            "coalesce(then_last, last_id) AS last_id",
            "then_next AS next_id",
            "depth + coalesce(steps + 1, 0) AS depth",
        )
    return pending


def trace_chains(dead_letters: DataFrame) -> DataFrame:
    """Return each dead letter's root, depth and tree size, or flag it as leading to a cycle.

    Each iteration at least doubles the length of every pending path, so a chain of n records takes
    at most about log2(n) iterations. While resolvable paths remain, each iteration resolves at
    least one. Once an iteration resolves none, all remaining paths lead to a cycle.
    """
    is_resolved = isnull("next_id")
    initial_exprs = (
        "letter_id",
        "letter_id AS last_id",
        "parent_id AS next_id",
        "0L AS depth",
    )
    known_paths = materialize(dead_letters.selectExpr(*initial_exprs))
    resolved = [known_paths.rows.filter(is_resolved)]
    pending = known_paths.rows.filter(~is_resolved)
    previous_count = None
    pending_count = pending.count()
    while pending_count not in (0, previous_count):
        if not known_paths.can_be_broadcast():
            # Prune records that no pending path points to; they will never be looked up again.
            next_ids = pending.selectExpr("next_id AS letter_id").distinct()
            known_paths = materialize(
                known_paths.rows.join(next_ids, "letter_id", "left_semi")
            )
        extended = materialize(_extend_paths(pending, known_paths)).rows
        known_paths = MaterializedResult(
            known_paths.rows.filter(is_resolved).unionByName(extended)
        )
        resolved.append(extended.filter(is_resolved))
        pending = extended.filter(~is_resolved)
        previous_count = pending_count
        pending_count = pending.count()

    with_root = union_by_name(resolved).selectExpr(
        "letter_id", "last_id AS root_id", "depth", "false AS looping"
    )
    tree_sizes = materialize(
        with_root.groupBy("root_id").agg(count("*").alias("family_size"))
    )
    with_tree_size = lookup_join(with_root, tree_sizes, "root_id")
    cyclic = pending.selectExpr("letter_id", "true AS looping")
    return union_by_name([with_tree_size, cyclic]).select(
        "letter_id", "root_id", "depth", "family_size", "looping"
    )


def trace_resubmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the original failure for each dead letter and detect resubmission cycles."""
    return trace_chains(read_table(spark, data_dir, "dead_letters"))
