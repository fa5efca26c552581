"""Skew-resistant operators match naive implementations and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, spark_partition_id

from rowyard.operators.intermediate import MAX_BROADCAST_BYTES, materialize
from rowyard.operators.ordered import MIN_BLOCK_ROWS, BlockedWindow, as_of_join
from rowyard.operators.skew import explode_range, lookup_join
from rowyard.operators.spans import merge_intervals
from rowyard.session import temporary_settings
from tests.support import LARGE_DATA_CONF, at, to_multiset, create_df, get_physical_plan


def largest_task_share(rows):
    partition_sizes = to_multiset(rows.select(spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def skewed(spark):
    key_expr = (
        "CASE WHEN id % 10 < 8 THEN 7 WHEN id % 100 = 9 THEN NULL ELSE id END AS key"
    )
    return spark.range(0, 20_000, 1, 16).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_broadcast_bytes", ["0", "1000000000"])
def test_lookup_join_matches_standard_join(spark, skewed, how, max_broadcast_bytes):
    lookup = materialize(spark.range(10_000).selectExpr("id AS key", "-id AS value"))
    with temporary_settings(
        spark, {**LARGE_DATA_CONF, MAX_BROADCAST_BYTES: max_broadcast_bytes}
    ):
        joined_df = lookup_join(skewed, lookup, "key", how)
        assert ("Broadcast" in get_physical_plan(joined_df)) == (
            max_broadcast_bytes != "0"
        )
        assert to_multiset(joined_df) == to_multiset(
            skewed.join(lookup.rows, "key", how)
        )


def test_lookup_join_distributes_hot_key_when_it_cannot_broadcast(spark, skewed):
    lookup = materialize(spark.range(20_000).selectExpr("id AS key"))
    with temporary_settings(spark, LARGE_DATA_CONF):
        assert largest_task_share(skewed.join(lookup.rows, "key")) > 0.8
        assert largest_task_share(lookup_join(skewed, lookup, "key")) < 0.4


def test_lookup_size_includes_string_data(spark):
    assert (
        materialize(
            spark.range(10).selectExpr("repeat('x', 100000) AS text")
        ).size_bytes
        > 1_000_000
    )


@pytest.fixture(params=["1", "40", "1000000"])
def min_block_rows(spark, request):
    with temporary_settings(spark, {MIN_BLOCK_ROWS: request.param}):
        yield


def test_running_aggregates_carry_across_block_boundaries(spark, min_block_rows):
    rng = random.Random(2)
    rows = [
        (rng.choice(["a", "a", None]), n, rng.choice([None, n % 50 - 5]))
        for n in range(300)
    ]
    rows += [("rare", 1, 5), ("rare", 2, None), ("rare", 3, 1)]
    df = create_df(spark, "owner string, position int, value int", rows)
    window = BlockedWindow.sampled(df, ["owner"], ["position"])
    running_max_df = window.max_before(df, col("value"), "high")
    result_df = window.sum_before(running_max_df, col("value"), "sum")

    def get_preceding_values(owner, position):
        return [v for o, p, v in rows if o == owner and p < position and v is not None]

    expected = [
        (
            p,
            max(get_preceding_values(o, p), default=None),
            sum(get_preceding_values(o, p)),
        )
        for o, p, _ in rows
    ]
    assert to_multiset(result_df.select("position", "high", "sum")) == to_multiset(
        expected
    )


def test_as_of_join_distributes_hot_key_with_identical_timestamps(spark, skewed):
    df = skewed.withColumn("time", lit(at()))
    history_df = create_df(
        spark, "key bigint, since timestamp, version int", [(7, at(), 1)]
    )
    with temporary_settings(spark, LARGE_DATA_CONF):
        joined_df = as_of_join(df, history_df, ["key"], "time", "since")
        assert largest_task_share(joined_df.filter("version = 1")) < 0.4
        assert to_multiset(joined_df.select("version")) == {
            (1,): 16_000,
            (None,): 4_000,
        }


def test_as_of_join_selects_latest_entry_and_breaks_ties_by_highest_value(
    spark, min_block_rows
):
    rng = random.Random(3)
    rows = [
        (n, rng.choice([None, 1, 1, 2, 3]), at(seconds=rng.randrange(40)))
        for n in range(200)
    ]
    history = [
        (rng.choice([1, 1, 2]), at(seconds=rng.randrange(5, 40)), n) for n in range(40)
    ]
    null_key_entry = (None, at(), -1)
    joined_df = as_of_join(
        create_df(spark, "id int, owner int, time timestamp", rows),
        create_df(
            spark, "owner int, since timestamp, version int", [*history, null_key_entry]
        ),
        ["owner"],
        "time",
        "since",
    )

    def get_latest_entry(owner, time):
        return max(
            (h[1:] for h in history if h[0] == owner and h[1] <= time),
            default=(None, None),
        )

    assert to_multiset(joined_df) == to_multiset(
        (*row, *get_latest_entry(*row[1:])) for row in rows
    )


def test_explode_range_indexes_each_copy_and_distributes_large_ranges(spark):
    counts = [None, -1, 0, 1, 4_096, 4_097, 400_000]
    exploded_df = explode_range(
        create_df(spark, "copies bigint", zip(counts)), col("copies"), "number"
    )
    summary_df = exploded_df.groupBy("copies").agg(
        count("*"), count_distinct("number"), F.min("number"), F.max("number")
    )
    assert to_multiset(summary_df) == to_multiset(
        (n, n, n, 0, n - 1) for n in counts if n and n > 0
    )
    assert largest_task_share(exploded_df) < 0.3


def test_merges_adjacent_overlapping_and_nested_intervals(spark):
    intervals = [(1, 1), (1, 1), (2, 9), (3, 4), (10, 10), (12, 13), (15, 15)]
    df = create_df(spark, "low bigint, high bigint", intervals).selectExpr(
        "*", "0 AS g", "1 AS n"
    )
    merged_df = merge_intervals(df, ["g"], reach=1, totals=["n"]).drop("g")
    assert to_multiset(merged_df) == to_multiset([(1, 10, 5), (12, 13, 1), (15, 15, 1)])
