"""Salted aggregations and joins for skewed data, where one key may account for most of the rows.

Each group is split into as many salt buckets as there are tasks. Only one small row per bucket is
shuffled by the unsalted key, and values are not replicated to empty buckets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import pmod, xxhash64

from rowyard.session import task_count

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn(
        "_salt", pmod(xxhash64(spread_by), task_count(rows.sparkSession))
    )


def with_group_aggregates(
    rows: DataFrame, key: str, spread_by: str, **aggs: AggregateSpec
) -> DataFrame:
    """Add group aggregates to each row, specified as ``name=(F.sum | F.min | F.max, value)``."""
    salted = _with_salt(rows, spread_by)
    partials = salted.groupBy(key, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    window = Window.partitionBy(key)
    totals = partials.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted.join(totals, [key, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner-join skewed rows to a lookup table of any size that has few rows per join key."""
    salted = _with_salt(rows, spread_by)
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"]).drop("_salt")
