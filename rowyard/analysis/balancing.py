"""Assign each publisher to a single route key to balance load across the per-key tables."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    desc,
    isnull,
    pmod,
    when,
)
from pyspark.sql.types import StructType

from rowyard.functions.keys import KEYS
from rowyard.operators.intermediate import materialize
from rowyard.sources.tables import read_table

# Any publisher outside the top 1,000 accounts for less than 0.1% of all messages.
MAX_GREEDY_PUBLISHERS = 1_000

_NUM_BLOCKS = 1_024


def _assign_largest_first(
    sizes: list[tuple[int, int]],
) -> tuple[dict[int, str], dict[str, int]]:
    """Greedily assign publishers to the least-loaded key. Return assignments and per-key loads."""
    assignments, loads = {}, dict.fromkeys(KEYS, 0)
    for publisher_id, message_count in sizes:
        assignments[publisher_id] = min(KEYS, key=loads.get)
        loads[assignments[publisher_id]] += message_count
    return assignments, loads


def _compute_key_capacities(loads: dict[str, int], extra_load: int) -> dict[str, float]:
    """Split ``extra_load`` across the least-loaded keys using the water-filling algorithm."""
    prefix_sums = accumulate(sorted(loads.values()))
    target = min(
        (extra_load + load) / count for count, load in enumerate(prefix_sums, start=1)
    )
    return {key: target - load for key, load in loads.items() if load < target}


def _with_lookup_value(rows: DataFrame, mapping: dict, schema: str) -> DataFrame:
    """Left join a small dictionary (up to about 1,000 entries) as a broadcast lookup table."""
    key, value = StructType.fromDDL(schema).names
    lookup = pa.table({key: list(mapping), value: list(mapping.values())})
    return rows.join(
        broadcast(rows.sparkSession.createDataFrame(lookup, schema)), key, "left"
    )


def balance_publishers(messages: DataFrame) -> DataFrame:
    """Return each publisher's message count, assigned route key and that key's total load.

    The largest publishers are assigned greedily. The rest are ordered and split into contiguous
    ranges sized to each key's remaining capacity. A key therefore exceeds an even share by at most
    the load of one of its publishers, and by under 0.1% of all messages if it received a range.
    """
    sizes = materialize(
        messages.filter(col("publisher_id").isNotNull())
        .groupBy("publisher_id")
        .agg(count_distinct("message_id").alias("messages"))
    ).rows
    largest = sizes.orderBy(desc("messages"), "publisher_id").take(
        MAX_GREEDY_PUBLISHERS
    )
    assignments, loads = _assign_largest_first(largest)
    publishers = _with_lookup_value(
        sizes, assignments, "publisher_id bigint, route_key string"
    )
    assigned = publishers.filter(col("route_key").isNotNull())
    if len(largest) == MAX_GREEDY_PUBLISHERS:
        remaining = _assign_small_publishers(
            publishers.filter(isnull("route_key")), loads
        )
        assigned = assigned.unionByName(remaining)
    key_loads = assigned.groupBy("route_key").agg(F.sum("messages").alias("key_load"))
    return assigned.join(broadcast(key_loads), "route_key").select(
        "publisher_id", "messages", "route_key", "key_load"
    )


def _assign_small_publishers(publishers: DataFrame, loads: dict[str, int]) -> DataFrame:
    """Split publishers into ranges sized to each key's capacity, using a blockwise prefix sum."""
    bucketed = publishers.withColumn("block", pmod(F.hash("publisher_id"), _NUM_BLOCKS))
    sizes = dict(sorted(bucketed.groupBy("block").sum("messages").collect()))
    if not sizes:
        return publishers
    *offsets, total = accumulate(sizes.values(), initial=0)
    bucketed = _with_lookup_value(
        bucketed, dict(zip(sizes, offsets)), "block int, block_start bigint"
    )
    running_total = F.sum("messages").over(
        Window.partitionBy("block").orderBy("publisher_id")
    )
    start = col("block_start") + running_total - col("messages")
    capacity = _compute_key_capacities(loads, total)
    cases = (
        when(col("start") < end, key)
        for key, end in zip(capacity, accumulate(capacity.values()))
    )
    assigned = bucketed.withColumn("start", start).withColumn(
        "route_key", coalesce(*cases)
    )
    return assigned.select(publishers.columns)


def balance_publishers_over_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the publishers in ``inbound_messages`` across the ten route keys."""
    return balance_publishers(read_table(spark, data_dir, "inbound_messages"))
