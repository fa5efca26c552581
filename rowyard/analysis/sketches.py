"""One-pass estimates from sketches whose size does not depend on the number of messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
)

from rowyard.functions.clock import micros_between, utc_day
from rowyard.functions.keys import key_or_invalid
from rowyard.operators.intermediate import materialize
from rowyard.sources.messages import attribute
from rowyard.sources.tables import read_table

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# Bounds the quantile rank error at 0.01% of the row count.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}

_MAX_EXACT_DOUBLE_INT = 1 << 53


def _route_key() -> Column:
    return key_or_invalid(attribute("route_key")).alias("route_key")


def distinct_publishers(messages: DataFrame) -> DataFrame:
    """Estimate distinct publishers per key and day, merging HLL sketches for the "all" totals."""
    sketches = (
        messages.filter(col("publisher_id").isNotNull())
        .groupBy(_route_key(), utc_day("publish_ts").alias("publish_day"))
        .agg(
            hll_sketch_agg("publisher_id", HLL_PRECISION).alias("sketch"),
            count("*").alias("deliveries"),
        )
    )
    return (
        sketches.withColumn("publish_day", col("publish_day").cast("string"))
        .cube("route_key", "publish_day")
        .agg(
            hll_sketch_estimate(hll_union_agg("sketch")).alias("publishers"),
            F.sum("deliveries").alias("deliveries"),
        )
        .fillna("all")
    )


def delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 event-to-publish delay per key, in microseconds."""
    delays = messages.filter(col("event_ts").isNotNull()).select(
        _route_key(), micros_between("event_ts", "publish_ts").alias("delay")
    )
    sketch = percentile_approx("delay", list(QUANTILES.values()), QUANTILE_ACCURACY)
    key_quantiles = materialize(
        delays.groupBy("route_key")
        .agg(count("*").alias("deliveries"), sketch.alias("sketch"))
        .select(
            "*", *(col("sketch")[i].alias(name) for i, name in enumerate(QUANTILES))
        )
        .drop("sketch")
    ).rows
    if key_quantiles.filter(
        greatest(*map(F.abs, QUANTILES)) >= _MAX_EXACT_DOUBLE_INT
    ).isEmpty():
        return key_quantiles

    # The sketch stores doubles, which lose precision when a clock is off by centuries.
    def recover_exact_delay(name: str) -> Column:
        equal_as_double = col("delay").cast("double") == col(name).cast("double")
        return F.min(when(equal_as_double, col("delay"))).alias(name)

    joined = delays.join(broadcast(key_quantiles), "route_key")
    return joined.groupBy("route_key", "deliveries").agg(
        *map(recover_exact_delay, QUANTILES)
    )


def approx_distinct_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct publishers per key and day in ``inbound_messages``."""
    return distinct_publishers(read_table(spark, data_dir, "inbound_messages"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event-to-publish delay quantiles per key in ``inbound_messages``."""
    return delay_quantiles(read_table(spark, data_dir, "inbound_messages"))
