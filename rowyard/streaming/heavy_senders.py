"""Detect heavy hitters: publishers and tenants that account for a large share of the stream.

Each flush keeps only the senders with at least a ``MAX_ERROR`` fraction of its rows, which is at
most 1,000 per dimension regardless of cardinality. A sender's total is therefore undercounted by
less than ``MAX_ERROR`` of all rows, regardless of arrival order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from rowyard.session import new_scratch_path
from rowyard.sinks.merged import MergedTable
from rowyard.sources.messages import attribute
from rowyard.sources.tables import stream_table
from rowyard.streaming.flushes import FLUSH_INTERVAL, start_merging

HEAVY_HITTER_FRACTION = 0.01
MAX_ERROR = 0.001

_SCHEMA = "dimension string, sender string, deliveries bigint"
# A synthetic dimension with a constant sender, so that the table also stores the total count.
_TOTAL_DIMENSION = "everyone"


def _sum_deliveries(counts: DataFrame) -> DataFrame:
    return counts.groupBy("dimension", "sender").agg(
        F.sum("deliveries").alias("deliveries")
    )


def _find_heavy_hitter_candidates(deliveries: DataFrame) -> DataFrame:
    senders = deliveries.unpivot([], None, "dimension", "sender").dropna()
    counts = senders.groupBy("dimension", "sender").agg(count("*").alias("deliveries"))
    return counts.filter(col("deliveries") >= MAX_ERROR * deliveries.count())


def sender_table(spark: SparkSession, location: str) -> MergedTable:
    """Return the table of lower-bound delivery counts for heavy hitter candidates."""
    return MergedTable(spark, location, _SCHEMA, _sum_deliveries)


def start_sender_counts(
    messages: DataFrame,
    table: MergedTable,
    flush_interval: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Count deliveries by publisher and by tenant, including redeliveries."""
    deliveries = messages.select(
        col("publisher_id").cast("string").alias("publisher"),
        attribute("tenant").alias("tenant"),
        lit("").alias(_TOTAL_DIMENSION),
    )
    return start_merging(
        deliveries, table, flush_interval, _find_heavy_hitter_candidates, cache=True
    )


def heavy_senders(
    table: MergedTable, share: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return every sender with at least ``share`` of the deliveries so far.

    The result may include false positives, but none with a share below ``share - MAX_ERROR``.
    """
    if share <= MAX_ERROR:
        raise ValueError(f"The counts cannot tell shares of {MAX_ERROR} or less.")
    counts = table.read()
    is_total = col("dimension") == _TOTAL_DIMENSION
    total = counts.filter(is_total).agg(F.sum("deliveries")).first()[0] or 0
    return counts.filter(
        ~is_total & (col("deliveries") + MAX_ERROR * total >= share * total)
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publishers and tenants with approximately 1% or more of inbound deliveries."""
    table = sender_table(spark, new_scratch_path(spark, "senders"))
    messages = stream_table(spark, data_dir, "inbound_messages")
    start_sender_counts(messages, table, flush_interval=None).awaitTermination()
    return heavy_senders(table)
