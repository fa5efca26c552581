"""Detect lost messages from gaps in each connection's sequence numbers.

The table stores contiguous ranges of observed numbers, so it grows with the number of gaps rather
than messages. Ranges are split at block boundaries to spread a hot connection across many tasks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_subtract
from pyspark.sql.streaming import StreamingQuery

from rowyard.operators.ordered import BlockedWindow
from rowyard.operators.spans import merge_intervals
from rowyard.session import new_scratch_path
from rowyard.sinks.merged import MergedTable
from rowyard.sources.tables import stream_table
from rowyard.streaming.flushes import FLUSH_INTERVAL, start_merging

_BLOCK_BITS = 16
_SCHEMA = "connection_id bigint, block bigint, low bigint, high bigint"


def _merge_ranges(runs: DataFrame) -> DataFrame:
    return merge_intervals(runs, ["connection_id", "block"], reach=1)


def _build_sequence_ranges(numbers: DataFrame) -> DataFrame:
    singleton_ranges = numbers.distinct().selectExpr(
        "connection_id",
        f"seq_no >> {_BLOCK_BITS} AS block",
        "seq_no AS low",
        "seq_no AS high",
    )
    return _merge_ranges(singleton_ranges)


def sequence_table(spark: SparkSession, location: str) -> MergedTable:
    """Return the table of contiguous sequence number ranges seen on each connection."""
    return MergedTable(spark, location, _SCHEMA, _merge_ranges)


def start_sequences(
    messages: DataFrame,
    table: MergedTable,
    flush_interval: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Track sequence numbers, skipping messages with a null ``connection_id`` or ``seq_no``."""
    numbers = messages.select("connection_id", "seq_no").dropna()
    return start_merging(numbers, table, flush_interval, _build_sequence_ranges)


def gaps(table: MergedTable) -> DataFrame:
    """Return the missing ranges between each connection's lowest and highest sequence number."""
    window = BlockedWindow.sampled(table.parts.read(), ["connection_id"], ["low"])
    ranges = window.max_before(table.read(), col("high"), "covered")
    first_missing = col("covered") + 1
    low = col("low")
    return ranges.filter(first_missing < low).select(
        "connection_id",
        first_missing.alias("first_missing"),
        (low - 1).alias("last_missing"),
        try_subtract(low, first_missing).alias("missing_count"),
    )


def stream_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence gaps that remain after processing all inbound messages."""
    table = sequence_table(spark, new_scratch_path(spark, "sequences"))
    messages = stream_table(spark, data_dir, "inbound_messages")
    start_sequences(messages, table, flush_interval=None).awaitTermination()
    return gaps(table)
