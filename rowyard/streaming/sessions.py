"""Sessionize deliveries by publisher.

Spark's session window either drops rows behind the watermark or emits every session in every
flush, and it shuffles all of a publisher's rows to one task. Instead, each flush is pre-aggregated
to one interval per publisher and ``SESSION_GAP``-sized time bucket. This avoids skew from hot
publishers, and late intervals merge with adjacent ones whenever they arrive.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from rowyard.functions.clock import to_micros, time_bucket_index
from rowyard.functions.text import byte_count
from rowyard.operators.spans import merge_intervals
from rowyard.session import new_scratch_path
from rowyard.sinks.merged import MergedTable
from rowyard.sources.tables import stream_table
from rowyard.streaming.flushes import FLUSH_INTERVAL, start_merging

SESSION_GAP = timedelta(minutes=5)

_SCHEMA = "publisher_id bigint, low bigint, high bigint, deliveries bigint, payload_bytes bigint"
_SUM_COLUMNS = ("deliveries", "payload_bytes")


def _merge_sessions(spans: DataFrame) -> DataFrame:
    return merge_intervals(
        spans, ["publisher_id"], to_micros(SESSION_GAP), _SUM_COLUMNS
    )


def _sessionize_deliveries(deliveries: DataFrame) -> DataFrame:
    spans = deliveries.groupBy(
        "publisher_id", time_bucket_index("publish_ts", SESSION_GAP)
    ).agg(
        unix_micros(F.min("publish_ts")).alias("low"),
        unix_micros(F.max("publish_ts")).alias("high"),
        count("*").alias("deliveries"),
        F.sum("payload_bytes").alias("payload_bytes"),
    )
    return _merge_sessions(spans)


def session_table(spark: SparkSession, location: str) -> MergedTable:
    """Return the session table, with ``low`` and ``high`` bounds in epoch microseconds."""
    return MergedTable(spark, location, _SCHEMA, _merge_sessions)


def start_sessions(
    messages: DataFrame,
    table: MergedTable,
    flush_interval: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Sessionize all deliveries with a non-null ``publisher_id``."""
    deliveries = messages.filter(col("publisher_id").isNotNull()).select(
        "publisher_id", "publish_ts", byte_count(col("payload")).alias("payload_bytes")
    )
    return start_merging(deliveries, table, flush_interval, _sessionize_deliveries)


def sessions(table: MergedTable) -> DataFrame:
    """Return all sessions so far, including open ones."""
    return table.read().select(
        "publisher_id",
        timestamp_micros("low").alias("first_ts"),
        timestamp_micros("high").alias("last_ts"),
        *_SUM_COLUMNS,
    )


def stream_publisher_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the inbound messages. More than five minutes of inactivity ends a session."""
    table = session_table(spark, new_scratch_path(spark, "sessions"))
    messages = stream_table(spark, data_dir, "inbound_messages")
    start_sessions(messages, table, flush_interval=None).awaitTermination()
    return sessions(table)
