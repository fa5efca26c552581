"""Deduplicate publisher retries and redeliveries into one row per logical record."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from rowyard.session import new_scratch_path
from rowyard.sinks.merged import MergedTable
from rowyard.sources.tables import stream_table
from rowyard.streaming.flushes import FLUSH_INTERVAL, start_merging
from rowyard.streaming.redeliveries import count_deliveries

_SCHEMA = (
    "message_id bigint, publish_ts timestamp, connection_id bigint, seq_no bigint, "
    "sends bigint, deliveries bigint"
)


def _merge_records(sends: DataFrame) -> DataFrame:
    """Aggregate sends by connection and sequence number, adding message id if either is null."""
    has_null_key = col("connection_id").isNull() | col("seq_no").isNull()
    return (
        sends.groupBy("connection_id", "seq_no", when(has_null_key, col("message_id")))
        .agg(
            F.min(struct("publish_ts", "message_id")).alias("first"),
            F.sum("sends").alias("sends"),
            F.sum("deliveries").alias("deliveries"),
        )
        .select(
            "first.message_id",
            "first.publish_ts",
            "connection_id",
            "seq_no",
            "sends",
            "deliveries",
        )
    )


def sent_records_table(spark: SparkSession, location: str) -> MergedTable:
    """Return the table of each record's earliest message and its send and delivery counts."""
    return MergedTable(spark, location, _SCHEMA, _merge_records)


def start_sent_records(
    messages: DataFrame,
    table: MergedTable,
    flush_interval: timedelta | None = FLUSH_INTERVAL,
    remember_for: timedelta | None = None,
) -> StreamingQuery:
    """Keep each record's earliest message and count its sends and deliveries."""
    projected = messages.select("message_id", "publish_ts", "connection_id", "seq_no")
    sends = count_deliveries(projected, remember_for).withColumnRenamed(
        "messages", "sends"
    )
    return start_merging(sends, table, flush_interval, _merge_records)


def stream_dedup_publisher_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inbound records after deduplicating redeliveries and publisher retries."""
    table = sent_records_table(spark, new_scratch_path(spark, "sent-records"))
    messages = stream_table(spark, data_dir, "inbound_messages")
    start_sent_records(messages, table, flush_interval=None).awaitTermination()
    return table.read()
