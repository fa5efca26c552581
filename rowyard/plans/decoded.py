"""Streaming job that deduplicates messages, writes decoded payloads and rejects invalid ones."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from rowyard.operators.fanout import fan_out, build_rows_by_tag
from rowyard.operators.payloads import decode_payloads
from rowyard.operators.unions import union_by_name
from rowyard.routes import NARROW, WIDE
from rowyard.sinks.warehouse import REJECTS_DATASET, Warehouse
from rowyard.sources.messages import attribute
from rowyard.sources.tables import stream_table
from rowyard.streaming.flushes import FLUSH_INTERVAL, start_routing
from rowyard.streaming.redeliveries import deduplicate_messages


def start_decoding_job(
    messages: DataFrame,
    warehouse: Warehouse,
    job: str = "decode",
    flush_interval: timedelta | None = FLUSH_INTERVAL,
    remember_for: timedelta | None = None,
) -> StreamingQuery:
    """Write each decoded payload to the shared table and the table for its key attribute.

    A message with an invalid payload is rejected once. One with an invalid key is still written
    to the shared table, and only its narrow row is rejected. Rejects retain the raw payload.
    """
    projected_df = messages.select(
        "message_id", "payload", attribute("route_key").alias("route_key")
    )
    decoded_df = decode_payloads(deduplicate_messages(projected_df, remember_for))

    has_valid_payload = col("reason").isNull()
    key = col("route_key")
    rejected_payload = when(
        ~has_valid_payload | ~NARROW.accepts_key(key), col("payload")
    )
    stream_df = decoded_df.withColumn("payload", rejected_payload).withColumnRenamed(
        "message_id", "_source_id"
    )

    def to_keyed_rows(elements: DataFrame) -> DataFrame:
        keyed_df = fan_out(
            elements, build_rows_by_tag(), key, keep=["reason", "payload"]
        )
        return keyed_df.filter(has_valid_payload | (col("tag") == WIDE.tag))

    return start_routing(stream_df, warehouse, job, flush_interval, to_keyed_rows)


def ingest_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the decoding job and return all written and rejected rows with their message ids."""
    warehouse = Warehouse.scratch(spark)
    messages = stream_table(spark, data_dir, "inbound_messages")
    start_decoding_job(messages, warehouse, flush_interval=None).awaitTermination()
    rejected_df = warehouse.rejects.read().select(
        "_source_id", lit(REJECTS_DATASET).alias("_dataset"), "reason"
    )
    return union_by_name([warehouse.read(), rejected_df]).selectExpr(
        "_source_id AS message_id", "_dataset AS dataset", *WIDE.schema.names, "reason"
    )
