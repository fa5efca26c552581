"""Streaming jobs that write every delivered message without parsing its payload."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length
from pyspark.sql.streaming import StreamingQuery

from rowyard.functions.keys import stable_key
from rowyard.functions.text import decode_utf8
from rowyard.operators.conform import entry_count
from rowyard.operators.fanout import (
    fan_out,
    fan_out_independently,
    message_fields,
    build_rows_by_tag,
)
from rowyard.routes import STANDARD_ROUTES
from rowyard.session import new_scratch_path
from rowyard.sinks.router import Flush
from rowyard.sinks.table import WRITE_COLUMN, Table
from rowyard.sinks.warehouse import Warehouse
from rowyard.sources.messages import attribute, read_subscription
from rowyard.sources.tables import stream_location
from rowyard.streaming.flushes import FLUSH_INTERVAL, start_flushes, start_routing

_DELIVERY_SCHEMA = (
    "message_id bigint, publish_ts timestamp, payload_bytes bigint, payload_text string, "
    "attribute_count int, kind string, tenant string"
)


def start_shared_key_job(
    messages: DataFrame,
    warehouse: Warehouse,
    job: str = "shared-key",
    flush_interval: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Append each message to the shared table and one per-key table, with the same key for both."""

    def to_keyed_rows(elements: DataFrame) -> DataFrame:
        return _with_key_lineage(
            fan_out(elements, build_rows_by_tag(), stable_key("id"))
        )

    projected_df = messages.select(message_fields())
    return start_routing(
        projected_df, warehouse, job, flush_interval, to_keyed_rows, STANDARD_ROUTES
    )


def start_independent_keys_job(
    messages: DataFrame,
    warehouse: Warehouse,
    job: str = "independent-keys",
    flush_interval: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Append each message to the shared table and one per-key table, with independent keys."""

    def to_keyed_rows(elements: DataFrame) -> DataFrame:
        return _with_key_lineage(
            fan_out_independently(elements, build_rows_by_tag(), "id")
        )

    projected_df = messages.select(message_fields())
    return start_routing(
        projected_df, warehouse, job, flush_interval, to_keyed_rows, STANDARD_ROUTES
    )


def fan_out_by_attribute(messages: DataFrame) -> DataFrame:
    """Fan out each message into a wide and a narrow row, keyed by its ``route_key`` attribute."""
    return _fan_out_by_key(_with_key_attribute(messages))


def start_attribute_key_job(
    messages: DataFrame,
    warehouse: Warehouse,
    job: str = "attribute-key",
    flush_interval: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Append each message to the shared table and the table for its key attribute."""
    projected_df = _with_key_attribute(messages)
    return start_routing(projected_df, warehouse, job, flush_interval, _fan_out_by_key)


def _with_key_attribute(messages: DataFrame) -> DataFrame:
    return messages.select(*message_fields(), attribute("route_key").alias("route_key"))


def _fan_out_by_key(elements: DataFrame) -> DataFrame:
    return fan_out(elements, build_rows_by_tag(), col("route_key"))


def _with_key_lineage(keyed_df: DataFrame) -> DataFrame:
    """Add the routing key as lineage, since it cannot be derived from the shared table's name."""
    return keyed_df.withColumn("_key", col("route_key"))


def delivery_log_table(spark: SparkSession, location: str) -> Table:
    """Return the table that ``start_delivery_log`` writes to."""
    return Table(spark, location, _DELIVERY_SCHEMA)


def start_delivery_log(
    messages: DataFrame,
    log_table: Table,
    flush_interval: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Log one human-readable record per delivery for inspecting a subscription's messages."""
    deliveries_df = messages.select(
        "message_id",
        "publish_ts",
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        decode_utf8(col("payload")).alias("payload_text"),
        entry_count(col("attributes")).alias("attribute_count"),
        attribute("kind").alias("kind"),
        attribute("tenant").alias("tenant"),
    )

    def write_batch(batch_df: DataFrame, flush: Flush) -> None:
        log_table.append(batch_df, flush.commit)

    return start_flushes(
        deliveries_df, write_batch, log_table.progress, flush_interval, cache=False
    )


def _read_inbound_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_subscription(spark, stream_location(data_dir, "inbound_messages"))


def _ingest(
    spark: SparkSession, data_dir: str, start_job: Callable[..., StreamingQuery]
) -> DataFrame:
    warehouse = Warehouse.scratch(spark, lineage="_key string")
    start_job(
        _read_inbound_stream(spark, data_dir), warehouse, flush_interval=None
    ).awaitTermination()
    return warehouse.read().select(
        col("_route").alias("route"),
        col("_key").alias("destination"),
        col("_dataset").alias("dataset"),
        col("_table_name").alias("table_name"),
        "id",
        "name",
        "extra_field",
    )


def ingest_messages_shared_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shared-key job on the inbound messages and return all stored rows."""
    return _ingest(spark, data_dir, start_shared_key_job)


def ingest_messages_independent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row that the independent-keys job stores for the inbound messages."""
    return _ingest(spark, data_dir, start_independent_keys_job)


def source_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the subscription into a delivery log and return every logged delivery."""
    log_table = delivery_log_table(spark, new_scratch_path(spark, "deliveries"))
    start_delivery_log(
        _read_inbound_stream(spark, data_dir), log_table, flush_interval=None
    ).awaitTermination()
    return log_table.read().drop(WRITE_COLUMN)
