"""Route messages to per-tenant tables when the tenants are not known in advance."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lower, when
from pyspark.sql.streaming import StreamingQuery

from rowyard.functions.text import is_valid_name
from rowyard.operators.fanout import fan_out, message_fields, build_rows_by_tag
from rowyard.routes import NARROW
from rowyard.sinks.warehouse import Warehouse
from rowyard.sources.messages import attribute
from rowyard.sources.tables import stream_table
from rowyard.streaming.flushes import FLUSH_INTERVAL, start_routing

TENANT_ROUTE = replace(NARROW, name="tenant", dataset="TENANT_", keys=None)


def start_tenant_job(
    messages: DataFrame,
    warehouse: Warehouse,
    job: str = "tenants",
    flush_interval: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Append each delivery to its tenant's table in a warehouse configured with ``TENANT_ROUTE``.

    Tenant names are validated first, because lowercasing can turn non-ASCII letters into ASCII.
    """
    tenant = attribute("tenant")
    route_key = when(is_valid_name(tenant), lower(tenant)).otherwise(tenant)
    stream_df = messages.select(
        *message_fields(TENANT_ROUTE), route_key.alias("route_key")
    )
    to_keyed_rows = partial(
        fan_out, rows=build_rows_by_tag([TENANT_ROUTE]), key=col("route_key")
    )
    return start_routing(stream_df, warehouse, job, flush_interval, to_keyed_rows)


def route_by_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tenant job and return row counts and id statistics per tenant and for rejects."""
    warehouse = Warehouse.scratch(spark, [TENANT_ROUTE])
    messages = stream_table(spark, data_dir, "inbound_messages")
    start_tenant_job(messages, warehouse, flush_interval=None).awaitTermination()
    return (
        warehouse.read_with_rejects(TENANT_ROUTE)
        .groupBy(col("_dataset").alias("dataset"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )
