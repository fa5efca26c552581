"""Per-key tables partitioned by event date rather than arrival date."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from rowyard.functions.clock import to_micros, micros_between, utc_day
from rowyard.operators.fanout import fan_out, message_fields, build_rows_by_tag
from rowyard.routes import NARROW
from rowyard.sinks.warehouse import Warehouse
from rowyard.sources.messages import attribute
from rowyard.sources.tables import stream_table
from rowyard.streaming.flushes import FLUSH_INTERVAL, start_routing

MAX_EVENT_AGE = timedelta(hours=168)


def start_event_day_job(
    messages: DataFrame,
    warehouse: Warehouse,
    job: str = "event-days",
    flush_interval: timedelta | None = FLUSH_INTERVAL,
    max_event_age: timedelta = MAX_EVENT_AGE,
) -> StreamingQuery:
    """Append each delivery, however late, to the UTC event date partition of its per-key table.

    Fall back to the publish date if the event time is missing, after the publish time, or more
    than ``max_event_age`` before it. This also limits how many partitions a publisher with clock
    skew can write to.
    """
    age_micros = micros_between("event_ts", "publish_ts")
    is_trusted = age_micros.isNotNull() & age_micros.between(
        0, to_micros(max_event_age)
    )
    partition_date = utc_day(
        when(is_trusted, col("event_ts")).otherwise(col("publish_ts"))
    )
    stream_df = messages.select(
        *message_fields(NARROW),
        attribute("route_key").alias("route_key"),
        partition_date.alias("_day"),
        (partition_date < utc_day("publish_ts")).alias("_late"),
        is_trusted.alias("_trusted"),
    )
    to_keyed_rows = partial(
        fan_out, rows=build_rows_by_tag([NARROW]), key=col("route_key")
    )
    return start_routing(stream_df, warehouse, job, flush_interval, to_keyed_rows)


def route_by_event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, late rows and untrusted event timestamps per destination and event date."""
    warehouse = Warehouse.scratch(
        spark, [NARROW], lineage="_late boolean, _trusted boolean"
    )
    messages = stream_table(spark, data_dir, "inbound_messages")
    start_event_day_job(messages, warehouse, flush_interval=None).awaitTermination()
    return (
        warehouse.read_with_rejects(NARROW)
        .groupBy(col("_dataset").alias("dataset"), col("_day").alias("event_day"))
        .agg(
            count("*").alias("row_count"),
            count_if("_late").alias("late_rows"),
            count_if(~col("_trusted")).alias("untrusted_rows"),
        )
    )
