"""Audits of inbound payload schemas and late-arriving messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    explode,
    get,
    isnull,
    lit,
    map_keys,
    map_values,
    transform,
)

from rowyard.functions import strict_json
from rowyard.functions.clock import floor_div, to_micros, micros_between
from rowyard.operators.intermediate import MaterializedResult, materialize
from rowyard.operators.ordered import BlockedWindow
from rowyard.operators.payloads import with_json_members
from rowyard.operators.skew import lookup_join
from rowyard.sources.messages import attribute
from rowyard.sources.tables import read_table

ALLOWED_LAG = timedelta(minutes=5)


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile top-level payload fields and their JSON types per sender version.

    Payloads are reduced to their schema (field names and types) before deduplicating redeliveries,
    to avoid shuffling them. Fields are then exploded once per schema rather than once per message.
    """
    fields = col("members")
    schemas = (
        with_json_members(messages)
        .filter(fields.isNotNull())
        .select(
            "message_id",
            "publish_ts",
            coalesce(attribute("version"), lit("unknown")).alias("sender_version"),
            map_keys(fields).alias("names"),
            transform(map_values(fields), strict_json.type_name).alias("types"),
        )
        .distinct()
        .groupBy("sender_version", "names", "types")
        .agg(count("*").alias("messages"), F.min("publish_ts").alias("first_seen"))
    )
    # Append a null sentinel to each schema's field names to get per-version totals in one pass.
    field_names = array_append(array_distinct("names"), lit(None).cast("string"))
    position = array_position("names", col("member_name")).cast("int")
    counts = materialize(
        schemas.withColumn("member_name", explode(field_names))
        .groupBy(
            "sender_version",
            "member_name",
            get("types", position - 1).alias("json_type"),
        )
        .agg(
            F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen")
        )
    ).rows
    is_total = isnull("member_name")
    totals = MaterializedResult(
        counts.filter(is_total).selectExpr("sender_version", "messages AS total")
    )
    return lookup_join(counts.filter(~is_total), totals, "sender_version").selectExpr(
        "sender_version",
        "member_name",
        "json_type",
        "messages",
        "messages / total AS message_share",
        "first_seen",
    )


def late_messages(
    messages: DataFrame, allowed_lag: timedelta = ALLOWED_LAG
) -> DataFrame:
    """Return messages over ``allowed_lag`` behind their publisher's event-time high watermark."""
    events = messages.select(
        "message_id", "publisher_id", "publish_ts", "event_ts"
    ).dropna()
    publish_window = BlockedWindow.sampled(
        messages, ["publisher_id"], ["publish_ts", "message_id"]
    )
    with_watermark = publish_window.max_before(
        events.distinct(), col("event_ts"), "high_mark_ts"
    )
    lag_micros = micros_between("event_ts", "high_mark_ts")
    return with_watermark.filter(lag_micros > to_micros(allowed_lag)).select(
        "message_id",
        "publisher_id",
        "event_ts",
        "high_mark_ts",
        floor_div(lag_micros, 1000).alias("behind_ms"),
    )


def infer_payload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inbound payload fields and types to guide schema definition and evolution."""
    return profile_payload_fields(
        read_table(spark, data_dir, "inbound_messages", spread_by="message_id")
    )


def find_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inbound messages more than five minutes late, to help tune the allowed lateness."""
    return late_messages(read_table(spark, data_dir, "inbound_messages"))
