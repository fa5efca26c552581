"""Rate-limit writes to the shared table with a per-publisher quota."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    row_number,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from rowyard.functions.clock import time_bucket_index, time_bucket_start, utc_day
from rowyard.operators.fanout import message_fields, build_rows_by_tag
from rowyard.routes import WIDE
from rowyard.session import cached
from rowyard.sinks.router import Flush, write_flush
from rowyard.sinks.table import Snapshot, Table
from rowyard.sinks.warehouse import Warehouse
from rowyard.sources.tables import stream_table
from rowyard.streaming.flushes import FLUSH_INTERVAL, start_flushes
from rowyard.streaming.redeliveries import deduplicate_messages

QUOTA = 30
QUOTA_WINDOW = timedelta(minutes=5)
OVERFLOW = replace(WIDE, name="overflow", tag="overflow", dataset="OVERFLOW")
QUOTA_ROUTES = (WIDE, OVERFLOW)
QUOTA_LINEAGE = "_publisher_id bigint, _window_start timestamp"
MAX_USAGE_WRITES = 24

# Quota usage is tracked per publisher and time window.
_QUOTA_KEY_COLUMNS = ["_publisher_id", "_window_start"]


def _apply_quota(messages: DataFrame, usage: DataFrame, quota: int) -> DataFrame:
    """Tag the lowest ids within each key's remaining quota as wide, and the rest as overflow.

    Spark also applies a rank limit (up to 1,000 by default) before the shuffle, so each task
    shuffles at most ``quota`` rows for a hot key.
    """
    rank = row_number().over(Window.partitionBy(*_QUOTA_KEY_COLUMNS).orderBy("id"))
    candidates = (
        messages.filter(col("_publisher_id").isNotNull())
        .select(*_QUOTA_KEY_COLUMNS, "id", rank.alias("rank"))
        .filter(col("rank") <= quota)
    )
    used_quota = (
        usage.join(
            messages.select("_window_start").distinct(), "_window_start", "left_semi"
        )
        .groupBy(*_QUOTA_KEY_COLUMNS)
        .agg(F.sum("admitted").alias("used"))
    )
    admitted = (
        candidates.join(used_quota, _QUOTA_KEY_COLUMNS, "left")
        .filter(col("rank") + zeroifnull("used") <= quota)
        .select("id", "rank")
    )
    is_admitted = col("rank").isNotNull() | col("_publisher_id").isNull()
    return messages.join(admitted, "id", "left").select(
        *messages.columns,
        when(is_admitted, WIDE.tag).otherwise(OVERFLOW.tag).alias("tag"),
    )


def _get_usage_folders(snapshot: Snapshot, days: Collection[date]) -> list[str]:
    """Return the folders of all uncompacted writes, plus the compacted partitions for ``days``."""
    partitions = {"", *(f"_day={day}" for day in days)}
    return [
        folder for folder in snapshot.folders if folder.partition("/")[2] in partitions
    ]


def _compact_usage(usage: Table) -> None:
    """Aggregate uncompacted writes into daily partitions once they reach ``MAX_USAGE_WRITES``."""
    snapshot = usage.snapshot()
    uncompacted = _get_usage_folders(snapshot, ())
    if len(uncompacted) >= MAX_USAGE_WRITES:
        days = [
            row["_day"]
            for row in usage.read(uncompacted).select("_day").distinct().collect()
        ]
        folders = _get_usage_folders(snapshot, days)
        grouped = usage.read(folders).groupBy(*_QUOTA_KEY_COLUMNS, "_day")
        totals = grouped.agg(F.sum("admitted").alias("admitted"))
        usage.rewrite(snapshot, folders, totals.hint("rebalance", "_day"))


def start_quota_job(
    messages: DataFrame,
    warehouse: Warehouse,
    job: str = "quota",
    flush_interval: timedelta | None = FLUSH_INTERVAL,
    remember_for: timedelta | None = None,
    quota: int = QUOTA,
) -> StreamingQuery:
    """Admit up to ``quota`` messages per publisher and window to a warehouse with ``QUOTA_ROUTES``.

    Admitted counts are stored in a usage table partitioned by day, and each flush reads only the
    days it touches. That table is written last, so a retried flush makes the same decisions.
    """
    schema = f"{QUOTA_LINEAGE}, admitted bigint, _day date"
    usage = warehouse.side_table(f"usage-{job}", schema, ["_day"])
    day = utc_day("_window_start").alias("_day")

    def write_batch(rows: DataFrame, flush: Flush) -> None:
        days = [row["_day"] for row in rows.select(day).distinct().collect()]
        _compact_usage(usage)
        tagged = _apply_quota(
            rows, usage.read(_get_usage_folders(usage.snapshot(), days)), quota
        )
        with cached(tagged):
            null_key = lit(None).cast("string")
            keyed = tagged.withColumns(
                {"route_key": null_key, **build_rows_by_tag(QUOTA_ROUTES)}
            )
            write_flush(warehouse, keyed, flush)
            admitted = tagged.filter(col("tag") == WIDE.tag).groupBy(
                *_QUOTA_KEY_COLUMNS, day
            )
            counts = admitted.agg(count("*").alias("admitted"))
            usage.append(counts.hint("rebalance", "_day"), flush.commit)

    window_start = time_bucket_start(
        time_bucket_index("publish_ts", QUOTA_WINDOW), QUOTA_WINDOW
    )
    projected = messages.select(
        "message_id",
        col("publisher_id").alias("_publisher_id"),
        window_start.alias("_window_start"),
        *message_fields(),
    )
    deduplicated = deduplicate_messages(projected, remember_for).drop("message_id")
    return start_flushes(
        deduplicated, write_batch, warehouse.progress(job), flush_interval
    )


def quota_report(warehouse: Warehouse) -> DataFrame:
    """Count the messages in the shared and overflow tables per publisher and window."""
    return (
        warehouse.read()
        .selectExpr(
            "_publisher_id AS publisher_id", "_window_start AS window_start", "_route"
        )
        .filter(col("publisher_id").isNotNull())
        .groupBy("publisher_id", "window_start")
        .agg(
            count_if(col("_route") == WIDE.name).alias("admitted"),
            count_if(col("_route") == OVERFLOW.name).alias("overflowed"),
        )
    )


def stream_publisher_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quota to the inbound messages and return the admitted and overflow counts."""
    warehouse = Warehouse.scratch(spark, QUOTA_ROUTES, QUOTA_LINEAGE)
    messages = stream_table(spark, data_dir, "inbound_messages")
    start_quota_job(messages, warehouse, flush_interval=None).awaitTermination()
    return quota_report(warehouse)
