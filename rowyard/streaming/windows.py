"""Windowed streaming aggregations aligned to UTC: throughput per key and reject rate.

Windows are never finalized, so late rows are always counted. This is affordable because window
state grows only with time and the number of keys. Each flush emits the windows it updated.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from rowyard.functions.clock import to_interval_string
from rowyard.functions.keys import key_or_invalid
from rowyard.functions.text import byte_count
from rowyard.operators.routing import UNKNOWN_TAG, Routing
from rowyard.session import new_scratch_path
from rowyard.sinks.merged import MergedTable
from rowyard.sinks.router import Flush
from rowyard.sources.messages import attribute
from rowyard.sources.tables import stream_table
from rowyard.streaming.flushes import FLUSH_INTERVAL, start_flushes, start_merging
from rowyard.streaming.redeliveries import count_deliveries

_LOG = logging.getLogger(__name__)

THROUGHPUT_WINDOW = timedelta(minutes=5)
ALERT_WINDOW = timedelta(minutes=15)
ALERT_SLIDE = timedelta(minutes=5)
ALERT_MIN_ROWS = 10
ALERT_REJECT_RATE = 0.2

_THROUGHPUT_COUNTERS = ("deliveries", "messages", "payload_bytes")
_REJECT_REASONS = (UNKNOWN_TAG, "bad_key", "bad_id")


def _counter_table(
    spark: SparkSession,
    location: str,
    key_cols: Sequence[str],
    counter_cols: Sequence[str],
) -> MergedTable:
    """Return a table of running totals. Totals never decrease, so the max is the latest value."""
    columns = [
        *(f"{key} string" for key in key_cols),
        *(f"{name} bigint" for name in counter_cols),
    ]

    def get_latest_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", *key_cols).agg(
            *(F.max(c).alias(c) for c in counter_cols)
        )

    return MergedTable(
        spark,
        location,
        ", ".join(["window_start timestamp", *columns]),
        get_latest_totals,
    )


def throughput_table(spark: SparkSession, location: str) -> MergedTable:
    """Return the table of throughput totals per window and route key."""
    return _counter_table(spark, location, ["route_key"], _THROUGHPUT_COUNTERS)


def start_throughput(
    messages: DataFrame,
    table: MergedTable,
    flush_interval: timedelta | None = FLUSH_INTERVAL,
    remember_for: timedelta | None = None,
) -> StreamingQuery:
    """Count deliveries, distinct messages and payload bytes per key and window."""
    projected_df = messages.select(
        "message_id",
        "publish_ts",
        key_or_invalid(attribute("route_key")).alias("route_key"),
        byte_count(col("payload")).alias("payload_bytes"),
    )
    totals_df = (
        count_deliveries(projected_df, remember_for)
        .withColumn("payload_bytes", col("payload_bytes") * col("deliveries"))
        .groupBy(
            window("publish_ts", to_interval_string(THROUGHPUT_WINDOW)), "route_key"
        )
        .agg(*(F.sum(name).alias(name) for name in _THROUGHPUT_COUNTERS))
        .selectExpr("window.start AS window_start", "route_key", *_THROUGHPUT_COUNTERS)
    )
    return start_merging(totals_df, table, flush_interval, output_mode="update")


def throughput(table: MergedTable) -> DataFrame:
    """Return the current totals with the rate of distinct messages per second."""
    per_second = col("messages") / THROUGHPUT_WINDOW.total_seconds()
    return table.read().withColumn("per_second", per_second)


def fault_table(spark: SparkSession, location: str) -> MergedTable:
    """Return the table of per-window row counts and reject counts by reason."""
    return _counter_table(spark, location, [], ["row_count", *_REJECT_REASONS])


def log_alerts(raised: DataFrame) -> None:
    """Log a single warning summarizing a flush's alerts, if there are any."""
    alert_count, max_reject_rate = raised.agg(count("*"), F.max("reject_rate")).first()
    if alert_count:
        _LOG.warning(
            "Too many faulty rows in %d windows, at worst %.0f%%.",
            alert_count,
            100 * max_reject_rate,
        )


def start_fault_alerts(
    keyed: DataFrame,
    table: MergedTable,
    flush_interval: timedelta | None = FLUSH_INTERVAL,
    on_alerts: Callable[[DataFrame], None] = log_alerts,
) -> StreamingQuery:
    """Count the rows that the standard routes would reject, by reason, in sliding windows.

    After each flush, ``on_alerts`` receives the updated windows that breach the alert threshold.
    Late rows can still clear an alert, so ``standing_alerts`` is the source of truth.
    """
    totals_df = (
        keyed.select("emitted_ts", Routing(keyed).reason().alias("fault"))
        .groupBy(
            window(
                "emitted_ts",
                to_interval_string(ALERT_WINDOW),
                to_interval_string(ALERT_SLIDE),
            )
        )
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(col("fault") == reason).alias(reason)
                for reason in _REJECT_REASONS
            ),
        )
        .selectExpr("window.start AS window_start", "row_count", *_REJECT_REASONS)
    )

    def write_batch(batch_df: DataFrame, flush: Flush) -> None:
        table.add(batch_df, flush.commit)
        on_alerts(find_alert_windows(batch_df))

    return start_flushes(
        totals_df, write_batch, table.progress, flush_interval, output_mode="update"
    )


def find_alert_windows(
    windows_df: DataFrame,
    min_rows: int = ALERT_MIN_ROWS,
    max_rate: float = ALERT_REJECT_RATE,
) -> DataFrame:
    """Return windows with at least ``min_rows`` rows and a reject rate above ``max_rate``."""
    rates_df = windows_df.withColumn(
        "reject_rate", sum(map(col, _REJECT_REASONS)) / col("row_count")
    )
    return rates_df.filter(
        (col("row_count") >= min_rows) & (col("reject_rate") > max_rate)
    )


def standing_alerts(table: MergedTable) -> DataFrame:
    """Return the active alerts, based on all rows processed so far."""
    return find_alert_windows(table.read())


def stream_throughput_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inbound message rate, volume and redeliveries per key and five-minute window."""
    table = throughput_table(spark, new_scratch_path(spark, "throughput"))
    messages_df = stream_table(spark, data_dir, "inbound_messages")
    start_throughput(messages_df, table, flush_interval=None).awaitTermination()
    return throughput(table)


def stream_reject_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-minute windows in which more than 20% of the keyed rows would be rejected."""
    table = fault_table(spark, new_scratch_path(spark, "faults"))
    keyed_df = stream_table(spark, data_dir, "keyed_rows")
    start_fault_alerts(keyed_df, table, flush_interval=None).awaitTermination()
    return standing_alerts(table)
