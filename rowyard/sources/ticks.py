"""Generate fixed-interval ticks. A schedule's start is inclusive and its end is exclusive."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rowyard.functions.clock import floor_div, to_micros
from rowyard.operators.skew import explode_range
from rowyard.sources.tables import read_table

TICK_INTERVAL = timedelta(milliseconds=500)
TICK_DURATION = timedelta(days=1)

_SECOND = timedelta(seconds=1)


def _count_ticks_within(duration: Column, interval: Column | int) -> Column:
    return floor_div(duration - 1, interval) + 1


def tick_count() -> Column:
    """Count a schedule's ticks: 0 unless it has a start and a positive interval and duration."""
    interval = col("interval_ms")
    duration = col("duration_ms")
    is_valid = col("start_ts").isNotNull() & (interval > 0) & (duration > 0)
    return when(is_valid, _count_ticks_within(duration, interval)).otherwise(0)


def expand_schedules(schedules_df: DataFrame) -> DataFrame:
    """Explode a batch or streaming DataFrame of schedules into one row per tick."""
    ticks_df = explode_range(schedules_df, tick_count(), "seq")
    elapsed_micros = col("seq") * col("interval_ms") * 1000
    tick_ts = timestamp_micros(unix_micros("start_ts") + elapsed_micros)
    return ticks_df.select("schedule_id", "seq", tick_ts.alias("tick_ts"))


def live_ticks(
    spark: SparkSession,
    interval: timedelta = TICK_INTERVAL,
    duration: timedelta = TICK_DURATION,
    schedule_id: int = 0,
) -> DataFrame:
    """Stream one schedule's ticks in real time, beginning when the query starts.

    Spark's rate source emits one row per elapsed second, which is exploded into the ticks within
    that second, so any interval works. The start time is checkpointed, so a restarted query
    catches up on missed ticks. Stop the query with ``stop_after_last_tick``.
    """
    if interval <= timedelta(0) or duration <= timedelta(0):
        raise ValueError("A live schedule needs a positive interval and duration.")
    rate_df = (
        spark.readStream.format("rate").options(rowsPerSecond=1, numPartitions=1).load()
    )
    elapsed_micros = col("value") * to_micros(_SECOND)
    window_end = least(elapsed_micros + to_micros(_SECOND), lit(to_micros(duration)))
    start_seq = _count_ticks_within(elapsed_micros, to_micros(interval))
    end_seq = _count_ticks_within(window_end, to_micros(interval))
    ticks_df = rate_df.filter(start_seq < end_seq).withColumn(
        "seq", explode(sequence(start_seq, end_seq - 1))
    )
    start_micros = unix_micros("timestamp") - elapsed_micros
    return ticks_df.select(
        lit(schedule_id).cast("bigint").alias("schedule_id"),
        "seq",
        timestamp_micros(start_micros + col("seq") * to_micros(interval)).alias(
            "tick_ts"
        ),
    )


def stop_after_last_tick(
    query: StreamingQuery, duration: timedelta = TICK_DURATION
) -> None:
    """Wait until a query over ``live_ticks`` has processed its last tick, then stop it."""
    duration_seconds = math.ceil(duration / _SECOND)
    while not query.awaitTermination(1):
        progress = query.lastProgress
        end_offset = str(progress.sources[0].endOffset) if progress else ""
        if end_offset.isdigit() and int(end_offset) >= duration_seconds:
            query.stop()


def source_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time spine for every schedule in ``tick_schedules``."""
    return expand_schedules(read_table(spark, data_dir, "tick_schedules"))
