"""Probe job that writes the same two rows on every tick to exercise all destinations."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from rowyard.operators.fanout import fan_out_independently, build_rows_by_tag
from rowyard.plans.event_log import count_destinations
from rowyard.routes import PREFIXED_ROUTES, WIDE
from rowyard.sinks.router import Flush, FlushWriter
from rowyard.sinks.warehouse import Warehouse
from rowyard.sources.tables import stream_table
from rowyard.sources.ticks import (
    TICK_DURATION,
    TICK_INTERVAL,
    expand_schedules,
    live_ticks,
    stop_after_last_tick,
    tick_count,
)
from rowyard.streaming.flushes import FLUSH_INTERVAL, start_flushes, start_routing

# Field values written on every tick.
PROBE_ROW = {"id": 1, "name": "probe", "extra_field": "test"}

_TICK_KEY_COLUMNS = ["schedule_id", "seq"]


def _keyed(ticks: DataFrame) -> DataFrame:
    fields = {f.name: lit(PROBE_ROW[f.name]).cast(f.dataType) for f in WIDE.schema}
    return fan_out_independently(
        ticks.withColumns(fields), build_rows_by_tag(), *_TICK_KEY_COLUMNS
    )


def start_probe_job(
    ticks: DataFrame,
    warehouse: Warehouse,
    job: str = "probe",
    flush_interval: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Append the probe row to the shared table and to one per-key table for every tick."""
    return start_routing(
        ticks.select(_TICK_KEY_COLUMNS),
        warehouse,
        job,
        flush_interval,
        _keyed,
        PREFIXED_ROUTES,
    )


def start_scheduled_probe_job(
    schedules_df: DataFrame,
    warehouse: Warehouse,
    job: str = "scheduled-probe",
    flush_interval: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Write probe rows for every tick of each incoming schedule.

    A schedule can expand to any number of ticks, so a flush retains only the schedules. Each
    route independently recomputes the same ticks and keys from them.
    """
    all_valid = warehouse.routes == PREFIXED_ROUTES

    def write_batch(batch_df: DataFrame, flush: Flush) -> None:
        sized_flush = replace(
            flush, input_rows=batch_df.agg(F.sum(tick_count())).first()[0]
        )
        FlushWriter(
            warehouse,
            _keyed(expand_schedules(batch_df)),
            sized_flush,
            all_valid=all_valid,
        ).write()

    return start_flushes(
        schedules_df, write_batch, warehouse.progress(job), flush_interval
    )


def run_probe(
    warehouse: Warehouse,
    tick_interval: timedelta = TICK_INTERVAL,
    duration: timedelta = TICK_DURATION,
    flush_interval: timedelta = FLUSH_INTERVAL,
    job: str = "probe",
) -> None:
    """Run the probe in real time for ``duration``. Each new run requires a new ``job`` name."""
    ticks = live_ticks(warehouse.spark, tick_interval, duration)
    stop_after_last_tick(
        start_probe_job(ticks, warehouse, job, flush_interval), duration
    )


def ingest_ticks_prefixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the probe job over all stored schedules and return row counts per destination."""
    warehouse = Warehouse.scratch(spark, PREFIXED_ROUTES)
    schedules_df = stream_table(spark, data_dir, "tick_schedules")
    start_scheduled_probe_job(
        schedules_df, warehouse, flush_interval=None
    ).awaitTermination()
    return count_destinations(warehouse, *WIDE.schema.names).drop("route")
