"""Incrementally consume the rows appended to a warehouse, delivering each row once.

The stream reads the tables' commit logs rather than their data folders, so it sees only published
writes, ignores compaction and needs no list of destinations. It reads the originally appended
files, so storage cleanup must not delete a replaced folder until every consumer has processed it.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from rowyard.files import CLAIM_FILE
from rowyard.maintenance.compaction import compact
from rowyard.maintenance.migrate import import_history
from rowyard.operators.unions import union_by_name
from rowyard.routes import WIDE
from rowyard.session import new_scratch_path
from rowyard.sinks.log import LOG_FOLDER, Entry
from rowyard.sinks.router import Flush
from rowyard.sinks.table import Table
from rowyard.sinks.warehouse import Warehouse
from rowyard.sources.history import read_history
from rowyard.streaming.flushes import FLUSH_INTERVAL, start_flushes

MAX_WRITES_PER_FLUSH = 100
SECOND_LOAD_FROM = datetime(2025, 2, 27, 12, tzinfo=timezone.utc)

_RECEIVED_SCHEMA = (
    "pass_no int, dataset string, id bigint, name string, extra_field string"
)


def start_incremental_consumer(
    warehouse: Warehouse,
    consume_batch: Callable[[DataFrame, Flush], object],
    checkpoint_path: str,
    flush_interval: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Pass appended rows to ``consume_batch`` with their lineage columns and ``_route``.

    A new consumer starts from the earliest write. An interrupted flush is retried with the same
    rows and commit name. Each consumer needs its own ``checkpoint_path``.
    """
    tables = {route.name: warehouse.storage(route) for route in warehouse.routes}

    def read_commit_log(name: str) -> DataFrame:
        reader = warehouse.spark.readStream.option(
            "maxFilesPerTrigger", MAX_WRITES_PER_FLUSH
        )
        entries = reader.text(
            f"{tables[name].files.location}/{LOG_FOLDER}/*/{CLAIM_FILE}"
        )
        return entries.select(lit(name).alias("route"), "value")

    def process_log_batch(log_entries: DataFrame, flush: Flush) -> None:
        appends_by_route: dict[str, dict[str, int]] = {name: {} for name in tables}
        for name, entry_json in log_entries.collect():
            entry = Entry(**json.loads(entry_json))
            if not entry.replaced:
                appends_by_route[name][entry.write] = entry.at
        if any(appends_by_route.values()):
            route_dfs = (
                table.read(published=appends_by_route[name]).withColumn(
                    "_route", lit(name)
                )
                for name, table in tables.items()
            )
            consume_batch(union_by_name(route_dfs), flush)

    logs = union_by_name(map(read_commit_log, tables))
    return start_flushes(
        logs, process_log_batch, checkpoint_path, flush_interval, cache=False
    )


def received_table(spark: SparkSession, location: str) -> Table:
    """Return the target table for ``start_copying``."""
    return Table(spark, location, _RECEIVED_SCHEMA)


def start_copying(
    warehouse: Warehouse,
    target: Table,
    pass_no: int = 1,
    flush_interval: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Copy rows appended to the standard destinations into one table, tagged with ``pass_no``."""

    def append_batch(rows: DataFrame, flush: Flush) -> None:
        columns = (f"{pass_no} AS pass_no", "_dataset AS dataset", *WIDE.schema.names)
        target.append(rows.selectExpr(*columns), flush.commit)

    return start_incremental_consumer(
        warehouse, append_batch, target.progress, flush_interval
    )


def stream_follow_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the copies of each row that a consumer receives in each of three runs.

    The first run follows a load, the second another load and a compaction, and the third has no
    new data.
    """
    warehouse = Warehouse.scratch(spark)
    history = read_history(spark, data_dir)
    target = received_table(spark, new_scratch_path(spark, "received"))
    in_first_load = col("committed_ts") < SECOND_LOAD_FROM

    import_history(history.filter(in_first_load), warehouse, "early")
    start_copying(warehouse, target, 1, flush_interval=None).awaitTermination()
    import_history(history.filter(~in_first_load), warehouse, "late")
    compact(warehouse)
    for pass_no in (2, 3):
        start_copying(
            warehouse, target, pass_no, flush_interval=None
        ).awaitTermination()
    return target.read().groupBy(target.schema().names).agg(count("*").alias("copies"))
