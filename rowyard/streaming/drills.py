"""Rehearsals of what happens to a routing job in service: flushes, a crash, a redeployment.

Each replays a data folder's keyed rows into a scratch warehouse and returns what is stored in
the end. Run them on a new cluster or file system before trusting it with live tables.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StringType, StructField

from rowyard.plans.keyed_rows import start_keyed_rows_job, with_row_lineage
from rowyard.routes import WIDE
from rowyard.session import new_scratch_path
from rowyard.sinks.router import Flush, FlushWriter, flush_number
from rowyard.sinks.warehouse import Warehouse
from rowyard.sources.tables import read_table, stream_table
from rowyard.streaming.flushes import start_flushes

DRILL_FLUSH_INTERVAL = timedelta(milliseconds=100)
SCHEMA_EVOLUTION_TIME = datetime(2025, 3, 7, tzinfo=timezone.utc)
ADDED_COLUMN = StructField("speed", StringType())


class StoppedOnPurpose(Exception):
    """The failure that a drill causes."""


def _run_to_completion(keyed: DataFrame, warehouse: Warehouse, job: str) -> None:
    start_keyed_rows_job(keyed, warehouse, job, flush_interval=None).awaitTermination()


def fail_between_routes(keyed: DataFrame, warehouse: Warehouse, job: str) -> None:
    """Run a routing job that fails in its second flush, with only its first route written.

    Only a stream that is too short for a second flush may end in any other way.
    """
    numbers = []

    def write(rows: DataFrame, flush: Flush) -> None:
        numbers.append(flush.number)
        writer = FlushWriter(warehouse, with_row_lineage(rows), flush)
        if flush.number > 0:
            _stop_after_first_route(writer, warehouse)
        writer.write()

    try:
        start_flushes(
            keyed, write, warehouse.progress(job), flush_interval=None
        ).awaitTermination()
    except StreamingQueryException as failure:
        if StoppedOnPurpose.__name__ not in str(failure):
            raise
    else:
        if any(numbers):
            raise RuntimeError("The drill had a second flush and did not stop in it.")


def _stop_after_first_route(writer: FlushWriter, warehouse: Warehouse) -> None:
    writer.write_route(warehouse.routes[0])
    raise StoppedOnPurpose


def stream_triggered_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row that a job on a timer stores from three portions, with the flush that did it."""
    warehouse = Warehouse.scratch(spark)
    keyed = stream_table(spark, data_dir, "keyed_rows", portions=3)
    query = start_keyed_rows_job(keyed, warehouse, "timed", DRILL_FLUSH_INTERVAL)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return warehouse.read().select(
        col("_source_id").alias("row_id"),
        col("_dataset").alias("dataset"),
        *WIDE.schema.names,
        flush_number(col("_flush_id")).alias("flush_no"),
    )


def stream_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row after a crash between the two routes, a restart, and a needless one."""
    warehouse = Warehouse.scratch(spark)
    keyed = stream_table(spark, data_dir, "keyed_rows", portions=3)
    fail_between_routes(keyed, warehouse, "crashing")
    _run_to_completion(keyed, warehouse, "crashing")
    _run_to_completion(keyed, warehouse, "crashing")
    return warehouse.read().selectExpr("_dataset AS dataset", *WIDE.schema.names)


def stream_second_writer_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each row is stored after two jobs ran side by side and the first ran again."""
    warehouse = Warehouse.scratch(spark)
    keyed = stream_table(spark, data_dir, "keyed_rows", portions=2)
    queries = [
        start_keyed_rows_job(keyed, warehouse, job, None) for job in ("first", "second")
    ]
    for query in queries:
        query.awaitTermination()
    _run_to_completion(keyed, warehouse, "first")
    return (
        warehouse.read()
        .groupBy(col("_dataset").alias("dataset"), *WIDE.schema.names)
        .agg(count("*").alias("copies"))
    )


def stream_widen_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared table after its job was stopped, given another column, and restarted."""
    warehouse = Warehouse.scratch(spark, [WIDE])
    wide = read_table(spark, data_dir, "keyed_rows").filter(col("tag") == WIDE.tag)
    inbox = new_scratch_path(spark, "inbox")

    def deliver_and_run(rows: DataFrame) -> None:
        rows.write.mode("append").parquet(inbox)
        _run_to_completion(
            spark.readStream.schema(rows.schema).parquet(inbox), warehouse, "widening"
        )

    early = col("emitted_ts") < SCHEMA_EVOLUTION_TIME
    deliver_and_run(wide.filter(early))
    wider = warehouse.add_column(WIDE, ADDED_COLUMN)
    deliver_and_run(wide.filter(~early))
    return warehouse.read().selectExpr("_source_id AS row_id", *wider.schema.names)
