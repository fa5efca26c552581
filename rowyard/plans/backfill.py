"""Backfill archived messages, then cut over to the live subscription."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, struct, when
from pyspark.sql.streaming import StreamingQuery

from rowyard.operators.fanout import fan_out, message_fields, build_rows_by_tag
from rowyard.operators.intermediate import materialize
from rowyard.routes import NARROW, WIDE
from rowyard.session import cached, run_concurrently
from rowyard.sinks.router import Flush, FlushWriter, write_flush
from rowyard.sinks.table import Table
from rowyard.sinks.warehouse import Warehouse
from rowyard.sources.archive import parse_archive
from rowyard.sources.messages import attribute
from rowyard.sources.tables import read_table, stream_table
from rowyard.streaming.flushes import FLUSH_INTERVAL, start_flushes
from rowyard.streaming.redeliveries import deduplicate_messages

ARCHIVE, LIVE = "archive", "live"
ARCHIVE_LINEAGE = "_line_id bigint, _publish_ts timestamp, _payload_bytes bigint"


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of archive lines that could not be loaded."""
    return warehouse.side_table(
        "quarantine", "line_id bigint, file_name string, line_text string"
    )


def _element_columns() -> list[Column]:
    return [*message_fields(), attribute("route_key").alias("route_key")]


def _keyed(elements: DataFrame, origin: str) -> DataFrame:
    lineage_df = elements.withColumns({"_origin": lit(origin), "_source_id": col("id")})
    return fan_out(lineage_df, build_rows_by_tag(), col("route_key"))


def load_archive(lines_df: DataFrame, warehouse: Warehouse) -> None:
    """Load each archived message from its first valid line and quarantine malformed lines.

    The load is idempotent: each table receives only its missing rows, so it is safe to rerun,
    resume after a failure, or load files that overlap with earlier ones.
    """
    parsed_df = parse_archive(lines_df).select(
        "sound",
        "file_name",
        when(~col("sound"), col("line_text")).alias("line_text"),
        struct(
            col("line_id").alias("_line_id"),
            col("publish_ts").alias("_publish_ts"),
            octet_length("payload").cast("bigint").alias("_payload_bytes"),
            *_element_columns(),
        ).alias("line"),
    )
    parsed_df = materialize(parsed_df).rows

    def load_messages() -> None:
        first_lines_df = (
            parsed_df.filter("sound")
            .groupBy("line.id")
            .agg(F.min("line").alias("line"))
        )
        keyed_df = _keyed(materialize(first_lines_df.select("line.*")).rows, ARCHIVE)
        FlushWriter(warehouse, keyed_df, skip_known=[ARCHIVE, LIVE]).write()

    def quarantine_malformed_lines() -> None:
        table = quarantine_table(warehouse)
        malformed_df = parsed_df.filter("NOT sound").selectExpr(
            "line._line_id AS line_id", "file_name", "line_text"
        )
        new_df = malformed_df.join(table.read(), ["line_id", "file_name"], "left_anti")
        table.append(new_df, Flush().commit)

    run_concurrently(warehouse.spark, [load_messages, quarantine_malformed_lines])


def start_cutover_job(
    messages: DataFrame,
    warehouse: Warehouse,
    job: str = "cutover",
    flush_interval: timedelta | None = FLUSH_INTERVAL,
    remember_for: timedelta | None = None,
) -> StreamingQuery:
    """Append deduplicated live messages, skipping those written by a completed backfill.

    Each micro-batch is anti-joined only against backfilled ids within its own id range. The join
    is skipped once the stream has passed the highest backfilled id.
    """
    backfilled_df = warehouse.read(WIDE).filter(col("_origin") == ARCHIVE).select("id")
    max_backfilled_id = backfilled_df.agg(F.max("id")).first()[0]

    def write_batch(batch_df: DataFrame, flush: Flush) -> None:
        min_id, max_id = batch_df.agg(F.min("id"), F.max("id")).first()
        if max_backfilled_id is None or min_id > max_backfilled_id:
            write_flush(warehouse, _keyed(batch_df, LIVE), flush)
            return
        overlap_df = backfilled_df.filter(col("id").between(min_id, max_id))
        new_df = batch_df.join(overlap_df, "id", "left_anti")
        with cached(new_df):
            write_flush(warehouse, _keyed(new_df, LIVE), flush)

    projected_df = messages.select("message_id", *_element_columns())
    deduplicated_df = deduplicate_messages(projected_df, remember_for).drop(
        "message_id"
    )
    return start_flushes(
        deduplicated_df, write_batch, warehouse.progress(job), flush_interval
    )


def backfill_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill and derive each line's outcome from the destination and quarantine tables."""
    warehouse = Warehouse.scratch(spark, lineage=ARCHIVE_LINEAGE)
    load_archive(
        read_table(spark, data_dir, "archive_lines", spread_by="line_id"), warehouse
    )

    loaded_df = warehouse.read(WIDE).selectExpr(
        "_line_id AS line_id",
        "'loaded' AS outcome",
        "id AS message_id",
        "_publish_ts AS publish_ts",
        "_payload_bytes AS payload_bytes",
        "name",
    )
    quarantined_df = (
        quarantine_table(warehouse)
        .read()
        .selectExpr("line_id", "'quarantined' AS outcome")
    )
    narrow_df = warehouse.read(NARROW).selectExpr(
        "_line_id AS line_id", "_dataset AS narrow_dataset"
    )
    return (
        read_table(spark, data_dir, "archive_lines")
        .select("line_id")
        .join(
            loaded_df.unionByName(quarantined_df, allowMissingColumns=True),
            "line_id",
            "left",
        )
        .join(narrow_df, "line_id", "left")
        .fillna({"outcome": "repeat"})
    )


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill and the cutover, then return every stored row with its origin."""
    warehouse = Warehouse.scratch(spark)
    load_archive(
        read_table(spark, data_dir, "archive_lines", spread_by="line_id"), warehouse
    )
    messages = stream_table(spark, data_dir, "inbound_messages")
    start_cutover_job(messages, warehouse, flush_interval=None).awaitTermination()
    return warehouse.read().selectExpr(
        "_dataset AS dataset", *WIDE.schema.names, "_origin AS origin"
    )
