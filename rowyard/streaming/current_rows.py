"""Maintain a table of the latest row per id alongside the append-only shared table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from rowyard.operators.conform import conform
from rowyard.routes import WIDE
from rowyard.session import new_scratch_path
from rowyard.sinks.merged import MergedTable
from rowyard.sources.tables import read_table, stream_table
from rowyard.streaming.flushes import FLUSH_INTERVAL, start_merging

# Row versions are ordered by these columns. On timestamp ties, streamed rows override stored rows.
_VERSION_COLUMNS = ("updated_ts", "streamed", "position", "name", "extra_field")
_SCHEMA = (
    "id bigint, updated_ts timestamp, streamed boolean, position bigint, "
    "name string, extra_field string"
)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    grouped = versions.filter(col("id").isNotNull()).groupBy("id")
    return grouped.agg(F.max(struct(*_VERSION_COLUMNS)).alias("newest")).select(
        "id", "newest.*"
    )


def current_rows_table(spark: SparkSession, location: str) -> MergedTable:
    """Return the table of the latest version per id, including the version ordering columns."""
    return MergedTable(spark, location, _SCHEMA, _get_latest_versions)


def seed_current_rows(stored_wide: DataFrame, table: MergedTable) -> None:
    """Seed the table from the shared table. Seeding again is a no-op."""
    versions = stored_wide.selectExpr(
        *WIDE.schema.names,
        "committed_ts AS updated_ts",
        "false AS streamed",
        "flush_id AS position",
    )
    table.add(_get_latest_versions(versions), "seed")


def start_current_rows(
    keyed: DataFrame,
    table: MergedTable,
    flush_interval: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Upsert wide rows into the table. A newer row replaces every column of an older one."""
    versions = keyed.filter(col("tag") == WIDE.tag).select(
        *conform(keyed, "row_fields", WIDE.schema).columns,
        col("emitted_ts").alias("updated_ts"),
        lit(True).alias("streamed"),
        col("row_id").alias("position"),
    )
    return start_merging(versions, table, flush_interval, _get_latest_versions)


def current_rows(table: MergedTable) -> DataFrame:
    """Return the current row for each id with its update time and origin (stored or stream)."""
    origin = when(col("streamed"), "stream").otherwise("stored")
    return table.read().select(*WIDE.schema.names, "updated_ts", origin.alias("origin"))


def stream_upsert_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per id across the stored shared table and the keyed row stream."""
    table = current_rows_table(spark, new_scratch_path(spark, "current-rows"))
    seed_current_rows(read_table(spark, data_dir, "stored_wide"), table)
    keyed = stream_table(spark, data_dir, "keyed_rows")
    start_current_rows(keyed, table, flush_interval=None).awaitTermination()
    return current_rows(table)
