"""Replay of dead letters and rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, transform_values, trim, when

from rowyard.operators.intermediate import materialize
from rowyard.operators.routing import SCHEMA_MISMATCH
from rowyard.operators.unions import union_by_name
from rowyard.routes import WIDE
from rowyard.sinks.router import FlushWriter
from rowyard.sinks.warehouse import Warehouse
from rowyard.sources.tables import read_table

DEAD_LETTER_ORIGIN = "dead_letter"


def get_pending_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Return dead letters not yet resubmitted, i.e. those that are not the parent of another."""
    children_df = dead_letters.filter(col("parent_id") != col("letter_id"))
    resubmitted_df = children_df.select(col("parent_id").alias("letter_id")).distinct()
    return dead_letters.join(resubmitted_df, "letter_id", "left_anti")


def replay(dead_letters: DataFrame, warehouse: Warehouse) -> None:
    """Trim the route key and id of each pending dead letter and route it again.

    Records that fail again go to the rejects table. Previously replayed records are skipped.
    """
    cleaned_fields = transform_values(
        "row_fields",
        lambda name, value: when(name == "id", trim(value)).otherwise(value),
    )
    cleaned_df = get_pending_dead_letters(dead_letters).select(
        "tag",
        trim("route_key").alias("route_key"),
        cleaned_fields.alias("row_fields"),
        lit(DEAD_LETTER_ORIGIN).alias("_origin"),
        col("letter_id").alias("_source_id"),
    )
    FlushWriter(
        warehouse, materialize(cleaned_df).rows, skip_known=[DEAD_LETTER_ORIGIN]
    ).write()


def read_rejects_as_dead_letters(warehouse: Warehouse) -> DataFrame:
    """Read the rejects table and add the columns that dead-letter tooling expects."""
    is_replay_failure = col("_origin") == DEAD_LETTER_ORIGIN
    return warehouse.rejects.read().withColumns(
        {
            "letter_id": col("_reject_id"),
            "parent_id": when(is_replay_failure, col("_source_id")),
            "failed_ts": col("_committed_ts"),
            "error_text": col("reason"),
            "cause": lit(None).cast("string"),
        }
    )


def replay_rejects(warehouse: Warehouse) -> None:
    """Clean and replay each rejected row through its original route, at most once across runs.

    Messages with unreadable payloads have no row to clean, so they remain in the rejects table.
    """
    first_failures_df = read_rejects_as_dead_letters(warehouse).filter(
        isnull("parent_id")
    )
    reason = col("reason")
    for route in warehouse.routes:
        has_raw_value = (reason == route.invalid_value_reason) & isnull("payload")
        is_replayable = reason.isin("bad_key", SCHEMA_MISMATCH) | has_raw_value
        route_warehouse = Warehouse(
            warehouse.spark, warehouse.location, [route], retry=warehouse.retry
        )
        route_warehouse.storage(route).listeners += warehouse.storage(route).listeners
        replay(
            first_failures_df.filter((col("route") == route.name) & is_replayable),
            route_warehouse,
        )


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay pending dead letters and return the stored row or reject reason for each."""
    warehouse = Warehouse.scratch(spark)
    replay(read_table(spark, data_dir, "dead_letters"), warehouse)
    rejected_df = warehouse.rejects.read().select("_source_id", "reason")
    return union_by_name([warehouse.read(), rejected_df]).selectExpr(
        "_source_id AS letter_id", "reason", "_dataset AS dataset", *WIDE.schema.names
    )
