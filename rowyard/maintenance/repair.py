"""Backfill of missing narrow rows from their corresponding wide rows in the shared table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from rowyard.functions.clock import utc_day
from rowyard.functions.keys import stable_key
from rowyard.maintenance.migrate import restore_warehouse
from rowyard.operators.intermediate import materialize
from rowyard.operators.skew import explode_range
from rowyard.operators.unions import union_by_name
from rowyard.routes import NARROW, STANDARD_ROUTES, WIDE
from rowyard.sinks.warehouse import Warehouse, rebalance_for_write

REPAIR_ORIGIN = "repair"

_ROW_MATCH_COLUMNS = ["_flush_id", *NARROW.schema.names]


def repair(warehouse: Warehouse) -> int:
    """Backfill the narrow rows missing from each flush and return the number added.

    The original route keys were never stored, so each row gets a new one. It inherits the flush
    id and commit time of its wide row, so both expire together.

    Intended for jobs with generated route keys, where every wide row has a matching narrow row
    that may be in any table. Do not run while a flush is partially written, or its pending narrow
    rows will be treated as missing.
    """
    table = warehouse.storage(NARROW)
    snapshot = table.snapshot()
    wide_df = warehouse.read(WIDE).selectExpr(
        *_ROW_MATCH_COLUMNS, "_committed_ts", "1 AS missing"
    )
    narrow_df = table.read(snapshot.folders).selectExpr(
        *_ROW_MATCH_COLUMNS, "-1 AS missing"
    )
    missing_df = materialize(
        union_by_name([wide_df, narrow_df])
        .groupBy(*_ROW_MATCH_COLUMNS)
        .agg(
            F.sum("missing").alias("missing"),
            F.max("_committed_ts").alias("_committed_ts"),
        )
        .filter("missing > 0")
    ).rows
    missing_count = missing_df.agg(F.sum("missing")).first()[0] or 0
    if missing_count:
        backfill_df = explode_range(missing_df, col("missing"), "copy").select(
            *_ROW_MATCH_COLUMNS,
            "_committed_ts",
            lit(REPAIR_ORIGIN).alias("_origin"),
            utc_day("_committed_ts").alias("_day"),
            NARROW.dataset_of(stable_key(*_ROW_MATCH_COLUMNS, "copy")).alias(
                "_dataset"
            ),
        )
        # Append via a rewrite of no folders so that only one of two concurrent repairs commits.
        table.rewrite(snapshot, [], rebalance_for_write(backfill_df))
    return missing_count


def repair_per_key_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a repair and return each flush's backfilled rows with their added and total counts."""
    warehouse = restore_warehouse(spark, data_dir, *STANDARD_ROUTES)
    repair(warehouse)
    return (
        warehouse.read(NARROW)
        .groupBy(col("_flush_id").alias("flush_id"), *NARROW.schema.names)
        .agg(
            count_if(col("_origin") == REPAIR_ORIGIN).alias("rows_added"),
            count("*").alias("narrow_rows"),
        )
        .filter("rows_added > 0")
    )
