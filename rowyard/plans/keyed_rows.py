"""Jobs that write the untyped rows produced by an upstream job's fan-out."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, size, when
from pyspark.sql.streaming import StreamingQuery

from rowyard.maintenance.migrate import restore_warehouse
from rowyard.operators.routing import SCHEMA_MISMATCH
from rowyard.operators.unions import union_by_name
from rowyard.routes import STANDARD_ROUTES, TABLE_NAME, WIDE
from rowyard.sinks.router import FlushWriter, write_flush
from rowyard.sinks.table import MAX_ROWS_PER_FILE
from rowyard.sinks.warehouse import Warehouse
from rowyard.sources.tables import read_table
from rowyard.streaming.flushes import FLUSH_INTERVAL, start_routing

MIN_FILES_PER_LOAD = 40

_DATASET_EXPR = "_dataset AS dataset"


def with_row_lineage(keyed: DataFrame) -> DataFrame:
    """Select ``row_id`` as ``_source_id`` to trace written and rejected rows back to the input."""
    return keyed.select(
        "tag", "route_key", "row_fields", col("row_id").alias("_source_id")
    )


def start_keyed_rows_job(
    keyed: DataFrame,
    warehouse: Warehouse,
    job: str = "keyed-rows",
    flush_interval: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Write a stream of keyed rows, recording each row's stream position as lineage."""
    return start_routing(with_row_lineage(keyed), warehouse, job, flush_interval)


def _read_keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_row_lineage(read_table(spark, data_dir, "keyed_rows"))


def write_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write keyed rows using the two standard routes and return each stored row with its table."""
    warehouse = Warehouse.scratch(spark)
    write_flush(warehouse, _read_keyed_rows(spark, data_dir))
    return warehouse.read().selectExpr(
        _DATASET_EXPR, "_table_name AS table_name", *WIDE.schema.names
    )


def write_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write keyed rows and return each row's destination or rejection reason."""
    warehouse = Warehouse.scratch(spark)
    write_flush(warehouse, _read_keyed_rows(spark, data_dir))
    written_df = warehouse.read().selectExpr(
        "_source_id", "'written' AS status", _DATASET_EXPR, "id"
    )
    rejected_df = warehouse.rejects.read().selectExpr(
        "_source_id", "'rejected' AS status", "reason", "row_fields['id'] AS raw_id"
    )
    return union_by_name([written_df, rejected_df]).selectExpr(
        "_source_id AS row_id", "status", "reason", "dataset", "id", "raw_id"
    )


def write_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the copies of each row before and after appending the same batch twice."""
    warehouse = restore_warehouse(spark, data_dir, *STANDARD_ROUTES)
    before_df = warehouse.read().withColumn("before", lit(True))
    keyed = _read_keyed_rows(spark, data_dir)
    write_flush(warehouse, keyed)
    write_flush(warehouse, keyed)
    after_df = warehouse.read().withColumn("before", lit(False))
    return (
        before_df.unionByName(after_df)
        .groupBy(expr(_DATASET_EXPR), *WIDE.schema.names)
        .agg(
            count_if("before").alias("copies_before"),
            count_if(~col("before")).alias("copies_after"),
        )
    )


def write_create_if_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of a load for each destination when some tables already exist."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create_tables(read_table(spark, data_dir, "catalog_tables"))
    existing_df = warehouse.tables().select(
        "dataset", "table_name", lit(True).alias("existed")
    )
    write_flush(warehouse, _read_keyed_rows(spark, data_dir))

    written_df = warehouse.read().selectExpr(_DATASET_EXPR, "true AS written")
    rejected_df = warehouse.rejects.read().filter(col("reason") == SCHEMA_MISMATCH)
    counts_df = (
        written_df.unionByName(rejected_df.selectExpr("dataset", "false AS written"))
        .groupBy("dataset")
        .agg(
            count_if("written").alias("rows_written"),
            count_if(~col("written")).alias("rows_refused"),
        )
    )
    tables_df = warehouse.tables().filter(col("table_name") == TABLE_NAME)
    action = (
        when(col("rows_refused") > 0, "mismatch")
        .when(col("existed"), "kept")
        .otherwise("created")
    )
    return (
        counts_df.join(tables_df, "dataset")
        .join(existing_df, ["dataset", "table_name"], "left")
        .select(
            "dataset",
            action.alias("action"),
            size("table_fields").alias("column_count"),
            "rows_written",
            "rows_refused",
        )
    )


def write_rebalanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write skewed data with a row limit per file and return file statistics per destination."""

    def get_row_limit(accepted_count: int) -> int:
        return min(math.ceil(accepted_count / MIN_FILES_PER_LOAD), MAX_ROWS_PER_FILE)

    warehouse = Warehouse.scratch(spark)
    writer = FlushWriter(
        warehouse, _read_keyed_rows(spark, data_dir), max_rows_per_file=get_row_limit
    )
    writer.write()
    return (
        warehouse.data_files()
        .groupBy(expr(_DATASET_EXPR))
        .agg(
            F.sum("row_count").alias("row_count"),
            lit(writer.max_rows_per_file).cast("bigint").alias("target_rows"),
            count("*").alias("file_count"),
            F.max("row_count").alias("largest_file_rows"),
        )
    )
