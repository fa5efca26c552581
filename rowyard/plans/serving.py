"""Expose the standard tables to SQL users and keep them queryable during maintenance."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    when,
    zeroifnull,
)

from rowyard.functions.text import quote_sql_string
from rowyard.maintenance.compaction import compact
from rowyard.maintenance.migrate import import_history
from rowyard.maintenance.retention import expire_flushes
from rowyard.operators.intermediate import materialize
from rowyard.operators.unions import union_by_name
from rowyard.plans.messages import start_attribute_key_job
from rowyard.routes import NARROW, TABLE_NAME, WIDE
from rowyard.sinks.catalog import schema_to_field_list
from rowyard.sinks.sql_names import SqlViewRegistry
from rowyard.sinks.warehouse import Warehouse
from rowyard.sources.history import read_history
from rowyard.sources.tables import stream_table

# No key routes to the first dataset. It is populated only by imports.
PER_KEY_DATASETS = (f"{NARROW.dataset}0", *NARROW.known_datasets())
STANDARD_DATASETS = (WIDE.dataset, *PER_KEY_DATASETS)
RETENTION_CUTOFF = datetime(2025, 2, 27, tzinfo=timezone.utc)


def set_up_standard_tables(warehouse: Warehouse) -> None:
    """Create the shared table and the eleven per-key tables if they do not already exist."""
    datasets_df = warehouse.spark.range(1).select(explode(lit(list(STANDARD_DATASETS))))
    is_shared = col("dataset") == WIDE.dataset
    fields = when(is_shared, schema_to_field_list(WIDE.schema)).otherwise(
        schema_to_field_list(NARROW.schema)
    )
    definition = {"table_name": lit(TABLE_NAME), "table_fields": fields}
    warehouse.create_tables(datasets_df.toDF("dataset").withColumns(definition))


def _query_standard_tables(spark: SparkSession, columns: str) -> DataFrame:
    return union_by_name(
        spark.sql(
            f"SELECT {quote_sql_string(name)} AS dataset, {columns} FROM {name}.{TABLE_NAME}"
        )
        for name in STANDARD_DATASETS
    )


def _snapshot_row_counts(spark: SparkSession, count_column: str) -> DataFrame:
    return materialize(
        _query_standard_tables(spark, "1")
        .groupBy("dataset")
        .agg(count("*").alias(count_column))
    ).rows


def serve_destinations_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each standard table via SQL across import, expiry, streaming and compaction."""
    warehouse = Warehouse.scratch(spark)
    set_up_standard_tables(warehouse)
    SqlViewRegistry.serve(warehouse)

    has_table = (col("route") == WIDE.name) | col("dataset").isin(*PER_KEY_DATASETS)
    import_history(read_history(spark, data_dir).filter(has_table), warehouse)
    loaded_counts_df = _snapshot_row_counts(spark, "rows_loaded")
    expire_flushes(warehouse, before=RETENTION_CUTOFF)
    retained_counts_df = _snapshot_row_counts(spark, "rows_retained")
    messages = stream_table(spark, data_dir, "inbound_messages")
    start_attribute_key_job(messages, warehouse, flush_interval=None).awaitTermination()
    compact(warehouse)

    final_df = _query_standard_tables(spark, "*")
    final_counts_df = final_df.groupBy(final_df.columns).agg(
        count("*").alias("row_count")
    )
    column_lists = [
        ",".join(spark.table(f"{name}.{TABLE_NAME}").columns)
        for name in STANDARD_DATASETS
    ]
    dataset_columns = explode(
        map_from_arrays(lit(list(STANDARD_DATASETS)), lit(column_lists))
    )
    tables_df = spark.range(1).select(dataset_columns.alias("dataset", "column_names"))
    count_columns = ("rows_loaded", "rows_retained", "row_count")
    return (
        union_by_name(
            [tables_df, loaded_counts_df, retained_counts_df, final_counts_df]
        )
        .groupBy("dataset")
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in count_columns),
            count("row_count").alias("distinct_rows"),
            F.max("column_names").alias("column_names"),
        )
    )
