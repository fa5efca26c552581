"""Batch version of the routing pipeline for events already stored in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from rowyard.functions.keys import stable_key
from rowyard.operators.fanout import fan_out, build_rows_by_tag
from rowyard.operators.unions import union_by_name
from rowyard.sinks.router import write_flush
from rowyard.sinks.warehouse import Warehouse
from rowyard.sources.tables import read_table


def route_events(events_df: DataFrame, warehouse: Warehouse) -> None:
    """Append each event to the shared table and a per-key table, deriving the key from its id."""
    elements = events_df.selectExpr(
        "event_id AS id", "event_type AS name", "props AS extra_field"
    )
    write_flush(warehouse, fan_out(elements, build_rows_by_tag(), stable_key("id")))


def count_destinations(warehouse: Warehouse, *group_cols: str) -> DataFrame:
    """Count rows per non-empty destination, optionally by declared columns, with route totals."""
    counts_df = union_by_name(
        warehouse.read(route)
        .groupBy(
            "_route",
            "_dataset",
            "_table_name",
            *(c for c in group_cols if c in route.schema.names),
        )
        .agg(count("*").alias("row_count"))
        for route in warehouse.routes
    )
    return counts_df.select(
        col("_route").alias("route"),
        col("_dataset").alias("dataset"),
        col("_table_name").alias("table_name"),
        *group_cols,
        "row_count",
        F.sum("row_count").over(Window.partitionBy("_route")).alias("route_rows"),
    )


def describe_destinations(warehouse: Warehouse) -> DataFrame:
    """Return the column names and row count of each non-empty destination."""
    column_names = coalesce(
        *(
            when(col("route") == route.name, ",".join(warehouse.columns(route).names))
            for route in warehouse.routes
        )
    )
    return count_destinations(warehouse).select(
        "dataset",
        "table_name",
        column_names.alias("column_names"),
        "row_count",
        "route_rows",
    )


def route_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the event log and summarize the eleven destination tables."""
    warehouse = Warehouse.scratch(spark)
    route_events(read_table(spark, data_dir, "events"), warehouse)
    return describe_destinations(warehouse)
