"""Routes defined in a configuration table instead of in code."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, array_position, col, get, lit
from pyspark.sql.types import StructType

from rowyard.operators.conform import SOURCE_FIELD
from rowyard.operators.intermediate import materialize
from rowyard.operators.unions import union_by_name
from rowyard.plans.keyed_rows import with_row_lineage
from rowyard.routes import Route
from rowyard.sinks.catalog import parse_column_type
from rowyard.sinks.router import write_flush
from rowyard.sinks.warehouse import Warehouse
from rowyard.sources.tables import read_table


def load_routes(route_defs_df: DataFrame) -> list[Route]:
    """Build one route per row. The warehouse reports any routes that target the same table."""
    return [
        Route(
            name=row["route_name"],
            tag=row["source_tag"],
            dataset=row["dataset_stem"],
            table_name=row["table_name"],
            schema=_build_schema(row["declared_fields"]),
            per_key=row["per_key"],
        )
        for row in route_defs_df.collect()
    ]


def _build_schema(declared_fields: Sequence[Row | None]) -> StructType:
    """Build one column per field, using its position to rename invalid or duplicate names."""
    schema, used_names = StructType(), set()
    for position, field in enumerate(declared_fields, start=1):
        name, type_name = field or (None, None)
        column = (
            name
            if re.fullmatch("[A-Za-z][A-Za-z0-9_]*", name or "")
            else f"field_{position}"
        )
        while column.lower() in used_names:
            column += f"_{position}"
        used_names.add(column.lower())
        schema.add(column, parse_column_type(type_name), metadata={SOURCE_FIELD: name})
    return schema


def write_configured(keyed_df: DataFrame, warehouse: Warehouse) -> None:
    """Send each row to every route matching its tag. Rows with no matching route are dropped.

    The input is scanned once and partitioned by tag, so each route reads only its own partition.
    """
    tags = lit(sorted({route.tag for route in warehouse.routes})).cast("array<string>")
    indexed_df = with_row_lineage(keyed_df).withColumn(
        "slice", array_position(tags, col("tag"))
    )
    partitioned_df = materialize(
        indexed_df.filter("slice > 0").drop("tag"), "slice"
    ).rows
    write_flush(
        warehouse,
        partitioned_df.withColumn("tag", get(tags, col("slice").cast("int") - 1)),
    )


def route_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored values or rejection reason for each configured route and matching row."""
    warehouse = Warehouse.scratch(
        spark, load_routes(read_table(spark, data_dir, "route_defs"))
    )
    write_configured(read_table(spark, data_dir, "keyed_rows"), warehouse)

    def read_stored_rows(route: Route) -> DataFrame:
        values = array(*(col(name).cast("string") for name in route.schema.names))
        return warehouse.read(route).select(
            col("_route").alias("route_name"),
            col("_source_id").alias("row_id"),
            col("_dataset").alias("dataset"),
            col("_table_name").alias("table_name"),
            values.cast("array<string>").alias("field_values"),
        )

    rejected_df = warehouse.rejects.read().selectExpr(
        "route AS route_name",
        "_source_id AS row_id",
        "CAST(NULL AS string) AS dataset",
        "CAST(NULL AS string) AS table_name",
        "CAST(NULL AS array<string>) AS field_values",
        "reason",
    )
    return union_by_name([rejected_df, *map(read_stored_rows, warehouse.routes)])
