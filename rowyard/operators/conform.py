"""Schema enforcement: select, order and cast the declared columns and drop all others."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    concat_ws,
    lit,
    map_filter,
    map_keys,
    size,
    when,
)
from pyspark.sql.types import DataType, IntegralType, MapType, StringType, StructType

from rowyard.functions.text import parse_integer
from rowyard.routes import STANDARD_ROUTES, STANDARD_TAGS, WIDE
from rowyard.sources.tables import read_table

# Column metadata key for the source field name, when it differs from the column name.
SOURCE_FIELD = "source_field"


@dataclass(frozen=True)
class ConformResult:
    """The conformed columns and a flag indicating whether any value failed to cast."""

    columns: list[Column]
    invalid: Column


def conform(rows: DataFrame, row_column: str, schema: StructType) -> ConformResult:
    """Conform a struct or map column to a schema, matching fields by exact name.

    Missing fields and failed casts both yield null, but only failed casts mark the row invalid.
    """
    columns, is_invalid = [], lit(False)
    for field in schema:
        source_name = field.metadata.get(SOURCE_FIELD, field.name)
        raw_value, raw_type = _extract_field(
            rows, row_column, source_name, field.dataType
        )
        typed_value = _cast_value(raw_value, raw_type, field.dataType)
        columns.append(typed_value.alias(field.name))
        if raw_type != field.dataType:
            is_invalid |= raw_value.isNotNull() & typed_value.isNull()
    return ConformResult(columns, is_invalid)


def _extract_field(
    rows: DataFrame, row_column: str, name: str, default_type: DataType
) -> tuple[Column, DataType]:
    row_type = rows.schema[row_column].dataType
    if isinstance(row_type, MapType):
        return col(row_column)[name], row_type.valueType
    if name in row_type.names:
        return col(row_column)[name], row_type[name].dataType
    return lit(None).cast(default_type), default_type


def _cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if source_type == target_type:
        return value
    if isinstance(target_type, IntegralType) and not isinstance(
        source_type, IntegralType
    ):
        # Parse from a string because a direct cast would silently truncate fractional values.
        value = parse_integer(value.cast(StringType()))
    return value.try_cast(target_type)


def select_declared_fields(fields: Column, declared_names: Collection[str]) -> Column:
    """Filter an untyped row's map to the declared fields."""
    return map_filter(fields, lambda name, _: name.isin(*declared_names))


def declared_fields() -> Column:
    """Return the ordered field names of a keyed row's standard route, or null if it has none."""
    return coalesce(
        *(
            when(col("tag") == route.tag, lit(route.schema.names))
            for route in STANDARD_ROUTES
        )
    )


def entry_count(fields: Column) -> Column:
    """Count map entries, including those with null values. Returns 0 for a null map."""
    return when(fields.isNotNull(), size(fields)).otherwise(0)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all keyed rows to the shared table's schema and flag unparseable ids."""
    keyed_df = read_table(spark, data_dir, "keyed_rows")
    conformed = conform(keyed_df, "row_fields", WIDE.schema)
    return keyed_df.select(
        "row_id", *conformed.columns, conformed.invalid.alias("id_invalid")
    )


def drop_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop undeclared fields from each routed row and report how many were dropped."""
    keyed_df = read_table(spark, data_dir, "keyed_rows").filter(
        col("tag").isin(*STANDARD_TAGS)
    )
    fields = col("row_fields")
    retained_fields = col("kept")
    retained_by_route = [
        when(
            col("tag") == route.tag, select_declared_fields(fields, route.schema.names)
        )
        for route in STANDARD_ROUTES
    ]
    retained_names = array_intersect(declared_fields(), map_keys(retained_fields))
    return keyed_df.withColumn("kept", coalesce(*retained_by_route)).select(
        "row_id",
        concat_ws(",", retained_names).alias("kept_fields"),
        *(retained_fields[name].alias(name) for name in WIDE.schema.names),
        (entry_count(fields) - entry_count(retained_fields)).alias("dropped_count"),
    )
