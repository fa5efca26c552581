"""Table definitions as they are written down: a list of field names and type names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    concat,
    exists,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from rowyard.functions.text import lower_ascii

CATALOG_SCHEMA = (
    "dataset string, table_name string, "
    "table_fields array<struct<field_name string, field_type string>>"
)


def parse_column_type(type_name: str | None) -> DataType:
    """The type of a column defined by name. Values of unknown types are kept as text."""
    return LongType() if type_name == "INTEGER" else StringType()


def format_type_name(data_type: DataType) -> str:
    return "INTEGER" if data_type == LongType() else data_type.simpleString().upper()


def _field_struct(name: Column, type_name: Column) -> Column:
    return struct(name.alias("field_name"), type_name.alias("field_type"))


def schema_to_field_list(schema: StructType) -> Column:
    """A schema as it is written down."""
    return array(
        *(_field_struct(lit(f.name), lit(format_type_name(f.dataType))) for f in schema)
    )


def is_schema_compatible(table_fields: Column, schema: StructType) -> Column:
    """Whether a table has every declared column with its type, in any order and ASCII case."""

    def folded(fields: Column) -> Column:
        return transform(
            fields,
            lambda f: _field_struct(lower_ascii(f["field_name"]), f["field_type"]),
        )

    return (
        size(array_except(folded(schema_to_field_list(schema)), folded(table_fields)))
        == 0
    )


def with_field(table_fields: Column, column: StructField) -> Column:
    """A table's fields with one more at the end, unless it has a field of that name."""
    taken = exists(
        table_fields, lambda f: lower_ascii(f["field_name"]) == column.name.lower()
    )
    longer = concat(table_fields, schema_to_field_list(StructType([column])))
    return when(taken, table_fields).otherwise(longer)
