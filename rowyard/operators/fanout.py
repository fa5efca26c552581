"""Fan-out of source elements into tagged, keyed rows, for both batch and streaming DataFrames.

*Keyed rows* have a ``tag`` identifying their output and a ``route_key``. The row data is either
typed (one struct column per output, named after the tag) or untyped (a map of strings in
``row_fields``). Columns prefixed with an underscore are *lineage* columns: they are propagated
and stored with the row, but are not exposed in destination tables.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when

from rowyard.functions.keys import random_key, stable_key
from rowyard.routes import NARROW, STANDARD_ROUTES, STANDARD_TAGS, WIDE, Route
from rowyard.sources.messages import attribute
from rowyard.sources.tables import read_table

_FANOUT_COLUMNS = ("tag", "route_key", "row_fields", "reason", "payload")


def message_fields(route: Route = WIDE) -> list[Column]:
    """Build a route's standard columns from message metadata, without reading the payload."""
    source_columns = {
        "id": col("message_id"),
        "name": attribute("kind"),
        "extra_field": attribute("tenant"),
    }
    return [source_columns[name].alias(name) for name in route.schema.names]


def build_rows_by_tag(routes: Iterable[Route] = STANDARD_ROUTES) -> dict[str, Column]:
    """Map each route's tag to a struct of the source columns named in its schema."""
    return {route.tag: struct(*route.schema.names) for route in routes}


def lineage_columns(rows: DataFrame) -> list[str]:
    return [name for name in rows.columns if name.startswith("_")]


def _copy_per_output(
    elements: DataFrame,
    rows: Mapping[str, Column],
    key: Column,
    keep: Collection[str] = (),
) -> DataFrame:
    for tag in rows:
        if (
            not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", tag)
            or tag.lower() in _FANOUT_COLUMNS
        ):
            raise ValueError(f"The tag {tag!r} cannot name the column of its rows.")
    exploded_df = elements.withColumn("tag", explode(lit(list(rows))))
    row_columns = [when(col("tag") == tag, row).alias(tag) for tag, row in rows.items()]
    return exploded_df.select(
        "tag", key.alias("route_key"), *row_columns, *keep, *lineage_columns(elements)
    )


def fan_out(
    elements: DataFrame,
    rows: Mapping[str, Column],
    key: Column,
    keep: Collection[str] = (),
) -> DataFrame:
    """Copy each element to every output in a single pass, with a shared route key.

    ``rows`` maps each tag to a struct of arbitrary expressions. The key is evaluated once per
    element, so even a random key is the same across copies. Only lineage columns and those in
    ``keep`` are passed through from the input.
    """
    return _copy_per_output(
        elements.withColumn("route_key", key), rows, col("route_key"), keep
    )


def fan_out_independently(
    elements: DataFrame, rows: Mapping[str, Column], *id_columns: Column | str
) -> DataFrame:
    """Copy each element to every output in a single pass, with an independent key per copy.

    Keys are derived from the tag and ``id_columns``, or are random if no columns are given.
    """
    key = stable_key("tag", *id_columns) if id_columns else random_key()
    return _copy_per_output(elements, rows, key)


def get_row_column_name(keyed_df: DataFrame, tag: str) -> str:
    """Return the name of the column that holds an output's row data."""
    return "row_fields" if "row_fields" in keyed_df.columns else tag


def extract_output(
    keyed_df: DataFrame, tag: str, declared_tags: Collection[str] = STANDARD_TAGS
) -> DataFrame:
    """Select a single output by tag, with its row data in the ``value`` column."""
    if tag not in declared_tags:
        raise ValueError(
            f"There is no output {tag!r}; the outputs are {sorted(declared_tags)}."
        )
    output_df = keyed_df.filter(col("tag") == tag).withColumnRenamed(
        get_row_column_name(keyed_df, tag), "value"
    )
    return output_df.drop("tag", *declared_tags)


def flatten_output(
    output_df: DataFrame, fields: Collection[str], keep: Collection[str] = ()
) -> DataFrame:
    """Flatten an output's fields into top-level columns and drop the route key."""
    return output_df.select(*keep, *(col("value")[name].alias(name) for name in fields))


def _keys_by_output(keyed_df: DataFrame) -> DataFrame:
    row_id = coalesce(*(col(tag)["id"] for tag in STANDARD_TAGS))
    return keyed_df.select("tag", "route_key", row_id.alias("id"))


def project_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each delivered message to a wide row."""
    return read_table(spark, data_dir, "inbound_messages").select(message_fields())


def assign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a random route key to each shared table row, so duplicates are also distributed."""
    wide_df = read_table(spark, data_dir, "stored_wide").select(*WIDE.schema.names)
    return wide_df.withColumn("route_key", random_key())


def fanout_shared_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each message with a shared key and return the tag, key and id of both copies."""
    return _keys_by_output(
        fan_out(project_rows(spark, data_dir), build_rows_by_tag(), stable_key("id"))
    )


def fanout_independent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each message with independent keys and return the tag, key and id of both copies."""
    return _keys_by_output(
        fan_out_independently(project_rows(spark, data_dir), build_rows_by_tag(), "id")
    )


def select_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the narrow output of an upstream job's fan-out as unvalidated strings."""
    narrow_df = extract_output(read_table(spark, data_dir, "keyed_rows"), NARROW.tag)
    return flatten_output(narrow_df, NARROW.schema.names, keep=["row_id"])


def unwrap_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the wide output of an upstream job's fan-out for a sink, without the route key."""
    wide_df = extract_output(read_table(spark, data_dir, "keyed_rows"), WIDE.tag)
    return flatten_output(wide_df, WIDE.schema.names)
