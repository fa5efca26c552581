"""Parse and serialize archived messages, stored as one JSON envelope per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    base64,
    col,
    lit,
    replace,
    struct,
    timestamp_millis,
    to_json,
    transform_values,
    unbase64,
    unix_millis,
    when,
)

from rowyard.functions import strict_json
from rowyard.functions.text import is_base64

_LAST_MILLISECOND_OF_9999 = 253_402_300_799_999


def _parse_identifier(value: Column) -> Column:
    return strict_json.as_integer(value, allow_quoted=False)


def _parse_epoch_millis(value: Column) -> Column:
    millis = strict_json.as_integer(value, allow_quoted=False)
    return timestamp_millis(when(millis.between(0, _LAST_MILLISECOND_OF_9999), millis))


def _decode_base64(value: Column) -> Column:
    text = strict_json.as_string(value)
    return unbase64(when(is_base64(text), text))


def string_map(value: Column) -> Column:
    """Parse a JSON object into a string map. Non-string values become null."""
    json_fields = strict_json.as_object(value)
    return transform_values(
        json_fields, lambda _, field_value: strict_json.as_string(field_value)
    )


# Envelope schema: maps each output column to its JSON key and parser.
ENVELOPE_FIELDS = {
    "message_id": ("message_id", _parse_identifier),
    "publish_ts": ("publish_ms", _parse_epoch_millis),
    "publisher_id": ("publisher_id", _parse_identifier),
    "payload": ("data", _decode_base64),
    "attributes": ("attributes", string_map),
}


def serialize_archive_line() -> Column:
    """Serialize a message as a single JSON line, omitting null fields."""
    envelope = struct(
        "message_id",
        unix_millis("publish_ts").alias("publish_ms"),
        "publisher_id",
        replace(base64("payload"), lit("\r\n"), lit("")).alias("data"),
        "attributes",
    )
    return to_json(envelope, {"ignoreNullFields": "true"})


def parse_archive(lines_df: DataFrame) -> DataFrame:
    """Add the parsed envelope columns and a ``sound`` validity flag to each line.

    A line is valid if it has a message ID and a publish time, and its data is absent or decodable.
    """
    json_fields = col("_members")
    parsed_df = strict_json.with_json_object(
        lines_df, "_members", col("line_text")
    ).withColumns(
        {
            column: parse(json_fields[key])
            for column, (key, parse) in ENVELOPE_FIELDS.items()
        }
    )
    is_valid = (
        col("message_id").isNotNull()
        & col("publish_ts").isNotNull()
        & (json_fields["data"].isNull() | col("payload").isNotNull())
    )
    return parsed_df.withColumn("sound", is_valid).drop("_members")
