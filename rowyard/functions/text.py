"""Strict parsing and validation of untrusted text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    translate,
    try_validate_utf8,
    when,
)

# Valid dataset and table names. These can end up in file paths.
NAME_PATTERN = "[A-Za-z0-9_]{1,64}"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the whole text matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_valid_name(text: Column) -> Column:
    return matches_fully(text, NAME_PATTERN)


def parse_integer(text: Column) -> Column:
    """Parse an optional minus sign and ASCII digits as a 64-bit integer; otherwise return null.

    A plain cast would also accept surrounding whitespace and a plus sign.
    """
    return when(matches_fully(text, "-?[0-9]+"), text.try_cast("bigint"))


def is_base64(text: Column) -> Column:
    """Check whether the text is padded base64 in the standard alphabet."""
    return (octet_length(text) % 4 == 0) & matches_fully(text, "[A-Za-z0-9+/]*+={0,2}")


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(data.cast("string"))


def byte_count(value: Column) -> Column:
    """Return the size in bytes of a string or binary value, or 0 for null."""
    return coalesce(octet_length(value), lit(0)).cast("bigint")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only, so that homoglyphs such as the Kelvin sign remain distinct."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def quote_sql_identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
