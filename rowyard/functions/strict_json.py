"""Strict parsing of JSON objects with no predefined schema.

Using ``from_json`` with a map of strings is almost sufficient, but it ignores trailing text,
cannot distinguish ``"7"`` from ``7``, and reformats numbers. The variant type also ignores
trailing text, and rejects duplicate keys. The text is therefore preprocessed for ``from_json``:

* Each string value is prefixed with a marker character that no other value can start with.
* Each number, except short plain integers, is converted to a string with a different marker, which
  preserves its original formatting.
* The text is wrapped in an array, followed by a random sentinel that a sender cannot guess. The
  sentinel is parsed as the second element only if the text was exactly one value.

In this module, a *value* is a member or element in that marked form. JSON null maps to SQL null.

``from_json`` also fails on very deep nesting and very long keys. Long texts that it rejects are
therefore retried with a fallback parser that has no such limits.
"""

from __future__ import annotations

import json
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_size,
    coalesce,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    map_from_entries,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from rowyard.functions.binding import bind
from rowyard.functions.text import parse_integer

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNestingDepth", "maxStringLen"), str(2**31 - 1)),
}
# Texts shorter than this cannot hit any parser limit.
_REPARSE_THRESHOLD_BYTES = 1_900

_MARK, _NUMBER_MARK = "'", "#"
_REST_OF_STRING = r'[^"\\]*+(?:\\.[^"\\]*+)*+"'
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_UP_TO_STRING_VALUE = rf'\G((?:[^"]++|"{_REST_OF_STRING}\s*+:)*+)'
_SHORT_INTEGER = r"(?:0|-?+[1-9][0-9]{0,17}+)(?![0-9.eE])"
_UP_TO_NUMBER = rf'\G((?:[^"0-9-]++|"{_REST_OF_STRING}|{_SHORT_INTEGER})*+)'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+(?!\s*+:)"
_TOKEN = rf'"{_REST_OF_STRING}|[a-z0-9-]++|\S'


def with_json_object(rows: DataFrame, name: str, text: Column) -> DataFrame:
    """Add a map column of top-level members, null unless the text is one strict JSON object."""
    marked = regexp_replace(
        text, f'{_UP_TO_STRING_VALUE}"({_REST_OF_STRING})', f'$1"{_MARK}$2'
    )
    marked = regexp_replace(
        marked, f"{_UP_TO_NUMBER}({_NUMBER})", f'$1"{_NUMBER_MARK}$2"'
    )
    # The generator blocks predicate pushdown, which would duplicate the parse in every filter.
    return rows.withColumn(name, explode(array(_parse_members(marked))))


def _parse_strict(text: Column, value_type: str) -> Column:
    """Parse the text as ``value_type``; return null unless it is exactly one such value."""
    sentinel = secrets.token_hex(8)
    trailer, key = (
        ([sentinel], 0)
        if value_type.startswith("array")
        else ({"seal": sentinel}, "seal")
    )
    wrapped = concat(lit("["), text, lit(f",{json.dumps(trailer)}]"))
    parsed = from_json(wrapped, f"array<{value_type}>", _STRICT_JSON_OPTIONS)
    return bind(parsed, lambda pair: when(get(pair, 1)[key] == sentinel, get(pair, 0)))


def _parse_members(marked: Column) -> Column:
    def parse_from_tokens(text: Column) -> Column:
        # The parser can skip values of any depth, so it can still validate the syntax.
        skeleton = regexp_replace(text, rf'\G([^"]*+){_VALID_STRING}', '$1""')
        is_valid = _parse_strict(skeleton, "struct<seal string>").isNotNull()
        is_long = octet_length(text) > _REPARSE_THRESHOLD_BYTES
        return when(
            is_long & is_valid,
            bind(transform(_tokenize_container(text), _parse_member), _members_to_map),
        )

    def parse_with_fallback(text: Column) -> Column:
        return coalesce(
            _parse_strict(text, "map<string,string>"), parse_from_tokens(text)
        )

    return bind(marked, parse_with_fallback)


def _tokenize_container(container: Column) -> Column:
    """Tokenize a valid object or array, returning one token array per member or element."""

    def scan_token(state: Column, token: Column) -> Column:
        depth = (
            state.depth
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        is_boundary = (depth == 0) | ((depth == 1) & (token == ","))
        boundaries = when(is_boundary, array_append(state.cuts, state.place)).otherwise(
            state.cuts
        )
        return struct(
            depth.alias("depth"),
            (state.place + 1).alias("place"),
            boundaries.alias("cuts"),
        )

    def split_tokens(tokens: Column) -> Column:
        def split_at(boundaries: Column) -> Column:
            def slice_after(boundary: Column, index: Column) -> Column:
                return F.slice(
                    tokens, boundary + 1, get(boundaries, index + 1) - boundary - 1
                )

            return F.filter(
                transform(boundaries, slice_after), lambda part: array_size(part) > 0
            )

        initial_state = expr("struct(0 AS depth, 1 AS place, array(1) AS cuts)")
        return aggregate(
            tokens, initial_state, scan_token, lambda state: split_at(state.cuts)
        )

    return bind(regexp_extract_all(container, lit(_TOKEN), 0), split_tokens)


def _parse_value(tokens: Column) -> Column:
    text = array_join(tokens, "")
    parsed = from_json(
        concat(lit("["), text, lit("]")), "array<string>", _STRICT_JSON_OPTIONS
    )
    return when(text.startswith('"'), get(parsed, 0)).when(text != "null", text)


def _parse_member(tokens: Column) -> Column:
    name = F.slice(tokens, 1, 1)
    value = F.slice(tokens, 3, size(tokens))
    return struct(_parse_value(name).alias("name"), _parse_value(value).alias("value"))


def _members_to_map(members: Column) -> Column:
    """Convert members to a map, keeping one member per name."""

    def deduplicate(sorted_members: Column) -> Column:
        def is_first(member: Column, index: Column) -> Column:
            return ~member["name"].eqNullSafe(get(sorted_members, index - 1)["name"])

        return F.filter(sorted_members, is_first)

    return map_from_entries(bind(sort_array(members), deduplicate))


def is_string(value: Column) -> Column:
    return value.startswith(_MARK)


def is_object(value: Column) -> Column:
    return value.startswith("{")


def is_array(value: Column) -> Column:
    return value.startswith("[")


def type_name(value: Column) -> Column:
    """Return the JSON type: "null", "string", "object", "array", "boolean" or "number"."""
    return (
        when(value.isNull(), "null")
        .when(is_string(value), "string")
        .when(is_object(value), "object")
        .when(is_array(value), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_string(value: Column) -> Column:
    """Return the content of a string value, or null for any other type."""
    return when(is_string(value), substr(value, lit(len(_MARK) + 1)))


def as_text(value: Column) -> Column:
    """Return a string's content, or any other value as compact JSON with numbers unchanged."""
    marked_pattern = f'(?:("){_MARK}({_REST_OF_STRING})|"{_NUMBER_MARK}([^"]*+)")'
    unmarked = regexp_replace(value, _UP_TO_STRING_VALUE + marked_pattern, "$1$2$3$4")
    return coalesce(as_string(value), _extract_number_text(value), unmarked)


def _extract_number_text(value: Column) -> Column:
    return when(
        value.startswith(_NUMBER_MARK), substr(value, lit(len(_NUMBER_MARK) + 1))
    )


def as_integer(value: Column, *, allow_quoted: bool) -> Column:
    """Parse a 64-bit integer with no fraction or exponent; return null for anything else."""
    quoted = [as_string(value)] if allow_quoted else []
    return parse_integer(coalesce(*quoted, _extract_number_text(value), value))


def as_object(value: Column) -> Column:
    """Parse a nested object into a map of values; return null for any other type."""
    return when(is_object(value), _parse_members(value))


def as_array(value: Column) -> Column:
    """Parse a nested array into an array of values; return null for any other type."""
    fallback = transform(_tokenize_container(value), _parse_value)
    elements = coalesce(_parse_strict(value, "array<string>"), fallback)
    return when(is_array(value), elements)
