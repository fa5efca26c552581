"""Detect PII (email addresses, IP addresses, card numbers and phone numbers) with Spark SQL.

The patterns use possessive quantifiers and never restart inside a run of characters that has
already failed to match. They match the same text as their unoptimised equivalents, but run in
linear time and avoid deep recursion on any input.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    forall,
    inline,
    lit,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from rowyard.functions.binding import bind

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def may_contain_identifier(text: Column) -> Column:
    """Check cheaply whether a text may contain an identifier, with no false negatives."""
    numeric_checks = (text.rlike(PATTERNS[kind]) for kind in ("ip", "card", "phone"))
    return text.contains("@") | (text.rlike("[0-9]") & reduce(or_, numeric_checks))


def locate_matches(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return (row_no, kind, value, start, end) for each pattern match in (row_no, text).

    Offsets are in code points. The end offset is the cumulative sum of gap and match lengths.
    """

    def build_match(value: Column, gap: Column) -> Column:
        return struct(value.alias("value"), F.length(gap).alias("gap"))

    def extract_matches(pattern: str) -> Column:
        values = regexp_extract_all("text", lit(pattern), 0)
        gaps = split("text", pattern)
        return zip_with(values, gaps, build_match)

    kind_structs = (
        struct(lit(kind), extract_matches(pattern))
        for kind, pattern in patterns.items()
    )
    by_kind = texts.select(
        "row_no", inline(array(*kind_structs)).alias("kind", "matches")
    )
    matches = by_kind.select(
        "row_no", "kind", posexplode("matches").alias("number", "match")
    )
    length = F.length("match.value")
    window = Window.partitionBy("row_no", "kind").orderBy("number")
    end = F.sum(col("match.gap") + length).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return matches.filter(length.isNotNull()).select(
        "row_no", "kind", "match.value", (end - length).alias("start"), end.alias("end")
    )


def find_identifiers(texts: DataFrame) -> DataFrame:
    """Return the valid matches from ``locate_matches``, with a normalised ``entity`` column.

    IP octets must be at most 255, card numbers must have 16 to 19 digits and pass the Luhn check,
    and phone numbers must have 8 to 15 digits. Invalid matches are not searched for submatches.
    """
    kind, value = col("kind"), col("value")
    digits = regexp_replace(value, "[^0-9]", "")
    has_valid_octets = forall(
        split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )
    is_valid = (
        when(kind == "ip", has_valid_octets)
        .when(kind == "card", F.length(digits).between(16, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )
    normalised = when(kind.isin("card", "phone"), digits).otherwise(lower(value))
    valid_matches = locate_matches(texts, PATTERNS).filter(is_valid)
    return valid_matches.withColumn("entity", concat_ws(":", kind, normalised))


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        scaled = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    reversed_digits = reverse(regexp_extract_all(digits, lit("."), 0))
    return (
        aggregate(
            transform(reversed_digits, weight_digit), lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``. Spans must be sorted and must not overlap."""

    def apply_replacements(utf32: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing cost depends only on the slice length.
        def slice_text(start: Column, end: Column) -> Column:
            chunk = utf32.substr(
                (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            # Prepend a space so that the decoder does not strip a leading byte order mark.
            padded = concat(encode(lit(" "), "utf-32"), chunk)
            return substr(decode(padded, "utf-32"), lit(2))

        gap_starts = array_prepend(spans["end"], 0)
        gaps = zip_with(
            gap_starts, array_append(spans["start"], F.length(text)), slice_text
        )
        pieces = zip_with(
            gaps, spans["replacement"], lambda gap, repl: concat_ws("", gap, repl)
        )
        return concat_ws("", pieces)

    return bind(encode(make_valid_utf8(text), "utf-32"), apply_replacements)
