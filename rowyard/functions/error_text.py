"""Normalize free-text error messages into templates by masking their variable parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_replace, split, trim

WILDCARD = "*"

_STACK_FRAME = r"\n[ \t]++(?:at|in|file) [^\n]*+"
_LEADING_LABELS = r"\A(?:[a-z]++ [0-9]++: )++"
_QUOTED = r"""(?<!\w)(?:'[^']*+'|"[^"]*+")"""
_NUMBER_OR_IDENTIFIER = r"(?<!\S)[^\s\p{N}_/]*+[\p{N}_/]\S*+"
# Extra whitespace indicates an empty or padded value.
_RUN_OF_VALUES = r"[\s*]{2,}+|\A\s|\s\z"


def error_shape(text: Column) -> Column:
    """Lowercase the text, strip stack frames and leading labels, and mask values with wildcards."""
    template = lower(coalesce(text, lit("")))
    template = regexp_replace(
        regexp_replace(template, _STACK_FRAME, ""), _LEADING_LABELS, ""
    )
    template = regexp_replace(template, f"{_QUOTED}|{_NUMBER_OR_IDENTIFIER}", WILDCARD)
    return trim(regexp_replace(template, _RUN_OF_VALUES, f" {WILDCARD} "))


def split_shape(template: Column | str) -> Column:
    return split(template, r"\s")
