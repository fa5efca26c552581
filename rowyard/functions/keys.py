"""Routing keys: the strings "1" to "10" that distribute rows across the per-key tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, pmod, rand, when, xxhash64

KEY_COUNT = 10
KEYS = tuple(str(number) for number in range(1, KEY_COUNT + 1))


def stable_key(*id_cols: Column | str, key_count: int = KEY_COUNT) -> Column:
    """Hash the id columns to a uniformly distributed key that is stable across runs and replays.

    Pass columns that identify the source element, not the row's content: all rows may be identical.
    """
    return (pmod(xxhash64(*id_cols), lit(key_count)) + 1).cast("string")


def random_key(key_count: int = KEY_COUNT) -> Column:
    """Generate a random key per row, for rows that have no identifier.

    Apply it directly after a scan. After a shuffle, the row order, and therefore each row's
    key, can change when a lost task is retried.
    """
    return (floor(rand() * key_count) + 1).cast("string")


def key_or_invalid(key: Column) -> Column:
    """Return the key for reporting, mapping null and unrecognized keys to "invalid"."""
    return when(key.isin(*KEYS), key).otherwise("invalid")
