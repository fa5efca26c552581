"""Joins and explodes that preserve parallelism on skewed data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from rowyard.operators.intermediate import MaterializedResult
from rowyard.session import task_count

_HOT_KEY_FRACTION = 0.002
_NUMBERS_PER_BLOCK = 1 << 12
_NUMBERS_PER_SUPERBLOCK = 1 << 28


def lookup_join(
    rows: DataFrame, lookup: MaterializedResult, on: str, how: str = "inner"
) -> DataFrame:
    """Join skewed rows to a lookup table with unique join keys (inner, left, semi or anti).

    Broadcast the lookup if its measured size is small enough. Otherwise, find candidate hot keys
    in one pass, salt only those keys and replicate their lookup rows.
    """
    if lookup.can_be_broadcast():
        return rows.join(broadcast(lookup.rows), on, how)
    is_hot = (
        col(on).isin(rows.freqItems([on], _HOT_KEY_FRACTION).first()[0])
        | col(on).isNull()
    )
    num_salts = task_count(rows.sparkSession)
    # Partition ids are stable across task retries, so retried rows get the same salt.
    salted_df = rows.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    replicated_df = lookup.rows.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted_df.join(replicated_df, [on, "_salt"], how).drop("_salt")


def explode_range(rows: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row ``count`` times with a zero-based index. Supports batches and streams.

    Large ranges are split into blocks and repartitioned across all tasks. Only the blocks are
    shuffled, and the full range is never built as a single array.
    """

    def split_ranges(
        ranges_df: DataFrame, length: Column | int, step: int
    ) -> DataFrame:
        start = col(index_col)
        end = start + least(lit(length), col("_count") - start) - 1
        return ranges_df.withColumn(index_col, explode(sequence(start, end, lit(step))))

    initial_df = rows.withColumns({"_count": count, index_col: lit(0).cast("bigint")})
    superblocks_df = split_ranges(
        initial_df.filter("_count > 0"), col("_count"), _NUMBERS_PER_SUPERBLOCK
    )
    blocks_df = split_ranges(
        superblocks_df, _NUMBERS_PER_SUPERBLOCK, _NUMBERS_PER_BLOCK
    )
    repartitioned_df = blocks_df.repartition(
        task_count(rows.sparkSession), *rows.columns, index_col
    )
    return split_ranges(repartitioned_df, _NUMBERS_PER_BLOCK, 1).drop("_count")
