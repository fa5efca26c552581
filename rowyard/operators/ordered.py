"""Running aggregates and as-of joins over ordered groups that may be heavily skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rowyard.session import task_count

# Session config key and default for the minimum number of rows per block.
MIN_BLOCK_ROWS = "spark.rowyard.minBlockRows"
_DEFAULT_MIN_BLOCK_ROWS = 20_000
_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 16


def _group_key(group: Sequence[str]) -> Column:
    """Pack the grouping columns into a struct for use as a null-safe join key."""
    return struct(*group).alias("_group")


@dataclass(frozen=True)
class BlockedWindow:
    """An ascending window over each group that splits large groups into blocks to handle skew.

    Running aggregates are computed within each block, then combined with the partial aggregates
    of preceding blocks. Block boundaries affect performance but never the result.
    """

    group: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def sampled(
        cls, rows: DataFrame, group: Sequence[str], order: Sequence[str]
    ) -> BlockedWindow:
        """Sample block boundaries to get similarly sized blocks for any data distribution.

        ``rows`` only needs the same distribution as the data to be ordered, so pass a DataFrame
        that is cheap to read. The sample size and boundary count scale with the task count rather
        than the row count, so boundaries and partial aggregates can be broadcast.
        """
        spark, row_count = rows.sparkSession, rows.count()
        min_block_rows = int(
            spark.conf.get(MIN_BLOCK_ROWS, str(_DEFAULT_MIN_BLOCK_ROWS))
        )
        block_rows = max(
            min_block_rows, row_count // (_BLOCKS_PER_TASK * task_count(spark))
        )
        if row_count <= 2 * block_rows:
            return cls(group, order)
        boundaries = (
            rows.sample(min(1.0, _SAMPLES_PER_BLOCK / block_rows), seed=0)
            .withColumn(
                "_place", row_number().over(Window.partitionBy(*group).orderBy(*order))
            )
            .filter(col("_place") % _SAMPLES_PER_BLOCK == 0)
            .groupBy(_group_key(group))
            .agg(sort_array(collect_list(struct(*order))).alias("_cuts"))
            .toArrow()
        )
        max_boundaries = max(map(len, boundaries["_cuts"]), default=0)
        return cls(
            group, order, broadcast(spark.createDataFrame(boundaries)), max_boundaries
        )

    def max_before(self, rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the running maximum over the group's preceding rows, or null if there are none."""
        return self._before(rows, F.max, value, greatest, name)

    def sum_before(self, rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the running sum over the group's preceding rows, or 0 if there are none."""
        sums_df = self._before(
            rows, F.sum, value, lambda a, b: coalesce(a + b, a, b), name
        )
        return sums_df.withColumn(name, zeroifnull(name))

    def _with_block(self, rows: DataFrame, how: str) -> DataFrame:
        """Assign each row a block index by binary search. An inner join drops unsplit groups."""
        boundaries = col("_cuts")
        block = col("_block")
        rows = rows.select("*", _group_key(self.group)).join(self.cuts, "_group", how)
        rows = rows.withColumn("_block", lit(0))
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate = block + (1 << bit)
            reached_boundary = get(boundaries, candidate - 1) <= struct(*self.order)
            rows = rows.withColumn(
                "_block", when(reached_boundary, candidate).otherwise(block)
            )
        return rows.drop("_group", "_cuts")

    def _before(
        self,
        rows: DataFrame,
        aggregate: Callable[[Column | str], Column],
        value: Column,
        combine: Callable[[Column, Column], Column],
        name: str,
    ) -> DataFrame:
        window = Window.partitionBy(*self.group).rowsBetween(
            Window.unboundedPreceding, -1
        )
        if not self.most_cuts:
            return rows.withColumn(
                name, aggregate(value).over(window.orderBy(*self.order))
            )

        block_keys = [*self.group, "_block"]
        prefix_aggregates_df = (
            self._with_block(rows, "inner")
            .groupBy(*block_keys)
            .agg(aggregate(value).alias("_summary"))
            .withColumn(
                "_carried", aggregate("_summary").over(window.orderBy("_block"))
            )
            .select(_group_key(self.group), "_block", "_carried")
        )
        block_aggregate = aggregate(value).over(
            window.partitionBy(*block_keys).orderBy(*self.order)
        )
        return (
            self._with_block(rows, "left")
            .withColumn(name, block_aggregate)
            .select("*", _group_key(self.group))
            .join(broadcast(prefix_aggregates_df), ["_group", "_block"], "left")
            .select(*rows.columns, combine(col(name), col("_carried")).alias(name))
        )


def as_of_join(
    rows: DataFrame, history: DataFrame, on: Sequence[str], at: str, valid_from: str
) -> DataFrame:
    """Join each row to the latest history entry for its key where ``valid_from <= at``.

    Ties on ``valid_from`` are broken by the remaining history columns, in order. Unmatched rows
    get nulls. Both sides are unioned into one timeline, so the cost scales with the sum of their
    sizes rather than the product, regardless of how long any key's history is.
    """
    entry = struct(
        valid_from, *(name for name in history.columns if name not in (*on, valid_from))
    )
    entries_df = history.dropna(subset=on).select(
        *on, col(valid_from).alias(at), entry.alias("_entry")
    )
    # On equal timestamps, history entries sort first because their tiebreaker is null.
    timeline_df = rows.withColumn("_tiebreak", xxhash64(*rows.columns)).unionByName(
        entries_df, allowMissingColumns=True
    )
    window = BlockedWindow.sampled(timeline_df, on, [at, "_tiebreak"])
    joined_df = window.max_before(timeline_df, col("_entry"), "_current")
    return joined_df.filter(isnull("_entry")).select(*rows.columns, "_current.*")
