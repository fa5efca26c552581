"""Merge overlapping or nearby integer intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_add


def merge_intervals(
    intervals_df: DataFrame,
    group_cols: Sequence[str],
    reach: int,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Merge each ``[low, high]`` interval with those ending at most ``reach`` before it starts.

    Columns in ``totals`` are summed over the merged intervals. Each group is sorted in a single
    task, so pre-aggregate the intervals or choose groups of bounded size.
    """
    window = Window.partitionBy(*group_cols).orderBy("low", "high")
    prev_max_high = F.max("high").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_interval = col("low") > try_add(prev_max_high, lit(reach))
    return (
        intervals_df.withColumn("apart", starts_new_interval)
        .withColumn("span_no", count_if("apart").over(window))
        .groupBy(*group_cols, "span_no")
        .agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            *(F.sum(name).alias(name) for name in totals),
        )
        .drop("span_no")
    )
