"""Compare flush intervals: longer intervals produce fewer, larger writes but increase latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit, pmod, unix_micros

from rowyard.functions.clock import MINUTE, floor_div, to_micros, time_bucket_index
from rowyard.operators.routing import Routing
from rowyard.sources.tables import read_table

CANDIDATE_MINUTES = (1, 5, 15, 60)


def interval_costs(
    keyed_rows: DataFrame, minutes: Sequence[int] = CANDIDATE_MINUTES
) -> DataFrame:
    """Return write counts, write sizes and mean wait per destination and UTC-aligned interval.

    The input is scanned once, pre-aggregated by minute, then rolled up to each interval.
    """
    routing = Routing(keyed_rows)
    offset_micros = pmod(unix_micros("emitted_ts"), to_micros(MINUTE))
    by_minute = (
        keyed_rows.filter(routing.reason().isNull())
        .withColumns(
            {
                "dataset": routing.dataset(),
                "minute": time_bucket_index("emitted_ts", MINUTE),
            }
        )
        .groupBy("dataset", "minute")
        .agg(count("*").alias("rows"), F.sum(offset_micros).alias("micros_in"))
    )
    interval = col("interval_minutes")
    micros_until_flush = (interval - pmod("minute", interval)) * to_micros(MINUTE)
    wait_micros = col("rows").cast("decimal(16,0)") * micros_until_flush - col(
        "micros_in"
    )
    return (
        by_minute.withColumn("interval_minutes", explode(lit(list(minutes))))
        .groupBy("dataset", interval, floor_div(col("minute"), interval))
        .agg(F.sum("rows").alias("rows"), F.sum(wait_micros).alias("waited"))
        .groupBy("dataset", interval)
        .agg(
            count("*").alias("writes"),
            avg("rows").alias("mean_write_rows"),
            F.max("rows").alias("largest_write_rows"),
            expr("sum(waited) div (1000 * sum(rows))").alias("mean_wait_ms"),
        )
    )


def compare_flush_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare flush intervals of 1, 5, 15 and 60 minutes per destination for ``keyed_rows``."""
    return interval_costs(read_table(spark, data_dir, "keyed_rows"))
