"""Data quality checks on the untyped, keyed rows before they are written to the sinks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    broadcast,
    col,
    count,
    count_if,
    equal_null,
    explode,
    lit,
    map_from_arrays,
    min_by,
    row_number,
    spark_partition_id,
    trim,
    when,
    xxhash64,
)

from rowyard.functions.keys import KEY_COUNT, KEYS
from rowyard.functions.text import byte_count, lower_ascii, parse_integer
from rowyard.operators.conform import declared_fields
from rowyard.operators.routing import Routing
from rowyard.routes import NARROW, STANDARD_TAGS, WIDE
from rowyard.sources.tables import read_table

# Critical value for a uniform distribution over ten keys at a significance level of 0.001.
CHI_SQUARE_CRITICAL_VALUE = 27.877
SAMPLE_SIZE = 100

_SAMPLE_BUCKETS = 256


def _filter_standard_outputs(keyed_df: DataFrame) -> DataFrame:
    return keyed_df.filter(col("tag").isin(*STANDARD_TAGS))


def key_balance(keyed_df: DataFrame) -> DataFrame:
    """Compute each output's key distribution and run a chi-square test for uniformity."""
    key_counts = array(*(count_if(col("route_key") == key) for key in KEYS))
    output_counts_df = (
        _filter_standard_outputs(keyed_df)
        .filter(col("route_key").isin(*KEYS))
        .groupBy("tag")
        .agg(key_counts.alias("counts"), count("*").alias("rows"))
    )
    expected = col("rows") / KEY_COUNT
    chi_square = aggregate(
        "counts",
        lit(0.0),
        lambda acc, observed: acc + (observed - expected) ** 2 / expected,
    )
    return output_counts_df.select(
        "tag",
        explode(map_from_arrays(lit(list(KEYS)), "counts")).alias(
            "route_key", "row_count"
        ),
        "rows",
        chi_square.alias("chi_square"),
    ).select(
        "tag",
        "route_key",
        "row_count",
        (col("row_count") / col("rows")).alias("row_share"),
        "chi_square",
        (col("chi_square") > CHI_SQUARE_CRITICAL_VALUE).alias("uneven"),
    )


def get_mismatched_pairs(keyed_df: DataFrame) -> DataFrame:
    """Return elements that did not produce exactly one row per output with the same key."""

    def build_tag_aggregates(tag: str) -> tuple[Column, Column]:
        row_id = when(col("tag") == tag, col("row_id"))
        first_key = min_by("route_key", row_id)
        return count(row_id).alias(f"{tag}_rows"), first_key.alias(f"{tag}_key")

    count_aggs, key_aggs = zip(
        build_tag_aggregates(WIDE.tag), build_tag_aggregates(NARROW.tag)
    )
    wide_rows = col("wide_rows")
    narrow_rows = col("narrow_rows")
    finding = (
        when(wide_rows == 0, "missing_wide")
        .when(narrow_rows == 0, "missing_narrow")
        .when((wide_rows > 1) | (narrow_rows > 1), "repeated")
        .when(~equal_null("wide_key", "narrow_key"), "keys_differ")
    )
    pairs_df = (
        _filter_standard_outputs(keyed_df)
        .groupBy("element_id")
        .agg(*count_aggs, *key_aggs)
    )
    return pairs_df.withColumn("finding", finding).filter(col("finding").isNotNull())


def dropped_fields(keyed_df: DataFrame) -> DataFrame:
    """Summarize fields not in each output's schema, suggesting a matching field if there is one."""
    standard_df = _filter_standard_outputs(keyed_df)
    undeclared_df = (
        standard_df.select(
            "tag", "emitted_ts", explode("row_fields").alias("field_name", "value")
        )
        .filter(~array_contains(declared_fields(), col("field_name")))
        .groupBy("tag", "field_name")
        .agg(
            count("*").alias("row_count"),
            F.sum(byte_count(col("value"))).alias("dropped_bytes"),
            F.min("emitted_ts").alias("first_seen"),
            F.max("emitted_ts").alias("last_seen"),
        )
    )
    output_counts_df = standard_df.groupBy("tag").agg(count("*").alias("rows"))
    normalized = lower_ascii(trim("field_name"))
    return undeclared_df.join(broadcast(output_counts_df), "tag").select(
        "tag",
        "field_name",
        "row_count",
        (col("row_count") / col("rows")).alias("row_share"),
        "dropped_bytes",
        "first_seen",
        "last_seen",
        when(array_contains(declared_fields(), normalized), normalized).alias(
            "resembles"
        ),
    )


def unseen_ids(keyed_df: DataFrame, stored_wide_df: DataFrame) -> DataFrame:
    """Return the ids of incoming wide rows that are not in the shared table.

    The result is exact. A Bloom filter would save little here: it grows with the stored ids and
    must be broadcast to every task, while the anti join shuffles only distinct 8-byte ids.
    """
    incoming_df = (
        keyed_df.filter(col("tag") == WIDE.tag)
        .groupBy(parse_integer(col("row_fields")["id"]).alias("id"))
        .agg(count("*").alias("row_count"), F.min("emitted_ts").alias("first_seen"))
        .filter(col("id").isNotNull())
    )
    return incoming_df.join(stored_wide_df.select("id").distinct(), "id", "left_anti")


def sample_destinations(
    keyed_df: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Return a deterministic, uniform sample of the valid rows for each destination.

    Selects the rows with the lowest hashes. The limit is applied per task, then within a fixed
    number of buckets, so the final ranking for a destination handles a bounded number of rows.
    """
    routing = Routing(keyed_df)
    valid_df = keyed_df.filter(routing.reason().isNull()).select(
        routing.dataset().alias("dataset"),
        "row_id",
        xxhash64(lit(seed), "row_id").alias("lot"),
    )

    def take_lowest_hashes(df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy("lot", "row_id")
        )
        return df.withColumn("sample_no", rank).filter(col("sample_no") <= size)

    bucketed_df = valid_df.withColumn("heat", spark_partition_id() % _SAMPLE_BUCKETS)
    candidates_df = take_lowest_hashes(bucketed_df, "dataset", "heat")
    destination_counts_df = valid_df.groupBy("dataset").agg(
        count("*").alias("population")
    )
    return (
        take_lowest_hashes(candidates_df, "dataset")
        .join(broadcast(destination_counts_df), "dataset")
        .select("dataset", "sample_no", "row_id", "population")
    )


def audit_key_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each route's keyed rows are evenly distributed across the ten keys."""
    return key_balance(read_table(spark, data_dir, "keyed_rows"))


def audit_fanout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source elements whose keyed rows are missing, duplicated or have mismatched keys."""
    return get_mismatched_pairs(read_table(spark, data_dir, "keyed_rows"))


def report_dropped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that the standard routes silently drop from the keyed rows."""
    return dropped_fields(read_table(spark, data_dir, "keyed_rows"))


def approx_unseen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids in the keyed rows that are not yet in the stored shared table."""
    keyed_df = read_table(spark, data_dir, "keyed_rows")
    return unseen_ids(keyed_df, read_table(spark, data_dir, "stored_wide"))


def sample_rows_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 100 keyed rows per destination for manual review."""
    return sample_destinations(read_table(spark, data_dir, "keyed_rows"))
