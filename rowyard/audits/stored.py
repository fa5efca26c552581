"""Audits of the destination tables. Each takes a history DataFrame: see ``sources.history``."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    least,
    octet_length,
    struct,
    to_json,
    when,
)

from rowyard.functions.clock import floor_div, to_micros, micros_between
from rowyard.functions.fingerprints import multiset_fingerprint
from rowyard.operators.intermediate import materialize
from rowyard.operators.skew import lookup_join
from rowyard.routes import NARROW, WIDE, Route
from rowyard.sources.history import read_history
from rowyard.streaming.flushes import FLUSH_INTERVAL

REPORTING_INSTANT = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)


def _rows_of(route: Route) -> Column:
    return count_if(col("route") == route.name)


def complete_flushes(history_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows of flushes that both routes had fully committed as of a timestamp."""
    is_complete = (
        (_rows_of(WIDE) > 0) & (_rows_of(NARROW) > 0) & (F.max("committed_ts") <= as_of)
    )
    flushes_df = (
        history_df.groupBy("flush_id")
        .agg(is_complete.alias("complete"))
        .filter("complete")
    )
    committed_df = history_df.filter(col("committed_ts") <= as_of)
    snapshot_df = lookup_join(
        committed_df,
        materialize(flushes_df.select("flush_id")),
        "flush_id",
        "left_semi",
    )
    return snapshot_df.select("dataset", "flush_id", *WIDE.schema.names)


def reconcile(history_df: DataFrame) -> DataFrame:
    """Count, per flush, the rows in each route that have no match in the other.

    Compares counts of identical rows instead of joining them, so duplicate-heavy flushes are cheap.
    """
    wide_count = col("wide")
    narrow_count = col("narrow")
    verdict = (
        when(col("wide_rows") == 0, "missing_wide")
        .when(col("narrow_rows") == 0, "missing_narrow")
        .when(col("only_wide") + col("only_narrow") == 0, "equal")
        .otherwise("different")
    )
    return (
        history_df.groupBy("flush_id", *NARROW.schema.names)
        .agg(_rows_of(WIDE).alias("wide"), _rows_of(NARROW).alias("narrow"))
        .groupBy("flush_id")
        .agg(
            F.sum(wide_count).alias("wide_rows"),
            F.sum(narrow_count).alias("narrow_rows"),
            F.sum(wide_count - least(wide_count, narrow_count)).alias("only_wide"),
            F.sum(narrow_count - least(wide_count, narrow_count)).alias("only_narrow"),
        )
        .withColumn("verdict", verdict)
    )


def route_lag(
    history_df: DataFrame, tolerance: timedelta = FLUSH_INTERVAL
) -> DataFrame:
    """Compute each per-key table's commit lag behind the shared table, for flushes in both.

    Lag is negative if the per-key table committed first. A flush is late if lag > ``tolerance``.
    """
    last_commit = F.max("committed_ts").alias("ts")
    commits_df = history_df.groupBy("route", "dataset", "flush_id").agg(last_commit)
    shared_df = commits_df.filter(col("route") == WIDE.name).selectExpr(
        "flush_id", "ts AS shared_ts"
    )
    lag_micros = micros_between("shared_ts", "ts")
    return (
        commits_df.filter(col("route") == NARROW.name)
        .join(shared_df, "flush_id")
        .groupBy("dataset")
        .agg(
            count("*").alias("flushes"),
            count_if(lag_micros > to_micros(tolerance)).alias("late_flushes"),
            floor_div(F.min(lag_micros), 1000).alias("least_lag_ms"),
            floor_div(F.max(lag_micros), 1000).alias("greatest_lag_ms"),
        )
    )


def get_duplicate_flushes(history_df: DataFrame) -> DataFrame:
    """Return flushes that duplicate an earlier flush of the same route, ignoring routing keys."""
    flushes_df = history_df.groupBy("route", "flush_id").agg(
        multiset_fingerprint(*WIDE.schema.names).alias("content"),
        F.min("committed_ts").alias("first_ts"),
    )
    flushes_df = materialize(
        flushes_df.select(
            "route",
            "flush_id",
            "first_ts",
            "content.row_count",
            to_json(struct("route", "content")).alias("content"),
        )
    ).rows
    originals_df = (
        flushes_df.groupBy("content")
        .agg(
            F.min(struct("first_ts", "flush_id")).alias("first"),
            count("*").alias("flushes"),
        )
        .filter("flushes > 1")
        .selectExpr("content", "first.flush_id AS original_flush_id")
    )
    return (
        lookup_join(flushes_df, materialize(originals_df), "content")
        .filter(col("flush_id") != col("original_flush_id"))
        .select("route", "flush_id", "original_flush_id", "row_count")
    )


def profile_columns(history_df: DataFrame) -> DataFrame:
    """Profile each column in one pass: row, null and exact distinct counts, freshness, lengths."""
    unpivoted_df = (
        history_df.withColumn("id", col("id").cast("string"))
        .unpivot(
            ["route", "dataset", "committed_ts"],
            WIDE.schema.names,
            "column_name",
            "value",
        )
        .filter(
            (col("route") == WIDE.name) | col("column_name").isin(NARROW.schema.names)
        )
    )
    byte_length = octet_length("value").cast("bigint")
    return (
        unpivoted_df.groupBy("dataset", "column_name", "value")
        .agg(count("*").alias("rows"), F.max("committed_ts").alias("committed_ts"))
        .groupBy("dataset", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.max("committed_ts").alias("last_commit_ts"),
            F.sum(when(isnull("value"), col("rows")).otherwise(0)).alias("null_count"),
            count("value").alias("distinct_count"),
            F.min(byte_length).alias("min_bytes"),
            F.max(byte_length).alias("max_bytes"),
        )
    )


def read_complete_flushes(
    spark: SparkSession, data_dir: str, *, at: datetime = REPORTING_INSTANT
) -> DataFrame:
    """Read a consistent point-in-time snapshot of all stored destinations."""
    return complete_flushes(read_history(spark, data_dir), at)


def reconcile_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored per-key tables against the stored shared table for each flush."""
    return reconcile(read_history(spark, data_dir))


def measure_route_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each per-key table's lag behind the shared table (the wait for a consistent read)."""
    return route_lag(read_history(spark, data_dir))


def find_replayed_flushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate stored flushes that were probably replayed after a restart."""
    return get_duplicate_flushes(read_history(spark, data_dir))


def profile_destination_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every stored destination."""
    return profile_columns(read_history(spark, data_dir))
