"""Data retention that expires whole flushes to keep all routes consistent."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    unix_micros,
    when,
)

from rowyard.functions.clock import to_micros
from rowyard.maintenance.migrate import export_history, restore_warehouse
from rowyard.maintenance.rewriting import DAY_DEPTH
from rowyard.operators.intermediate import MaterializedResult, materialize
from rowyard.operators.skew import lookup_join
from rowyard.operators.unions import union_by_name
from rowyard.routes import STANDARD_ROUTES
from rowyard.session import run_concurrently
from rowyard.sinks.table import Snapshot, Table, file_path, folder_path
from rowyard.sinks.warehouse import Warehouse, rebalance_for_write

DEFAULT_RETENTION = timedelta(hours=72)


def expire_flushes(
    warehouse: Warehouse,
    retention: timedelta = DEFAULT_RETENTION,
    before: datetime | None = None,
) -> int:
    """Delete each flush whose rows were all committed earlier than the ``before`` cutoff.

    The cutoff defaults to the latest commit time minus ``retention``.

    Only two columns are scanned to find expired flushes. Fully expired folders are dropped, and
    only partially expired folders are rewritten. Returns the number of rows deleted.
    """
    tables = [warehouse.storage(route) for route in warehouse.routes]
    snapshots = [table.snapshot() for table in tables]
    flush_stats_df = materialize(
        union_by_name(
            [
                _get_flush_stats_by_file(table, snapshot).withColumn(
                    "table", lit(index)
                )
                for index, (table, snapshot) in enumerate(zip(tables, snapshots))
            ]
        )
    ).rows
    latest_commit = flush_stats_df.agg(F.max("last_commit")).first()[0]
    if latest_commit is None:
        return 0
    flushes_df = flush_stats_df.groupBy("_flush_id").agg(
        F.max("last_commit").alias("last_commit")
    )
    cutoff = (
        unix_micros(lit(before)) if before else latest_commit - to_micros(retention)
    )
    expired_df = flushes_df.filter(col("last_commit") < cutoff)
    expired = materialize(expired_df.select("_flush_id", lit(True).alias("expired")))
    jobs = [
        partial(
            _delete_expired_rows,
            table,
            snapshot,
            flush_stats_df.filter(col("table") == index),
            expired,
        )
        for index, (table, snapshot) in enumerate(zip(tables, snapshots))
    ]
    return sum(run_concurrently(warehouse.spark, jobs))


def _get_flush_stats_by_file(table: Table, snapshot: Snapshot) -> DataFrame:
    df = table.read(snapshot.folders)
    return df.groupBy(file_path(), "_flush_id").agg(
        unix_micros(F.max("_committed_ts")).alias("last_commit"),
        count("*").alias("rows"),
    )


def _delete_expired_rows(
    table: Table, snapshot: Snapshot, shares: DataFrame, expired: MaterializedResult
) -> int:
    affected_folders = (
        lookup_join(shares, expired, "_flush_id", "left")
        .groupBy(folder_path(col("_file"), DAY_DEPTH).alias("folder"))
        .agg(
            F.sum(when(col("expired"), col("rows"))).alias("expired_rows"),
            F.sum("rows").alias("rows"),
        )
        .filter("expired_rows > 0")
        .collect()
    )
    if affected_folders:
        partially_expired = [
            row["folder"]
            for row in affected_folders
            if row["expired_rows"] < row["rows"]
        ]
        retained_df = lookup_join(
            table.read(partially_expired), expired, "_flush_id", "left_anti"
        )
        folders = [row["folder"] for row in affected_folders]
        table.rewrite(snapshot, folders, rebalance_for_write(retained_df))
    return sum(row["expired_rows"] for row in affected_folders)


def expire_old_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three-day retention and summarize the retained and deleted rows per destination."""
    warehouse = restore_warehouse(spark, data_dir, *STANDARD_ROUTES)
    before_df = export_history(warehouse).select("dataset")
    expire_flushes(warehouse)
    after_df = export_history(warehouse).select("dataset", "flush_id", "committed_ts")
    rows_kept = count("flush_id")
    rows_before = count_if(isnull("flush_id"))
    return (
        union_by_name([before_df, after_df])
        .groupBy("dataset")
        .agg(
            rows_kept.alias("rows_kept"),
            (rows_before - rows_kept).alias("rows_removed"),
            count_distinct("flush_id").alias("flushes_kept"),
            F.min("committed_ts").alias("oldest_kept_ts"),
        )
    )
