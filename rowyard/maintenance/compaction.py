"""Compaction of the small files produced by frequent flushes."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, ceil, col, count

from rowyard.functions.clock import floor_div
from rowyard.maintenance.migrate import import_history
from rowyard.maintenance.rewriting import (
    folders_of,
    require_same_rows,
    with_first_position,
    with_position,
)
from rowyard.operators.intermediate import materialize
from rowyard.operators.unions import union_by_name
from rowyard.routes import WIDE
from rowyard.session import run_concurrently, task_count
from rowyard.sinks.table import MAX_ROWS_PER_FILE, Table
from rowyard.sinks.warehouse import Warehouse
from rowyard.sources.history import read_history

_COMPACTION_KEYS = ["_dataset", "_day"]


def compact(
    warehouse: Warehouse,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
    day: date | None = None,
) -> int:
    """Compact each destination and rejects partition into the fewest files the row limit allows.

    Days that are already compacted are skipped. Passing ``day``, usually the one that has just
    ended, also avoids counting rows for other days. Files are replaced atomically after verifying
    that the new ones contain the same rows. Whole days are replaced, so the folder list does not
    grow with the number of destinations. Returns the number of folders replaced (one per write
    and day).
    """
    tables = [*map(warehouse.storage, warehouse.routes), warehouse.rejects]
    jobs = [partial(_compact_table, table, max_rows_per_file, day) for table in tables]
    return sum(run_concurrently(warehouse.spark, jobs))


def _compact_table(table: Table, max_rows: int, day: date | None) -> int:
    snapshot = table.snapshot()
    if not snapshot.folders:
        return 0
    window = Window.partitionBy(*table.partition_by)
    has_excess_files = count("*").over(window) > ceil(
        F.sum("row_count").over(window) / max_rows
    )
    has_oversized_file = F.max("row_count").over(window) > max_rows
    files_df = with_first_position(
        table.data_files(snapshot.folders), table.partition_by
    )
    if day:
        files_df = files_df.filter(col("_day") == day)
    flagged_df = files_df.withColumn("untidy", has_excess_files | has_oversized_file)
    day_needs_compaction = bool_or("untidy").over(Window.partitionBy("_day"))
    files_to_compact = materialize(
        flagged_df.withColumn("untidy", day_needs_compaction).filter("untidy")
    )
    folders = folders_of(files_to_compact.rows)
    if not folders:
        return 0

    source_df = table.read(folders)
    full_file_count = (
        files_to_compact.rows.agg(F.sum("row_count")).first()[0] // max_rows
    )
    file_number = floor_div(col("_position"), max_rows)
    repartitioned_df = with_position(source_df, files_to_compact).repartition(
        max(full_file_count, task_count(table.spark)), *table.partition_by, file_number
    )
    verify = partial(require_same_rows, source_df)
    table.rewrite(
        snapshot, folders, repartitioned_df.drop("_position"), max_rows, verify
    )
    return len(folders)


def compact_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact six-hour files and report rows and before/after file counts by dataset and day."""
    warehouse = Warehouse.scratch(spark)
    import_history(read_history(spark, data_dir), warehouse, parts_per_day=4)
    before_df = warehouse.data_files().selectExpr(
        *_COMPACTION_KEYS, "1 AS files_before"
    )
    compact(warehouse)
    after_df = warehouse.data_files().selectExpr(
        *_COMPACTION_KEYS, "1 AS files_after", "row_count"
    )
    distinct_df = (
        warehouse.read().select(*_COMPACTION_KEYS, *WIDE.schema.names).distinct()
    )
    metrics = ("row_count", "distinct_rows", "files_before", "files_after")
    return (
        union_by_name(
            [
                before_df,
                after_df,
                distinct_df.selectExpr(*_COMPACTION_KEYS, "1 AS distinct_rows"),
            ]
        )
        .groupBy(col("_dataset").alias("dataset"), col("_day").alias("commit_day"))
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
