"""Erasure of departed publishers' rows from tables that identify rows only by message id."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, struct

from rowyard.functions.text import parse_integer
from rowyard.operators.intermediate import MaterializedResult, materialize
from rowyard.operators.skew import lookup_join
from rowyard.operators.unions import union_by_name
from rowyard.plans.messages import fan_out_by_attribute
from rowyard.routes import NARROW, WIDE
from rowyard.session import run_concurrently
from rowyard.sinks.router import write_flush
from rowyard.sinks.table import WRITE_COLUMN, Table, write_of
from rowyard.sinks.warehouse import Warehouse, rebalance_for_write
from rowyard.sources.tables import read_table


@dataclass(frozen=True)
class ErasureResult:
    """The number of rows erased and the unused folders that may still contain copies of them."""

    rows: int
    left_to_reclaim: list[str]


def get_departed_publisher_messages(
    messages: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return id and publisher_id for messages whose publisher's latest assignment has no key."""
    latest_assignment = F.max(struct("valid_from", "assignment_id", "route_key")).alias(
        "last"
    )
    departed_df = (
        assignments.groupBy("publisher_id")
        .agg(latest_assignment)
        .filter(isnull("last.route_key"))
    )
    message_ids_df = messages.select(col("message_id").alias("id"), "publisher_id")
    return lookup_join(
        message_ids_df,
        materialize(departed_df.drop("last")),
        "publisher_id",
        "left_semi",
    ).distinct()


def erase(warehouse: Warehouse, ids: DataFrame) -> ErasureResult:
    """Delete all rows whose id is in ``ids`` from the destination and rejects tables.

    Each write containing a matching row, even in a superseded part, is fully and atomically
    rewritten so that no active folder contains one. Unused folders written by this warehouse
    instance are then deleted. Unused folders from other runs are never touched, so erasure is
    complete only after storage cleanup has reclaimed the folders listed in the result.
    """
    ids_to_erase = materialize(
        ids.select(col("id").alias("_erased_id")).dropna().distinct()
    )
    routes_with_id = [route for route in warehouse.routes if "id" in route.schema.names]
    targets = [(warehouse.storage(route), col("id")) for route in routes_with_id]
    targets.append((warehouse.rejects, parse_integer(col("row_fields")["id"])))
    erased_counts = run_concurrently(
        warehouse.spark,
        [partial(_erase_from_table, *target, ids_to_erase) for target in targets],
    )
    unused_folders = [
        folder for table, _ in targets for folder in table.unused_folders()
    ]
    return ErasureResult(sum(erased_counts), unused_folders)


def _erase_from_table(table: Table, row_id: Column, doomed: MaterializedResult) -> int:
    def join_erasure_ids(folders: list[str], how: str) -> DataFrame:
        df = table.read(folders, snapshot.published).withColumn("_erased_id", row_id)
        return lookup_join(df, doomed, "_erased_id", how).drop("_erased_id")

    snapshot, erased_count = table.snapshot(), 0
    writes = sorted(set(map(write_of, snapshot.folders)))
    matches = (
        join_erasure_ids(writes, "left_semi").select(WRITE_COLUMN).distinct().collect()
    )
    affected_writes = {f"{WRITE_COLUMN}={row[WRITE_COLUMN]}" for row in matches}
    if folders := [
        folder for folder in snapshot.folders if write_of(folder) in affected_writes
    ]:
        erased_count = join_erasure_ids(folders, "left_semi").count()
        table.rewrite(
            snapshot,
            folders,
            rebalance_for_write(join_erasure_ids(folders, "left_anti")),
        )
    table.remove_own_unused_folders()
    return erased_count


def _read_all_ids(warehouse: Warehouse) -> DataFrame:
    dfs = warehouse.read(WIDE), warehouse.read_with_rejects(NARROW)
    return union_by_name(df.selectExpr("_dataset AS dataset", "id") for df in dfs)


def erase_departed_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase departed publishers' rows and return erased and retained counts per dataset."""
    warehouse = Warehouse.scratch(spark)
    messages = read_table(spark, data_dir, "inbound_messages")
    write_flush(warehouse, fan_out_by_attribute(messages))
    ids_to_erase = materialize(
        get_departed_publisher_messages(
            messages, read_table(spark, data_dir, "key_assignments")
        )
    )
    matches_by_dataset = lookup_join(
        _read_all_ids(warehouse), ids_to_erase, "id"
    ).groupBy("dataset")
    erased_counts = materialize(
        matches_by_dataset.agg(
            count("*").alias("rows_erased"),
            count_distinct("publisher_id").alias("publishers_erased"),
        )
    )
    erase(warehouse, ids_to_erase.rows)
    retained_counts_df = (
        _read_all_ids(warehouse)
        .groupBy("dataset")
        .agg(count("*").alias("rows_kept"), count_distinct("id").alias("ids_kept"))
    )
    return erased_counts.rows.join(retained_counts_df, "dataset", "full").fillna(0)
