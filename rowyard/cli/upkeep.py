"""Maintenance jobs for the destination tables."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from rowyard.cli import options as shared
from rowyard.cli.observe import MONITORS
from rowyard.maintenance import (
    compaction,
    erasure,
    migrate,
    repair,
    replay,
    resharding,
    retention,
)
from rowyard.plans.configured import load_routes
from rowyard.plans.serving import set_up_standard_tables
from rowyard.plans.tenants import TENANT_ROUTE
from rowyard.routes import STANDARD_ROUTES, Route
from rowyard.sinks.guarded import RetryingSink
from rowyard.sinks.sql_names import SqlViewRegistry
from rowyard.sinks.table import MAX_ROWS_PER_FILE
from rowyard.sinks.warehouse import Warehouse
from rowyard.sources.history import read_history, write_history
from rowyard.sources.tables import read_at
from rowyard.streaming.quota import OVERFLOW

BUILT_IN_ROUTES = (*STANDARD_ROUTES, TENANT_ROUTE, OVERFLOW)


def _get_all_routes(spark: SparkSession, options: Namespace) -> Sequence[Route]:
    if options.routes:
        return load_routes(read_at(spark, options.routes, "route_defs"))
    return BUILT_IN_ROUTES


def _open_warehouse_with_all_routes(
    spark: SparkSession, options: Namespace
) -> Warehouse:
    return shared.open_warehouse(spark, options, _get_all_routes(spark, options))


def _run_compact(spark: SparkSession, options: Namespace) -> None:
    warehouse = _open_warehouse_with_all_routes(spark, options)
    folder_count = compaction.compact(warehouse, options.max_rows_per_file, options.day)
    print(f"Merged {folder_count} folders.")


def _run_expire(spark: SparkSession, options: Namespace) -> None:
    print(
        f"Removed {retention.expire_flushes(_open_warehouse_with_all_routes(spark, options), options.retention)} rows."
    )


def _run_list_unused(spark: SparkSession, options: Namespace) -> None:
    if options.monitor:
        tables = [MONITORS[options.monitor].open_table(spark, options.output).parts]
    else:
        warehouse = Warehouse(spark, options.output, _get_all_routes(spark, options))
        tables = [*map(warehouse.storage, warehouse.routes), warehouse.rejects]
    for table in tables:
        for folder in table.unused_folders():
            print(folder)


def _run_repair(spark: SparkSession, options: Namespace) -> None:
    print(f"Restored {repair.repair(shared.open_warehouse(spark, options))} rows.")


def _run_reshard(spark: SparkSession, options: Namespace) -> None:
    print(f"Moved {resharding.reshard(shared.open_warehouse(spark, options))} rows.")


def _run_erase(spark: SparkSession, options: Namespace) -> None:
    messages_df = read_at(spark, options.source, "inbound_messages")
    assignments_df = read_at(spark, options.assignments, "key_assignments")
    to_erase_df = erasure.get_departed_publisher_messages(messages_df, assignments_df)
    result = erasure.erase(_open_warehouse_with_all_routes(spark, options), to_erase_df)
    print(f"Erased {result.rows} rows.")
    if result.left_to_reclaim:
        print(
            "Copies may remain until these are deleted:",
            *result.left_to_reclaim,
            sep="\n",
        )


def _run_replay(spark: SparkSession, options: Namespace) -> None:
    dead_letters_df = read_at(spark, options.source, "dead_letters")
    replay.replay(dead_letters_df, shared.open_warehouse(spark, options))


def _run_replay_rejects(spark: SparkSession, options: Namespace) -> None:
    replay.replay_rejects(_open_warehouse_with_all_routes(spark, options))


def _run_redeliver(spark: SparkSession, options: Namespace) -> None:
    sink = RetryingSink(_open_warehouse_with_all_routes(spark, options))
    sink.replay()
    print(f"{sink.undelivered().count()} rows are still undelivered.")


def _run_setup(spark: SparkSession, options: Namespace) -> None:
    warehouse = Warehouse(spark, options.output)
    set_up_standard_tables(warehouse)
    SqlViewRegistry.serve(warehouse)


def _sql(spark: SparkSession, options: Namespace) -> None:
    SqlViewRegistry.serve(
        Warehouse(spark, options.source, _get_all_routes(spark, options))
    )
    spark.sql(options.statement).write.parquet(options.output)


def _run_create_tables(spark: SparkSession, options: Namespace) -> None:
    Warehouse(spark, options.output).create_tables(
        read_at(spark, options.source, "catalog_tables")
    )


def _run_export(spark: SparkSession, options: Namespace) -> None:
    write_history(
        migrate.export_history(Warehouse(spark, options.source)), options.output
    )


def _run_import(spark: SparkSession, options: Namespace) -> None:
    history_df = read_history(spark, options.source)
    migrate.import_history(
        history_df, shared.open_warehouse(spark, options), options.name
    )


def _add_route_options(job: ArgumentParser) -> ArgumentParser:
    job.add_argument(
        "--routes", help="location of route definitions (default: built-in ones)"
    )
    return job


def register(jobs: shared.Jobs) -> None:
    job = _add_route_options(
        jobs.add_writer("compact", _run_compact, "merge small files")
    )
    job.add_argument(
        "--max-rows-per-file", type=shared.positive_integer, default=MAX_ROWS_PER_FILE
    )
    job.add_argument(
        "--day", type=date.fromisoformat, help="only this UTC day (default: all)"
    )
    job = _add_route_options(
        jobs.add_writer("expire", _run_expire, "remove old flushes")
    )
    shared.add_duration(
        job, "--retention", retention.DEFAULT_RETENTION, "how far back to keep rows"
    )
    job = jobs.add_writer(
        "erase", _run_erase, "erase the publishers that have left", "their messages"
    )
    job.add_argument(
        "--assignments", required=True, help="location of the key assignments"
    )
    _add_route_options(job)
    job = _add_route_options(
        jobs.add("list-unused", _run_list_unused, "list the folders to reclaim")
    )
    job.add_argument(
        "--monitor", choices=MONITORS, help="the location is this monitor's table"
    )

    jobs.add("set-up", _run_setup, "create the standard tables and name them for SQL")
    jobs.add(
        "create-tables",
        _run_create_tables,
        "create tables ahead",
        source="their definitions",
    )
    job = jobs.add(
        "sql", _sql, "query the tables by name", "the warehouse", "the result"
    )
    _add_route_options(job).add_argument("statement", help="a query of Spark SQL")

    jobs.add_writer(
        "repair", _run_repair, "restore lost narrow rows from the shared table"
    )
    jobs.add_writer("reshard", _run_reshard, "even out the per-key tables")
    jobs.add_writer(
        "replay",
        _run_replay,
        "mend dead letters and route them again",
        "the dead letters",
    )
    _add_route_options(
        jobs.add_writer("replay-rejects", _run_replay_rejects, "mend and retry rejects")
    )
    _add_route_options(
        jobs.add_writer("redeliver", _run_redeliver, "retry what a guarded job gave up")
    )

    jobs.add(
        "export",
        _run_export,
        "export the standard tables",
        "the warehouse",
        "a data folder",
    )
    job = jobs.add_writer(
        "import", _run_import, "take over exported tables", source="a data folder"
    )
    job.add_argument(
        "--name", required=True, help="an import of this name is done only once"
    )
