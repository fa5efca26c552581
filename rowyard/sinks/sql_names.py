"""Expose a warehouse's destination tables to SQL users as ``<dataset>.<table>`` views.

Each route gets an external table in Spark's catalog, whose partitions are its current folders, and
a view over that table. Each destination is a view over its routes' views. An append adds
partitions. A rewrite registers a new table and then atomically repoints the route's view to it.
"""

from __future__ import annotations

import hashlib
import logging
import threading
from collections.abc import Collection
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Row

from rowyard.functions.text import quote_sql_identifier, quote_sql_string
from rowyard.routes import Route
from rowyard.sinks.table import WRITE_COLUMN, SchemaMismatchError, Table
from rowyard.sinks.warehouse import Warehouse

_LOG = logging.getLogger(__name__)

STORAGE_DATABASE = "rowyard_storage"


class SqlViewRegistry:
    """Manages a warehouse's SQL views. Only catalog entries are replaced, never data files."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._sql = warehouse.spark.sql
        self._lock = threading.Lock()
        # Maps each route name to its catalog table and the log position it is synced to.
        self._shown: dict[str, tuple[str, int]] = {}
        self._spelling: dict[tuple[str, str], tuple[str, str]] = {}

    @classmethod
    def serve(cls, warehouse: Warehouse) -> SqlViewRegistry:
        """Register all destination views and sync them on every write through this warehouse."""
        registry = cls(warehouse)
        registry.refresh()
        for route in warehouse.routes:
            warehouse.storage(route).listeners.append(partial(registry._follow, route))
        return registry

    def refresh(self) -> None:
        """Pick up writes from other processes and any newly defined tables and columns."""
        with self._lock:
            self._create_database(STORAGE_DATABASE)
            self._shown.clear()
            self._spelling.clear()
            destinations = set(self._definitions())
            for route in self._warehouse.routes:
                destinations |= self._register(route)
            self._name(destinations)

    def _follow(self, route: Route) -> None:
        with self._lock:
            self._name(self._register(route) - set(self._spelling.values()))

    def _register(self, route: Route) -> set[tuple[str, str]]:
        """Update a route's view and return the destinations of its new partition folders."""
        table = self._warehouse.storage(route)
        catalog_table, position = self._shown.get(route.name, ("", 0))
        new_entries = list(table.entries(position)) if catalog_table else []
        if catalog_table and not any(entry.is_rewrite for entry in new_entries):
            folders = table.partition_folders(entry.write for entry in new_entries)
            self._add_partitions(catalog_table, table, folders)
            self._shown[route.name] = catalog_table, position + len(new_entries)
        else:
            snapshot = table.snapshot()
            folders = table.partition_folders(snapshot.folders)
            self._shown[route.name] = self._switch(table, folders), snapshot.position
        return {
            (unquote(folder.rpartition("=")[2]), route.table_name) for folder in folders
        }

    def _switch(self, table: Table, folders: Collection[str]) -> str:
        """Repoint the view to a new catalog table over these folders and drop older versions."""
        view = _view_name(table)
        old_tables = self._sql(
            f"SHOW TABLES IN {STORAGE_DATABASE} LIKE '{view}_*'"
        ).collect()
        version = 1 + max(
            (int(row.tableName.rpartition("_")[2]) for row in old_tables), default=0
        )
        catalog_table = f"{STORAGE_DATABASE}.{view}_{version}"
        self._sql(
            f"CREATE TABLE {catalog_table} ({table.schema().toDDL()}, {WRITE_COLUMN} string) USING parquet "
            f"PARTITIONED BY ({', '.join([WRITE_COLUMN, *table.partition_by])}) "
            f"LOCATION {quote_sql_string(table.files.location)}"
        )
        self._add_partitions(catalog_table, table, folders)
        self._sql(
            f"CREATE OR REPLACE VIEW {STORAGE_DATABASE}.{view} AS SELECT * FROM {catalog_table}"
        )
        for row in old_tables:
            self._sql(f"DROP TABLE {STORAGE_DATABASE}.{row.tableName}")
        return catalog_table

    def _add_partitions(
        self, catalog_table: str, table: Table, folders: Collection[str]
    ) -> None:
        def build_partition_clause(folder: str) -> str:
            segments = (segment.partition("=") for segment in folder.split("/"))
            spec = ", ".join(
                f"{key} = {quote_sql_string(unquote(value))}"
                for key, _, value in segments
            )
            return f"PARTITION ({spec}) LOCATION {quote_sql_string(f'{table.files.location}/{folder}')}"

        if folders:
            self._sql(
                f"ALTER TABLE {catalog_table} ADD IF NOT EXISTS {' '.join(map(build_partition_clause, folders))}"
            )

    def _definitions(self) -> dict[tuple[str, str], Row]:
        definitions = self._warehouse.definitions().collect()
        return {(row.dataset, row.table_name): row for row in definitions}

    def _name(self, destinations: Collection[tuple[str, str]]) -> None:
        definitions = self._definitions() if destinations else {}
        for destination in sorted(destinations):
            try:
                self._create_view(*destination, definitions.get(destination))
            except (LookupError, SchemaMismatchError) as error:
                _LOG.warning("%s gets no SQL name: %s", ".".join(destination), error)

    def _create_view(
        self, dataset: str, table_name: str, definition: Row | None
    ) -> None:
        queries = [
            f"SELECT {', '.join(columns)} "
            f"FROM {STORAGE_DATABASE}.{_view_name(self._warehouse.storage(route))} "
            f"WHERE _dataset = {quote_sql_string(dataset)}"
            for route, columns in self._warehouse.sources_of(
                dataset, table_name, definition
            )
        ]
        destination = dataset, table_name
        if (
            self._spelling.setdefault(
                (dataset.lower(), table_name.lower()), destination
            )
            != destination
        ):
            raise LookupError(
                "SQL cannot tell it from a table whose name differs only in case."
            )
        self._create_database(dataset)
        view = f"{quote_sql_identifier(dataset)}.{quote_sql_identifier(table_name)}"
        self._sql(f"CREATE OR REPLACE VIEW {view} AS {' UNION ALL '.join(queries)}")

    def _create_database(self, name: str) -> None:
        location = quote_sql_string(f"{self._warehouse.location}/databases/{name}")
        self._sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_sql_identifier(name)} LOCATION {location}"
        )


def _view_name(table: Table) -> str:
    return f"route_{hashlib.sha256(table.files.location.encode()).hexdigest()[:16]}"
