"""Manage the destination tables under a single root location.

Each route stores its rows in one partitioned Parquet table, with each destination as a partition.
A micro-batch therefore needs one write per route regardless of the number of destinations, and a
destination is created implicitly, with the route's schema, when its first rows are written.
Predefined destinations keep their own definitions in a catalog.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import cached_property
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, when
from pyspark.sql.types import StructField, StructType

from rowyard.functions.text import quote_sql_identifier
from rowyard.operators.intermediate import MaterializedResult
from rowyard.operators.routing import REJECT_SCHEMA
from rowyard.operators.unions import union_by_name
from rowyard.routes import STANDARD_ROUTES, Route, find_destination_conflicts
from rowyard.session import new_scratch_path
from rowyard.sinks.catalog import (
    CATALOG_SCHEMA,
    is_schema_compatible,
    parse_column_type,
    schema_to_field_list,
    with_field,
)
from rowyard.sinks.retry import RetryPolicy
from rowyard.sinks.table import WRITE_COLUMN, SchemaMismatchError, Table

_LOG = logging.getLogger(__name__)

REJECTS_DATASET = "REJECTS"

# Per-folder overhead dominates writes to many small partitions, so allow tasks with little data.
MANY_FOLDER_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}

# Lineage columns on every stored row. Jobs populate the origin and source ID when known.
LINEAGE_SCHEMA = "_origin string, _source_id bigint, _flush_id bigint, _committed_ts timestamp, _day date"

_DESTINATION_COLUMNS = ["dataset", "table_name"]


def rebalance_for_write(rows: DataFrame, salt_buckets: int = 1) -> DataFrame:
    """Rebalance rows before writing so that the file count scales with data volume.

    A low-volume destination uses at most ``salt_buckets`` tasks, while a high-volume one is split
    according to ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    salted_df = rows.withColumn("_lane", spark_partition_id() % salt_buckets)
    partition_columns = [name for name in ("_day", "_dataset") if name in rows.columns]
    return salted_df.hint("rebalance", *partition_columns, "_lane").drop("_lane")


class Warehouse:
    """Manages the tables, rejected rows and job checkpoints for a set of routes.

    ``lineage`` declares extra lineage columns so they can be queried before any rows are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        routes: Sequence[Route] = STANDARD_ROUTES,
        lineage: str = "",
        retry: RetryPolicy = RetryPolicy(),
    ) -> None:
        if len({route.name for route in routes}) < len(routes):
            raise ValueError("Routes need names of their own.")
        self.spark = spark
        self.location = location.rstrip("/")
        self.routes = tuple(routes)
        self._lineage = StructType.fromDDL(
            ", ".join(filter(None, [LINEAGE_SCHEMA, lineage]))
        )
        self.retry = retry
        self._tables: dict[str, Table] = {}
        for destination, names in find_destination_conflicts(routes).items():
            _LOG.warning(
                "The routes %s all lead to %s.", ", ".join(names), ".".join(destination)
            )

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        routes: Sequence[Route] = STANDARD_ROUTES,
        lineage: str = "",
    ) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"), routes, lineage)

    def progress(self, job_name: str) -> str:
        """Return the checkpoint location for the named streaming job."""
        return f"{self.location}/progress/{job_name}"

    def storage(self, route: Route) -> Table:
        """Return the table backing all of a route's destinations, partitioned by day and dataset."""
        schema = StructType([*route.schema, *self._lineage]).add("_dataset", "string")
        return self.side_table(
            f"route-{quote(route.name, safe='')}", schema, ["_day", "_dataset"]
        )

    def side_table(
        self, name: str, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> Table:
        """Return an auxiliary table stored alongside the destination tables."""
        if name not in self._tables:
            table = Table(
                self.spark, f"{self.location}/{name}", schema, partition_by, self.retry
            )
            self._tables.setdefault(name, table)
        return self._tables[name]

    @cached_property
    def rejects(self) -> Table:
        """The table of rejected and unrouted rows, stored raw with the rejection reason."""
        schema = StructType([*StructType.fromDDL(REJECT_SCHEMA), *self._lineage])
        return self.side_table("rejects", schema.add("_reject_id", "long"), ["_day"])

    @cached_property
    def _catalog(self) -> Table:
        return self.side_table("catalog", CATALOG_SCHEMA)

    def columns(self, route: Route) -> StructType:
        """Return a route's current data columns, including any added since table creation."""
        stored_schema = self.storage(route).schema()
        return StructType(
            [field for field in stored_schema if not field.name.startswith("_")]
        )

    def table(
        self, dataset: str, table_name: str, day: date | None = None
    ) -> DataFrame:
        """Read a destination, or one day of it, with its own schema, pruning other partitions."""
        is_destination = (col("dataset") == dataset) & (col("table_name") == table_name)
        definition = self.definitions().filter(is_destination).first()
        route_dfs = []
        for route, columns in self.sources_of(dataset, table_name, definition):
            storage = self.storage(route)
            df = storage.read(storage.partition_folders(_dataset=dataset, _day=day))
            route_dfs.append(df.selectExpr(*columns))
        return union_by_name(route_dfs)

    def sources_of(
        self, dataset: str, table_name: str, definition: Row | None
    ) -> list[tuple[Route, list[str]]]:
        """Return the routes that store a destination's rows, each with its SQL select expressions.

        A predefined table may fall outside the set of valid route keys. Routes that share a table
        with no definition must have identical schemas.
        """
        routes = [
            route for route in self.routes if route.can_reach(dataset, table_name)
        ]
        if definition and not routes:
            routes = [
                route for route in self.routes if route.has_stem_of(dataset, table_name)
            ]
        if not routes:
            raise LookupError(f"No route leads to {dataset}.{table_name}.")
        schemas = [self.columns(route) for route in routes]
        if not definition and len({schema.simpleString() for schema in schemas}) > 1:
            raise SchemaMismatchError(
                f"The routes to {dataset}.{table_name} differ in columns."
            )
        return [
            (route, _shown(schema, definition))
            for route, schema in zip(routes, schemas)
        ]

    def definitions(self) -> DataFrame:
        """Return the predefined destination tables as ``CATALOG_SCHEMA`` rows."""
        return self._catalog.read().drop(WRITE_COLUMN)

    def shared_tables(self) -> DataFrame:
        """Return the destinations shared by multiple routes: dataset, table_name and routes."""
        rows = [
            (*destination, names)
            for destination, names in find_destination_conflicts(self.routes).items()
        ]
        schema = "dataset string, table_name string, routes array<string>"
        return self.spark.createDataFrame(rows, schema)

    def read(self, *routes: Route) -> DataFrame:
        """Read the given routes, or all routes, with lineage, ``_route`` and ``_table_name``."""
        return union_by_name(
            [
                self.storage(route)
                .read()
                .withColumns(
                    {"_route": lit(route.name), "_table_name": lit(route.table_name)}
                )
                for route in routes or self.routes
            ]
        )

    def read_with_rejects(self, route: Route) -> DataFrame:
        """Read a route's rows, including its rejected rows under the dataset name REJECTS."""
        raw_fields = col("row_fields")
        rejects_df = self.rejects.read().filter(col("route") == route.name)
        typed_rejects_df = rejects_df.select(
            *(
                raw_fields[field.name].try_cast(field.dataType).alias(field.name)
                for field in route.schema
            ),
            *self._lineage.names,
            lit(REJECTS_DATASET).alias("_dataset"),
        )
        return (
            self.read(route)
            .select(typed_rejects_df.columns)
            .unionByName(typed_rejects_df)
        )

    def data_files(self) -> DataFrame:
        """List the data files of all destinations with their row counts."""
        return union_by_name(
            [self.storage(route).data_files() for route in self.routes]
        )

    def tables(self) -> DataFrame:
        """Return the definitions of all existing destinations as ``CATALOG_SCHEMA`` rows."""
        predefined_df = self.definitions()
        populated_dfs = [
            self.read(route)
            .selectExpr("_dataset AS dataset", "_table_name AS table_name")
            .distinct()
            .withColumn("table_fields", schema_to_field_list(self.columns(route)))
            for route in self.routes
            if self.storage(route).snapshot().folders
        ]
        if not populated_dfs:
            return predefined_df
        return predefined_df.unionByName(
            union_by_name(populated_dfs).join(
                predefined_df, _DESTINATION_COLUMNS, "left_anti"
            )
        )

    def create_tables(self, definitions_df: DataFrame) -> None:
        """Create empty tables from ``CATALOG_SCHEMA`` rows, skipping any that already exist."""
        requested_df = definitions_df.select(
            *_DESTINATION_COLUMNS, "table_fields"
        ).dropDuplicates(_DESTINATION_COLUMNS)
        missing_df = requested_df.join(self.tables(), _DESTINATION_COLUMNS, "left_anti")
        if not missing_df.isEmpty():
            self._catalog.append(missing_df, uuid.uuid4().hex)

    def unfit_datasets(self, route: Route) -> MaterializedResult | None:
        """Return the datasets whose predefined schema is incompatible with the route, or None."""
        folders = self._catalog.snapshot().folders
        if not folders:
            return None
        incompatible_df = self._catalog.read(folders).filter(
            route.leads_to(*map(col, _DESTINATION_COLUMNS))
            & ~is_schema_compatible(col("table_fields"), route.schema)
        )
        return (
            None
            if incompatible_df.isEmpty()
            else MaterializedResult(incompatible_df.select("dataset").distinct())
        )

    def add_column(self, route: Route, column: StructField) -> Route:
        """Add a column to a route and its tables without rewriting data. Return the new route."""
        self.storage(route).add_columns([column])
        snapshot = self._catalog.snapshot()
        if snapshot.folders:
            fields = col("table_fields")
            matches_route = route.leads_to(*map(col, _DESTINATION_COLUMNS))
            updated_fields = when(matches_route, with_field(fields, column)).otherwise(
                fields
            )
            definitions_df = self._catalog.read(snapshot.folders).withColumn(
                "table_fields", updated_fields
            )
            self._catalog.rewrite(snapshot, snapshot.folders, definitions_df)
        updated_route = replace(route, schema=StructType([*route.schema, column]))
        self.routes = tuple(
            updated_route if existing.name == route.name else existing
            for existing in self.routes
        )
        return updated_route


def _shown(stored_schema: StructType, definition: Row | None) -> list[str]:
    """Build SQL expressions that project a route's stored columns onto a table's definition."""
    quoted_names = {
        name.lower(): quote_sql_identifier(name) for name in stored_schema.names
    }
    if definition is None:
        return list(quoted_names.values())
    return [
        f"try_cast({quoted_names.get(name.lower(), 'NULL')} AS {parse_column_type(field_type).simpleString()}) "
        f"AS {quote_sql_identifier(name)}"
        for name, field_type in definition["table_fields"]
    ]
