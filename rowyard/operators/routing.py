"""Route each keyed row to a destination table or reject it with a reason, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from rowyard.operators.conform import conform
from rowyard.operators.fanout import lineage_columns, get_row_column_name
from rowyard.routes import (
    NARROW,
    PREFIXED_ROUTES,
    STANDARD_ROUTES,
    STANDARD_TAGS,
    WIDE,
    Route,
)
from rowyard.sources.tables import read_table

UNKNOWN_TAG = "unknown_tag"
SCHEMA_MISMATCH = "schema_mismatch"

REJECT_SCHEMA = (
    "route string, dataset string, reason string, tag string, route_key string, "
    "row_fields map<string,string>, payload binary"
)


def value_by_route(
    routes: Sequence[Route], value_fn: Callable[[Route], Column]
) -> Column:
    """Evaluate ``value_fn`` for the route matching the row's tag, or return null if none does."""
    return coalesce(
        *(when(col("tag") == route.tag, value_fn(route)) for route in routes)
    )


@dataclass(frozen=True)
class _ValidationResult:
    dataset: Column
    columns: list[Column]
    reason: Column


class Routing:
    """Validate a batch or stream of keyed rows against a set of routes.

    Each route validates a row independently and reports the first applicable rejection reason:
    an upstream reason in the optional ``reason`` column, an invalid destination, a type mismatch,
    or a destination schema mismatch. ``schema_mismatches`` maps route names to the condition
    for that last check.
    """

    def __init__(
        self,
        keyed_df: DataFrame,
        routes: Sequence[Route] = STANDARD_ROUTES,
        schema_mismatches: Mapping[str, Column] | None = None,
    ) -> None:
        self._keyed = keyed_df
        self._routes = routes
        self._verdicts = {
            route.name: self._judge(
                route, (schema_mismatches or {}).get(route.name, lit(False))
            )
            for route in routes
        }

    def reason(self) -> Column:
        """Return the rejection reason, or null. The first rejecting route takes precedence."""
        route_reason = value_by_route(
            self._routes, lambda route: self._verdicts[route.name].reason
        )
        return coalesce(self._unrouted_reason(), route_reason)

    def dataset(self) -> Column:
        """Return the destination dataset from the first route matching the row's tag."""
        return value_by_route(
            self._routes, lambda route: self._verdicts[route.name].dataset
        )

    def accepted(self, route: Route, with_raw: bool = False) -> DataFrame:
        """Return a route's valid rows with its declared columns, lineage and ``_dataset``.

        ``with_raw`` adds a ``_raw`` struct containing each row's original tag, key and fields.
        """
        validation = self._verdicts[route.name]
        columns = [*validation.columns, *lineage_columns(self._keyed)]
        if with_raw:
            fields = self._raw_fields().alias("row_fields")
            columns.append(struct("tag", "route_key", fields).alias("_raw"))
        valid_df = self._keyed.filter(
            (col("tag") == route.tag) & validation.reason.isNull()
        )
        return valid_df.select(*columns, validation.dataset.alias("_dataset"))

    def rejected(self) -> DataFrame:
        """Return one row per rejection in ``REJECT_SCHEMA`` plus lineage, using a single pass."""
        null_string = lit(None).cast("string")
        rejections = [
            _build_rejection(null_string, null_string, self._unrouted_reason())
        ]
        for route in self._routes:
            validation = self._verdicts[route.name]
            reason = when(col("tag") == route.tag, validation.reason)
            rejections.append(
                _build_rejection(lit(route.name), validation.dataset, reason)
            )
        invalid_df = (
            self._keyed.filter(self.reason().isNotNull())
            if self._routes
            else self._keyed
        )
        return invalid_df.select(
            inline(array(*rejections)),
            "tag",
            "route_key",
            self._raw_fields().alias("row_fields"),
            self._optional("payload", "binary").alias("payload"),
            *lineage_columns(self._keyed),
        ).filter(col("reason").isNotNull())

    def _judge(self, route: Route, has_schema_mismatch: Column) -> _ValidationResult:
        key = col("route_key")
        dataset = route.dataset_of(route.destination_id(key))
        conformed = conform(
            self._keyed, get_row_column_name(self._keyed, route.tag), route.schema
        )
        reason = coalesce(
            self._optional("reason", "string"),
            route.address_fault(key),
            when(conformed.invalid, route.invalid_value_reason),
            when(has_schema_mismatch, SCHEMA_MISMATCH),
        )
        return _ValidationResult(dataset, conformed.columns, reason)

    def _unrouted_reason(self) -> Column:
        has_route = col("tag").isin([route.tag for route in self._routes])
        reason = coalesce(self._optional("reason", "string"), lit(UNKNOWN_TAG))
        return when(has_route, None).otherwise(reason)

    def _optional(self, name: str, column_type: str) -> Column:
        return col(name) if name in self._keyed.columns else lit(None).cast(column_type)

    def _raw_fields(self) -> Column:
        if "row_fields" in self._keyed.columns:
            return col("row_fields")

        def to_string_map(route: Route) -> Column:
            names = self._keyed.schema[route.tag].dataType.names
            values = array(*(col(route.tag)[name].cast("string") for name in names))
            return map_from_arrays(lit(names), values)

        return value_by_route(self._routes, to_string_map)


def _build_rejection(route: Column, dataset: Column, reason: Column) -> Column:
    return struct(
        route.alias("route"), dataset.alias("dataset"), reason.alias("reason")
    )


def _destination_id(route: Route) -> Column:
    return route.destination_id(col("route_key"))


def count_by_destination(keyed_df: DataFrame, route: Route) -> DataFrame:
    """Return the row count and target table for each of a route's destination ids."""
    routable_df = keyed_df.filter(
        (col("tag") == route.tag) & route.address_fault(col("route_key")).isNull()
    )
    counts_df = routable_df.groupBy(_destination_id(route).alias("destination")).count()
    return counts_df.select(
        "destination",
        route.dataset_of(col("destination")).alias("dataset"),
        lit(route.table_name).alias("table_name"),
        col("count").alias("row_count"),
    )


def resolve_row_destinations(
    keyed_df: DataFrame, routes: Sequence[Route] = PREFIXED_ROUTES
) -> DataFrame:
    """Return each row's destination id and table, or a rejection reason. Fields are not checked."""
    key = col("route_key")
    has_route = col("tag").isin([route.tag for route in routes])
    error = value_by_route(routes, lambda route: route.address_fault(key))

    def when_resolved(value_fn: Callable[[Route], Column]) -> Column:
        return when(col("reason").isNull(), value_by_route(routes, value_fn))

    return keyed_df.withColumn(
        "reason", when(has_route, error).otherwise(UNKNOWN_TAG)
    ).select(
        "row_id",
        when_resolved(lambda route: when(route.accepts_key(key), key)).alias(
            "destination"
        ),
        when_resolved(_destination_id).alias("prefixed_destination"),
        when_resolved(lambda route: route.dataset_of(_destination_id(route))).alias(
            "dataset"
        ),
        when_resolved(lambda route: lit(route.table_name)).alias("table_name"),
        "reason",
    )


def destination_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each routed row's destination id as the unprefixed key used by the message jobs."""
    keyed_df = read_table(spark, data_dir, "keyed_rows").filter(
        col("tag").isin(*STANDARD_TAGS)
    )
    destination = value_by_route(STANDARD_ROUTES, _destination_id)
    return keyed_df.select("row_id", "tag", destination.alias("destination"))


def destination_prefixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each routed row's prefixed destination id and the routing key parsed from it."""
    keyed_df = read_table(spark, data_dir, "keyed_rows").filter(
        col("tag").isin(*STANDARD_TAGS)
    )
    routed_df = keyed_df.withColumn(
        "destination", value_by_route(PREFIXED_ROUTES, _destination_id)
    )
    key = value_by_route(
        PREFIXED_ROUTES, lambda route: route.key_of(col("destination"))
    )
    return routed_df.select("row_id", "tag", "destination", key.alias("route_key"))


def route_fixed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wide rows routed to the shared table (many-to-one), even those without a valid key."""
    return count_by_destination(read_table(spark, data_dir, "keyed_rows"), WIDE)


def route_table_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count narrow rows routed to each key's dataset (one-to-one)."""
    return count_by_destination(read_table(spark, data_dir, "keyed_rows"), NARROW)


def resolve_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the destinations of all keyed rows as a dry run."""
    return resolve_row_destinations(read_table(spark, data_dir, "keyed_rows"))
