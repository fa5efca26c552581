"""Route a batch of keyed rows and write them to their destination tables."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from rowyard.functions.clock import utc_day
from rowyard.operators.intermediate import MaterializedResult, materialize
from rowyard.operators.routing import Routing
from rowyard.operators.skew import lookup_join
from rowyard.routes import Route
from rowyard.session import run_concurrently, task_count, temporary_settings
from rowyard.sinks.table import Table
from rowyard.sinks.warehouse import MANY_FOLDER_SETTINGS, Warehouse, rebalance_for_write

_FLUSH_NUMBER_BITS = 32
# Without this split, a write to few partitions would use few cores until the partitions grew large.
_TASKS_PER_DESTINATION = 8
_MIN_ROWS_PER_FILE = 50_000


@dataclass(frozen=True)
class Flush:
    """An idempotent write to all routes. Rerunning a flush only completes its unfinished writes.

    By default each flush gets a new writer id, so it always appends.
    """

    writer: str = field(default_factory=lambda: uuid.uuid4().hex)
    number: int = 0
    input_rows: int | None = None

    @property
    def commit(self) -> str:
        return f"flush-{self.writer}-{self.number:08d}"

    @property
    def flush_id(self) -> int:
        """The id stored with this flush's rows. It increases monotonically for each writer."""
        writer_hash = zlib.crc32(self.writer.encode()) >> 1
        return writer_hash << _FLUSH_NUMBER_BITS | self.number


def flush_number(flush_id: Column) -> Column:
    """Extract the writer's zero-based flush sequence number from a stored ``_flush_id``."""
    return flush_id % (1 << _FLUSH_NUMBER_BITS)


class FlushWriter:
    """Appends keyed rows to their destinations, and rejected rows to the rejects table.

    Rows are partitioned by the flush date unless they already have a ``_day`` column. Each route
    scans ``keyed_df`` separately, which is cheaper than caching when the scan is pruned and
    filtered. Cache or materialize inputs that are expensive to compute.

    Args:
        max_rows_per_file: A hard limit on rows per file, met with at most twice the minimum number
            of files. Requires an extra pass to count rows. If unset, Spark sizes files by bytes.
            A callable receives the total number of rows accepted by all routes and returns the limit.
        all_valid: Assume that every row has a route, a valid key and correctly typed values, as in
            jobs that generate keys for typed rows. This avoids the scan for rejects.
        skip_known: Origins that use the same ``_source_id`` scheme as the input. Source records
            that a table already contains from those origins are not written to it again.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        keyed_df: DataFrame,
        flush: Flush | None = None,
        *,
        max_rows_per_file: int | Callable[[int], int] | None = None,
        all_valid: bool = False,
        skip_known: Collection[str] = (),
    ) -> None:
        flagged_df, mismatch_conditions = flag_schema_mismatches(keyed_df, warehouse)
        self._warehouse = warehouse
        self._keyed = keyed_df
        self._routing = Routing(flagged_df, warehouse.routes, mismatch_conditions)
        self._can_reject = bool(mismatch_conditions) or not all_valid
        self._flush = flush or Flush()
        self._now = lit(datetime.now(timezone.utc))
        self._skip_known = list(skip_known)
        routes_to_count = warehouse.routes if max_rows_per_file else ()
        route_counts = run_concurrently(
            warehouse.spark,
            [partial(self._measure, route) for route in routes_to_count],
        )
        self._sizes = {
            route.name: counts for route, counts in zip(routes_to_count, route_counts)
        }
        if callable(max_rows_per_file):
            max_rows_per_file = max_rows_per_file(
                sum(row_count for _, row_count in self._sizes.values())
            )
        self.max_rows_per_file = max_rows_per_file

    def write(self) -> None:
        """Write all routes and the rejects concurrently. Each is committed independently."""
        routes = self._warehouse.routes
        spark = self._keyed.sparkSession
        write_actions = [
            *(partial(self.write_route, route) for route in routes),
            self.write_rejects,
        ]
        settings = (
            MANY_FOLDER_SETTINGS if any(map(self._has_many_folders, routes)) else {}
        )
        with temporary_settings(spark, settings):
            run_concurrently(spark, write_actions)

    def write_route(self, route: Route) -> None:
        """Atomically commit a route's accepted rows to all of its destinations."""
        table = self._warehouse.storage(route)
        rows = self._rows_of(route)
        if self.max_rows_per_file:
            rows = _repartition_by_output_file(
                rows, *self._sizes[route.name], self.max_rows_per_file
            )
        elif self._has_many_folders(route):
            rows = rebalance_for_write(rows)
        elif self._would_make_small_files(route):
            rows = rebalance_for_write(rows, _TASKS_PER_DESTINATION)
        table.append(self._stamp(rows), self._flush.commit, self.max_rows_per_file)

    def write_rejects(self) -> None:
        """Commit any rejected rows along with their rejection reasons."""
        if self._can_reject and not (rejected_df := self._routing.rejected()).isEmpty():
            table = self._warehouse.rejects
            commit = self._flush.commit
            rows = rebalance_for_write(
                self._with_day(self._new_to(table, rejected_df)), _TASKS_PER_DESTINATION
            )
            reject_id = xxhash64(lit(commit), monotonically_increasing_id())
            table.append(self._stamp(rows).withColumn("_reject_id", reject_id), commit)

    def _rows_of(self, route: Route) -> DataFrame:
        table = self._warehouse.storage(route)
        return self._with_day(self._new_to(table, self._routing.accepted(route)))

    def _measure(self, route: Route) -> tuple[MaterializedResult, int]:
        """Return a route's row counts per output partition and its total row count."""
        partition_counts = materialize(
            self._rows_of(route).groupBy(_folder()).agg(count("*").alias("_rows"))
        )
        return (
            partition_counts,
            partition_counts.rows.agg(F.sum("_rows")).first()[0] or 0,
        )

    def _has_many_folders(self, route: Route) -> bool:
        """Check whether the number of datasets or days the route writes to depends on the data."""
        return not route.known_datasets() or "_day" in self._keyed.columns

    def _would_make_small_files(self, route: Route) -> bool:
        """Check whether tasks have too few rows per destination to write without a shuffle."""
        if self._flush.input_rows is None:
            return route.per_key
        num_files = task_count(self._keyed.sparkSession) * len(route.known_datasets())
        return self._flush.input_rows < _MIN_ROWS_PER_FILE * num_files

    def _new_to(self, table: Table, rows: DataFrame) -> DataFrame:
        if not self._skip_known:
            return rows
        existing_ids_df = (
            table.read()
            .filter(col("_origin").isin(self._skip_known))
            .select("_source_id")
        )
        return rows.join(existing_ids_df, "_source_id", "left_anti")

    def _with_day(self, rows: DataFrame) -> DataFrame:
        return _with_defaults(rows, _day=utc_day(self._now))

    def _stamp(self, rows: DataFrame) -> DataFrame:
        return _with_defaults(rows, _flush_id=lit(self._flush.flush_id).cast("bigint"))


def flag_schema_mismatches(
    keyed_df: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, dict[str, Column]]:
    """Flag rows routed to incompatible tables, and return mismatch conditions by route name."""
    conditions = {}
    for index, route in enumerate(warehouse.routes):
        if incompatible_datasets := warehouse.unfit_datasets(route):
            join_key = f"unfit dataset {index}"
            flag_column = f"unfit {index}"
            dataset = route.dataset_of(route.destination_id(col("route_key")))
            flag_lookup = incompatible_datasets.narrowed(
                f"dataset AS `{join_key}`", f"true AS `{flag_column}`"
            )
            keyed_df = lookup_join(
                keyed_df.withColumn(join_key, dataset), flag_lookup, join_key, "left"
            )
            conditions[route.name] = col(flag_column)
    return keyed_df, conditions


def _with_defaults(rows: DataFrame, **defaults: Column) -> DataFrame:
    existing_columns = rows.columns
    return rows.withColumns(
        {name: defaults[name] for name in defaults if name not in existing_columns}
    )


def _folder() -> Column:
    return concat_ws("/", "_day", "_dataset").alias("_folder")


def _repartition_by_output_file(
    rows: DataFrame,
    partition_counts: MaterializedResult,
    total_rows: int,
    max_rows: int,
) -> DataFrame:
    """Hash each output partition's rows into one shard per required file.

    Shard sizes are only approximately equal. The writer splits an oversized shard in two, which
    at worst doubles the number of files.
    """
    # Salting by row position spreads duplicate rows and is stable when a lost scan is recomputed.
    has_source_id = "_source_id" in rows.columns
    position = coalesce(*["_source_id"] * has_source_id, monotonically_increasing_id())
    salted_df = rows.select("*", _folder(), xxhash64(position).alias("_draw"))
    shard = pmod("_draw", ceil(col("_rows") / max_rows))
    num_tasks = max(total_rows // max_rows, task_count(rows.sparkSession))
    sharded_df = lookup_join(salted_df, partition_counts, "_folder").repartition(
        num_tasks, "_folder", shard
    )
    return sharded_df.drop("_folder", "_draw", "_rows")


def write_flush(
    warehouse: Warehouse, keyed_df: DataFrame, flush: Flush | None = None
) -> None:
    """Write keyed rows with ``FlushWriter``'s defaults."""
    FlushWriter(warehouse, keyed_df, flush).write()
