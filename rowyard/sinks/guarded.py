"""Write each destination independently so that a failure in one does not block the others.

This requires one Spark job per destination instead of one per route. In return, every attempt is
logged, and rows from appends that ultimately fail are stored as dead letters for later replay.
"""

from __future__ import annotations

import time
import uuid
import zlib
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from hashlib import blake2b
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    substring_index,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from rowyard.operators.fanout import lineage_columns
from rowyard.operators.intermediate import materialize
from rowyard.operators.routing import Routing
from rowyard.routes import Route
from rowyard.session import run_concurrently
from rowyard.sinks.retry import is_transient
from rowyard.sinks.router import Flush, FlushWriter, flag_schema_mismatches
from rowyard.sinks.table import COMMITTED_TS_COLUMN, WRITE_COLUMN
from rowyard.sinks.warehouse import Warehouse, rebalance_for_write
from rowyard.sources.tables import SCHEMAS

# Statuses written to the attempt log, a subset of those recognized by the audits.
OK = "ok"
TRANSIENT = "unavailable"
PERMANENT = "invalid"

_DEAD_LETTER_SCHEMA = (
    f"{SCHEMAS['dead_letters']}, route string, dataset string, commit string"
)


@dataclass(frozen=True)
class AppendRequest:
    """An atomic append to a single destination."""

    route: Route
    dataset: str
    commit: str
    rows: DataFrame
    row_count: int


class RetryingSink:
    """Sink that retries only transient failures, following the warehouse's retry policy."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.attempts = warehouse.side_table("attempts", SCHEMAS["write_attempts"])
        self.letters = warehouse.side_table("dead-letters", _DEAD_LETTER_SCHEMA)
        self._routes = {route.name: route for route in warehouse.routes}

    def write(self, keyed_df: DataFrame, flush: Flush | None = None) -> None:
        """Write keyed rows idempotently. Rerunning a flush only completes its unfinished writes."""
        flush, spark = flush or Flush(), keyed_df.sparkSession
        day = lit(datetime.now(timezone.utc).date())
        defaults = {"_day": day, "_flush_id": lit(flush.flush_id).cast("bigint")}
        enriched_df = keyed_df.withColumns(
            {name: defaults[name] for name in defaults.keys() - keyed_df.columns}
        )
        flagged_df, mismatch_conditions = flag_schema_mismatches(
            enriched_df, self.warehouse
        )
        routing = Routing(flagged_df, self.warehouse.routes, mismatch_conditions)

        split_actions = [
            partial(_split_by_destination, routing, route, flush)
            for route in self.warehouse.routes
        ]
        write_rejects = FlushWriter(self.warehouse, keyed_df, flush).write_rejects
        *requests_per_route, _ = run_concurrently(
            spark, [*split_actions, write_rejects]
        )
        self._send(
            [request for requests in requests_per_route for request in requests],
            flush.writer,
        )

    def replay(self) -> None:
        """Retry all dead-lettered appends, reusing their commit names to prevent duplicates."""
        requests = []
        for route, dataset, commit, row_count in self._given_up():
            dead_letters_df = self._letters_of([commit]).drop(
                WRITE_COLUMN, COMMITTED_TS_COLUMN
            )
            keyed_df = dead_letters_df.select(
                "tag", "route_key", "row_fields", *lineage_columns(dead_letters_df)
            )
            accepted_df = Routing(keyed_df, [route]).accepted(route, with_raw=True)
            requests.append(
                AppendRequest(route, dataset, commit, accepted_df, row_count)
            )
        self._send(requests, uuid.uuid4().hex)

    def undelivered(self) -> DataFrame:
        """Return the dead letters that have not yet been written to their destinations."""
        return self._letters_of([commit for _, _, commit, _ in self._given_up()])

    def append(self, request: AppendRequest) -> None:
        """Attempt the append once, without retrying."""
        table = self.warehouse.storage(request.route)
        table.append_once(request.rows.drop("_raw"), request.commit)

    def _given_up(self) -> list[tuple[Route, str, str, int]]:
        failed_appends = (
            self.letters.read().groupBy("route", "dataset", "commit").count().collect()
        )
        return [
            (self._routes[route_name], dataset, commit, row_count)
            for route_name, dataset, commit, row_count in failed_appends
            if not self.warehouse.storage(self._routes[route_name]).has_commit(commit)
        ]

    def _letters_of(self, commits: list[str]) -> DataFrame:
        return self.letters.read().where(
            substring_index(WRITE_COLUMN, "~", 1).isin(commits)
        )

    def _send(self, requests: list[AppendRequest], writer_id: str) -> None:
        spark, log_records = self.warehouse.spark, []
        try:
            run_concurrently(
                spark,
                [partial(self._deliver, request, log_records) for request in requests],
            )
        finally:
            if log_records:
                run_fields = {"run_id": zlib.crc32(writer_id.encode())}
                schema = to_arrow_schema(self.attempts.schema())
                log_table = pa.Table.from_pylist(
                    [record | run_fields for record in log_records], schema
                )
                self.attempts.append(
                    spark.createDataFrame(log_table).coalesce(1), Flush().commit
                )

    def _deliver(self, request: AppendRequest, log_records: list[dict]) -> None:
        attempt_counter = count(1)
        request_fields = {
            "request_id": uuid.uuid4().int >> 65,
            "destination": f"{request.route.name}:{request.dataset}",
            "dataset": request.dataset,
            "rows_sent": request.row_count if request.row_count < 1 << 31 else None,
            "field_count": len(request.route.schema),
        }

        def attempt_append() -> None:
            start_us, status = time.time_ns() // 1000, OK
            try:
                self.append(request)
            except Exception as error:
                status = TRANSIENT if is_transient(error) else PERMANENT
                raise
            finally:
                duration_ms = (time.time_ns() // 1000 - start_us) // 1000
                timing = {"started_ts": start_us, "duration_ms": duration_ms}
                log_records.append(
                    {
                        **request_fields,
                        **timing,
                        "attempt_no": next(attempt_counter),
                        "status": status,
                    }
                )

        try:
            self.warehouse.retry.run(attempt_append)
        except Exception as error:
            self.letters.append(_to_dead_letters(request, error), request.commit)


def _split_by_destination(
    routing: Routing, route: Route, flush: Flush
) -> list[AppendRequest]:
    """Stage a route's rows in a single scan and build one append request per destination."""
    staged_df = materialize(
        rebalance_for_write(routing.accepted(route, with_raw=True)), "_dataset"
    ).rows

    def build_request(dataset: str, row_count: int) -> AppendRequest:
        destination_hash = blake2b(
            f"{route.name}/{dataset}".encode(), digest_size=8
        ).hexdigest()
        dataset_df = staged_df.where(col("_dataset") == dataset)
        return AppendRequest(
            route, dataset, f"{flush.commit}-{destination_hash}", dataset_df, row_count
        )

    return [
        build_request(*row) for row in staged_df.groupBy("_dataset").count().collect()
    ]


def _to_dead_letters(request: AppendRequest, error: Exception) -> DataFrame:
    return request.rows.select(
        xxhash64(lit(request.commit), monotonically_increasing_id()).alias("letter_id"),
        current_timestamp().alias("failed_ts"),
        "_raw.*",
        lit(f"{type(error).__name__}: {error}").alias("error_text"),
        lit("retries_spent" if is_transient(error) else None)
        .cast("string")
        .alias("cause"),
        lit(request.route.name).alias("route"),
        lit(request.dataset).alias("dataset"),
        lit(request.commit).alias("commit"),
        *lineage_columns(request.rows.drop("_raw", "_dataset")),
    )
