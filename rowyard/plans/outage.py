"""Fault-tolerant ingestion of keyed rows, and a simulation of a destination outage."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, max_by, when
from pyspark.sql.streaming import StreamingQuery

from rowyard.operators.unions import union_by_name
from rowyard.plans.keyed_rows import with_row_lineage
from rowyard.routes import NARROW
from rowyard.session import run_concurrently, new_scratch_path
from rowyard.sinks.guarded import OK, PERMANENT, RetryingSink, AppendRequest
from rowyard.sinks.retry import RetryPolicy
from rowyard.sinks.warehouse import Warehouse
from rowyard.sources.tables import read_table
from rowyard.streaming.flushes import FLUSH_INTERVAL, start_flushes

DRILL_RETRY_LIMITS = (10, 2)
# Simulated failures: the number of timeouts per key, and the key whose table rejects all writes.
DRILL_TIMEOUTS = {"3": 2, "7": 10, "9": math.inf}
DRILL_REFUSING_KEY = "4"


def start_guarded_job(
    keyed: DataFrame,
    warehouse: Warehouse,
    job: str = "guarded",
    flush_interval: timedelta | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Write a stream of keyed rows, continuing even if a destination exhausts its retries."""
    write = RetryingSink(warehouse).write
    return start_flushes(
        with_row_lineage(keyed), write, warehouse.progress(job), flush_interval
    )


class _FailingSink(RetryingSink):
    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.timeouts_left = Counter(DRILL_TIMEOUTS)

    def append(self, request: AppendRequest) -> None:
        key = request.dataset.removeprefix(NARROW.dataset)
        if key == DRILL_REFUSING_KEY:
            raise PermissionError(f"{request.dataset} refuses writes, as rehearsed.")
        if self.timeouts_left[key] > 0:
            self.timeouts_left[key] -= 1
            raise TimeoutError(f"{request.dataset} did not answer, as rehearsed.")
        super().append(request)


def rehearse_outage(
    keyed: DataFrame, retry_limit: int = RetryPolicy.max_retries
) -> DataFrame:
    """Write during a simulated outage, replay dead letters, and report outcomes per destination."""
    spark = keyed.sparkSession
    policy = RetryPolicy(retry_limit, first_wait_seconds=0)
    sink = _FailingSink(
        Warehouse(spark, new_scratch_path(spark, "warehouse"), retry=policy)
    )
    sink.write(with_row_lineage(keyed))
    attempts_df = sink.attempts.read().select("dataset", "attempt_no", "status")
    written_df = sink.warehouse.read().selectExpr(
        "_dataset AS dataset", "1 AS rows_written"
    )
    sink.timeouts_left.clear()
    sink.replay()
    stored_df = sink.warehouse.read().selectExpr(
        "_dataset AS dataset", "1 AS rows_stored"
    )
    dead_letters_df = sink.undelivered().selectExpr("dataset", "1 AS rows_dead")

    last_status = max_by("status", "attempt_no")
    outcome = when(last_status == OK, "written").when(
        last_status == PERMANENT, "rejected"
    )
    return (
        union_by_name([attempts_df, written_df, stored_df, dead_letters_df])
        .groupBy(lit(retry_limit).alias("retry_limit"), "dataset")
        .agg(
            count("attempt_no").alias("attempts"),
            outcome.otherwise("exhausted").alias("outcome"),
            *(
                count(name).alias(name)
                for name in ("rows_written", "rows_stored", "rows_dead")
            ),
        )
    )


def ingest_through_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-destination outcomes of the same outage under high and low retry limits."""
    keyed_df = read_table(spark, data_dir, "keyed_rows")
    simulations = [
        partial(rehearse_outage, keyed_df, limit) for limit in DRILL_RETRY_LIMITS
    ]
    return union_by_name(run_concurrently(spark, simulations))
