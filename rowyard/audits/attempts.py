"""Audits of the sink write log, which records every append attempt and may contain duplicates.

One long run can skew the log heavily, so these audits avoid sorting a whole run in a single task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from rowyard.functions.clock import (
    floor_div,
    to_micros,
    micros_between,
    time_bucket_index,
)
from rowyard.functions.text import matches_fully
from rowyard.operators.intermediate import materialize
from rowyard.operators.ordered import BlockedWindow, as_of_join
from rowyard.operators.skew import lookup_join
from rowyard.sinks.retry import RetryPolicy
from rowyard.sources.tables import read_table
from rowyard.streaming.flushes import FLUSH_INTERVAL

TRANSIENT_STATUSES = ("unavailable", "throttled", "timeout")
MAX_ATTEMPTS = 1 + RetryPolicy().max_retries
MIN_EPISODE_ATTEMPTS = 3
MAX_FLUSH_GAP = 2 * FLUSH_INTERVAL

_ATTEMPT_KEY = ["request_id", "attempt_no"]
_RUN_TABLE_KEY = ["run_id", "dataset"]


def _is_success() -> Column:
    return col("status").eqNullSafe("ok")


def _is_permanent_error(status: Column) -> Column:
    return ~status.isin("ok", *TRANSIENT_STATUSES)


def _deduplicate_attempts(log: DataFrame, *columns: Column | str) -> DataFrame:
    return log.select(*_ATTEMPT_KEY, *columns).distinct()


def retry_outcomes(log: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Return each request's outcome, flagging retries over the limit or after a terminal status."""
    attempt_no = col("attempt_no")
    last_status = col("last_status")
    first_terminal = F.min(
        when(_is_success() | _is_permanent_error(col("status")), attempt_no)
    )
    requests = (
        _deduplicate_attempts(log, "status", "duration_ms")
        .groupBy("request_id")
        .agg(
            count("*").alias("attempts"),
            count_if(_is_success()).alias("ok_attempts"),
            F.sum(zeroifnull("duration_ms")).alias("total_ms"),
            max_by("status", attempt_no).alias("last_status"),
            coalesce(first_terminal < F.max(attempt_no), lit(False)).alias("went_on"),
        )
    )
    is_exhausted = last_status.isin(*TRANSIENT_STATUSES) & (
        col("attempts") >= max_attempts
    )
    outcome = (
        when(col("ok_attempts") > 0, "written")
        .when(_is_permanent_error(last_status), "rejected")
        .when(is_exhausted, "exhausted")
        .otherwise("unfinished")
    )
    is_violation = (col("attempts") > max_attempts) | col("went_on")
    return requests.withColumns(
        {"outcome": outcome, "policy_broken": is_violation}
    ).drop("went_on")


def failure_episodes(
    log: DataFrame, min_attempts: int = MIN_EPISODE_ATTEMPTS
) -> DataFrame:
    """Return episodes of consecutive failures per run and table, with their recovery times.

    Uses gaps-and-islands grouping: an episode's failures and the success that ends it share the
    same count of preceding successes, which serves as the group key.
    """
    attempts = _deduplicate_attempts(
        log, *_RUN_TABLE_KEY, "started_ts", _is_success().alias("ok")
    )
    attempt_window = BlockedWindow.sampled(
        log, _RUN_TABLE_KEY, ["started_ts", *_ATTEMPT_KEY]
    )
    with_episode_key = attempt_window.sum_before(
        attempts, col("ok").cast("int"), "stretch"
    )

    def when_failed(column: str) -> Column:
        return when(~col("ok"), col(column))

    episodes = materialize(
        with_episode_key.groupBy(*_RUN_TABLE_KEY, "stretch")
        .agg(
            F.min(when_failed("started_ts")).alias("first_ts"),
            F.max(when_failed("started_ts")).alias("last_ts"),
            count(when_failed("request_id")).alias("attempts"),
            count_distinct(when_failed("request_id")).alias("requests"),
            F.max(when(col("ok"), col("started_ts"))).alias("recovered_ts"),
        )
        .filter(col("attempts") >= min_attempts)
    ).rows
    episode_window = BlockedWindow.sampled(episodes, _RUN_TABLE_KEY, ["stretch"])
    return episode_window.sum_before(episodes, lit(1), "earlier").select(
        *_RUN_TABLE_KEY,
        (col("earlier") + 1).cast("int").alias("episode_no"),
        "first_ts",
        "last_ts",
        "attempts",
        "requests",
        "recovered_ts",
    )


def first_failures(log: DataFrame) -> DataFrame:
    """Return each run's first permanent error, if any, time to failure and rows written before."""
    first = F.min(
        struct(col("started_ts").alias("failed_ts"), *_ATTEMPT_KEY, "dataset", "status")
    )
    failures = (
        log.filter(_is_permanent_error(col("status")))
        .groupBy("run_id")
        .agg(first.alias("first"))
    )
    runs = materialize(
        log.groupBy("run_id")
        .agg(F.min("started_ts").alias("run_start_ts"))
        .join(failures, "run_id", "left")
        .select(
            "run_id", "run_start_ts", "first.failed_ts", "first.dataset", "first.status"
        )
    )
    successes = _deduplicate_attempts(
        log.filter(_is_success()), "run_id", "started_ts", "rows_sent"
    )
    rows_written = (
        lookup_join(successes, runs, "run_id")
        .filter(isnull("failed_ts") | (col("started_ts") < col("failed_ts")))
        .groupBy("run_id")
        .agg(F.sum("rows_sent").alias("rows_before"))
    )
    seconds = floor_div(micros_between("run_start_ts", "failed_ts"), 1_000_000)
    return runs.rows.join(rows_written, "run_id", "left").select(
        *runs.rows.columns,
        seconds.alias("seconds_to_failure"),
        zeroifnull("rows_before").alias("rows_before"),
    )


def destination_id_collisions(log: DataFrame) -> DataFrame:
    """Return destination IDs shared by multiple datasets in a run, and when they first collided."""
    destination_key = ["run_id", "destination"]
    arrival_rank = row_number().over(
        Window.partitionBy(*destination_key).orderBy("first_ts")
    )
    return (
        _deduplicate_attempts(
            log, *destination_key, "dataset", "started_ts", "field_count", "status"
        )
        .groupBy(*destination_key, "dataset")
        .agg(
            F.min("started_ts").alias("first_ts"),
            F.min("field_count").alias("min_fields"),
            F.max("field_count").alias("max_fields"),
            count("*").alias("attempts"),
            count_if(col("status") == "invalid").alias("invalid_attempts"),
        )
        .withColumn("arrival", arrival_rank)
        .groupBy(*destination_key)
        .agg(
            count("*").alias("datasets"),
            F.min("min_fields").alias("min_fields"),
            F.max("max_fields").alias("max_fields"),
            F.sum("attempts").alias("attempts"),
            F.sum("invalid_attempts").alias("invalid_attempts"),
            F.max(when(col("arrival") == 2, col("first_ts"))).alias("clash_ts"),
        )
        .filter("datasets > 1")
    )


def id_scheme_rejection_rates(log: DataFrame) -> DataFrame:
    """Return invalid-write rates for runs with bare, prefixed or mixed destination IDs.

    Bare (unprefixed) keys are shared by both routes. If only runs that use them are affected, the
    sink is probably looking up schemas by ID, and prefixing the IDs should fix it.
    """
    is_bare = matches_fully(col("destination"), "[0-9]+").alias("bare")
    scheme = when(bool_and("bare"), "bare").when(bool_or("bare"), "mixed")
    return (
        _deduplicate_attempts(
            log, "run_id", is_bare, (col("status") == "invalid").alias("invalid")
        )
        .groupBy("run_id")
        .agg(
            scheme.otherwise("prefixed").alias("id_scheme"),
            count("*").alias("attempts"),
            count_if("invalid").alias("invalid"),
        )
        .groupBy("id_scheme")
        .agg(
            count("*").alias("runs"),
            count_if(col("invalid") > 0).alias("runs_with_invalid"),
            F.sum("attempts").alias("attempts"),
            F.sum("invalid").alias("invalid_attempts"),
            (F.sum("invalid") / F.sum("attempts")).alias("invalid_rate"),
        )
    )


def flush_gaps(log: DataFrame, max_gap: timedelta = MAX_FLUSH_GAP) -> DataFrame:
    """Return long gaps in successful writes per run and table, with their failed attempt counts.

    A gap longer than ``max_gap`` cannot fit inside a time bucket of that size, so only the first
    and last success in each bucket need to be sorted.
    """
    started_ts = col("started_ts")
    min_max_aggs = F.min(started_ts).alias("first"), F.max(started_ts).alias("last")
    table_bounds = log.groupBy(*_RUN_TABLE_KEY).agg(*min_max_aggs)
    run_window = Window.partitionBy("run_id")
    run_bounds = array(F.min("first").over(run_window), F.max("last").over(run_window))
    timestamps = (
        table_bounds.withColumn("bounds", run_bounds)
        .select(*_RUN_TABLE_KEY, explode("bounds").alias("started_ts"))
        .unionByName(log.filter(_is_success()).select(*_RUN_TABLE_KEY, started_ts))
    )
    previous_ts = lag("last").over(Window.partitionBy(*_RUN_TABLE_KEY).orderBy("first"))
    gaps = materialize(
        timestamps.groupBy(*_RUN_TABLE_KEY, time_bucket_index(started_ts, max_gap))
        .agg(*min_max_aggs)
        .select(
            *_RUN_TABLE_KEY,
            previous_ts.alias("gap_start"),
            col("first").alias("gap_end"),
        )
        .filter(micros_between("gap_start", "gap_end") > to_micros(max_gap))
    ).rows

    failures = _deduplicate_attempts(
        log.filter(~_is_success()), *_RUN_TABLE_KEY, started_ts
    )
    failures_in_gaps = as_of_join(
        failures, gaps, _RUN_TABLE_KEY, "started_ts", "gap_start"
    ).filter((col("gap_start") < started_ts) & (started_ts < col("gap_end")))
    return (
        gaps.unionByName(failures_in_gaps, allowMissingColumns=True)
        .groupBy(*gaps.columns)
        .agg(count("request_id").alias("failed_attempts"))
    )


def audit_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each logged request's outcome and whether it violated the retry policy."""
    return retry_outcomes(read_table(spark, data_dir, "write_attempts"))


def find_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of three or more consecutive failed write attempts on a table."""
    return failure_episodes(read_table(spark, data_dir, "write_attempts"))


def find_first_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each logged run's progress before its first permanent write error."""
    return first_failures(read_table(spark, data_dir, "write_attempts"))


def audit_destination_id_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destination ID collisions that may have caused one route to use the other's schema."""
    return destination_id_collisions(read_table(spark, data_dir, "write_attempts"))


def compare_id_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare invalid-write rates between runs with and without prefixed destination IDs."""
    return id_scheme_rejection_rates(read_table(spark, data_dir, "write_attempts"))


def audit_flush_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods longer than two flush intervals with no successful write."""
    return flush_gaps(read_table(spark, data_dir, "write_attempts"))
