"""Ingestion jobs that write to the destination tables."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowyard.cli import options as shared
from rowyard.plans import (
    archiving,
    backfill,
    configured,
    decoded,
    event_days,
    event_log,
    key_history,
    keyed_rows,
    messages,
    outage,
    probe,
    tenants,
)
from rowyard.routes import NARROW, PREFIXED_ROUTES, STANDARD_ROUTES, Route
from rowyard.sinks.warehouse import Warehouse
from rowyard.sources.tables import read_at
from rowyard.sources.ticks import TICK_DURATION, TICK_INTERVAL
from rowyard.streaming import following, quota


def _run_probe(spark: SparkSession, options: Namespace) -> None:
    timing = options.tick_interval, options.duration, options.flush_interval
    probe.run_probe(
        shared.open_warehouse(spark, options, PREFIXED_ROUTES), *timing, options.name
    )


def _make_streaming_runner(
    start: Callable[..., StreamingQuery],
    routes: Sequence[Route] = STANDARD_ROUTES,
    table: str = "inbound_messages",
) -> shared.JobRunner:
    def run(spark: SparkSession, options: Namespace) -> None:
        start(
            shared.open_stream(spark, options, table),
            warehouse=shared.open_warehouse(spark, options, routes),
            job=options.name,
            **shared.stream_arguments(options),
        ).awaitTermination()

    return run


def _run_key_history(spark: SparkSession, options: Namespace) -> None:
    read_assignments = partial(read_at, spark, options.assignments, "key_assignments")
    start = partial(
        key_history.start_key_history_job, read_assignments=read_assignments
    )
    _make_streaming_runner(start, [NARROW])(spark, options)


def _run_quota(spark: SparkSession, options: Namespace) -> None:
    start = partial(quota.start_quota_job, quota=options.quota)
    _make_streaming_runner(start, quota.QUOTA_ROUTES)(spark, options)


def _run_events(spark: SparkSession, options: Namespace) -> None:
    warehouse = shared.open_warehouse(spark, options)
    event_log.route_events(read_at(spark, options.source, "events"), warehouse)
    event_log.describe_destinations(warehouse).orderBy("dataset").show(truncate=False)


def _run_configured(spark: SparkSession, options: Namespace) -> None:
    routes = configured.load_routes(read_at(spark, options.routes, "route_defs"))
    keyed_df = read_at(spark, options.source, "keyed_rows")
    configured.write_configured(keyed_df, shared.open_warehouse(spark, options, routes))


def _run_backfill(spark: SparkSession, options: Namespace) -> None:
    lines_df = read_at(spark, options.source, "archive_lines")
    backfill.load_archive(lines_df, shared.open_warehouse(spark, options))


def _run_archive(spark: SparkSession, options: Namespace) -> None:
    stream_df = shared.open_stream(spark, options, "inbound_messages")
    archive = archiving.message_archive(spark, options.output)
    query = archiving.start_archiving(
        stream_df, archive, **shared.stream_arguments(options)
    )
    query.awaitTermination()


def _run_rebuild(spark: SparkSession, options: Namespace) -> None:
    lines_df = archiving.read_archive(
        archiving.message_archive(spark, options.source), options.day
    )
    backfill.load_archive(lines_df, shared.open_warehouse(spark, options))


def _follow(spark: SparkSession, options: Namespace) -> None:
    following.start_copying(
        Warehouse(spark, options.source),
        following.received_table(spark, options.output),
        **shared.stream_arguments(options),
    ).awaitTermination()


def _add_name_option(job: ArgumentParser, default: str) -> None:
    job.add_argument(
        "--name", default=default, help="an earlier run of this name is resumed"
    )


def register(jobs: shared.Jobs) -> None:
    def add_streaming_job(
        name: str, run: shared.JobRunner, description: str, has_state_ttl: bool = False
    ) -> ArgumentParser:
        job = jobs.add_writer(name, run, description, source="the arriving files")
        _add_name_option(job, name)
        shared.add_stream_options(job, has_state_ttl)
        return job

    job = jobs.add_writer(
        "probe", _run_probe, "write a constant row to both routes on every tick"
    )
    _add_name_option(job, "probe")
    shared.add_flush_interval(job)
    shared.add_duration(job, "--tick-interval", TICK_INTERVAL, "time between ticks")
    shared.add_duration(job, "--duration", TICK_DURATION, "length of the run")

    add_streaming_job(
        "shared-key",
        _make_streaming_runner(messages.start_shared_key_job),
        "copy each message to both routes under one drawn key",
    )
    add_streaming_job(
        "independent-keys",
        _make_streaming_runner(messages.start_independent_keys_job),
        "copy each message to both routes, drawing a key for each",
    )
    add_streaming_job(
        "attribute-key",
        _make_streaming_runner(messages.start_attribute_key_job),
        "copy each message to both routes under the key that it names",
    )
    add_streaming_job(
        "decode",
        _make_streaming_runner(decoded.start_decoding_job),
        "store the row in each message's payload, once",
        has_state_ttl=True,
    )
    add_streaming_job(
        "tenants",
        _make_streaming_runner(tenants.start_tenant_job, [tenants.TENANT_ROUTE]),
        "route messages to one table per tenant",
    )
    add_streaming_job(
        "event-days",
        _make_streaming_runner(event_days.start_event_day_job, [NARROW]),
        "route messages by their key and the day of their event",
    )
    add_streaming_job(
        "cutover",
        _make_streaming_runner(backfill.start_cutover_job),
        "go on from a backfill with the live messages",
        has_state_ttl=True,
    )
    add_streaming_job(
        "keyed-rows",
        _make_streaming_runner(keyed_rows.start_keyed_rows_job, table="keyed_rows"),
        "store the keyed rows of another job's fan-out",
    )
    add_streaming_job(
        "guarded",
        _make_streaming_runner(outage.start_guarded_job, table="keyed_rows"),
        "store keyed rows table by table, logging attempts and keeping dead letters",
    )
    job = add_streaming_job(
        "key-history",
        _run_key_history,
        "route by each publisher's key",
        has_state_ttl=True,
    )
    job.add_argument(
        "--assignments", required=True, help="location of the key assignments"
    )
    job = add_streaming_job(
        "quota",
        _run_quota,
        "divert a flooding publisher's messages",
        has_state_ttl=True,
    )
    job.add_argument(
        "--quota",
        type=shared.positive_integer,
        default=quota.QUOTA,
        help="per five minutes",
    )

    jobs.add_writer(
        "events", _run_events, "route a table of events", source="the events"
    )
    jobs.add_writer(
        "backfill", _run_backfill, "load archived messages", source="the archive lines"
    )
    job = jobs.add_writer(
        "configured", _run_configured, "route by a table of routes", "the keyed rows"
    )
    job.add_argument(
        "--routes", required=True, help="location of the route definitions"
    )
    job = jobs.add_writer(
        "rebuild", _run_rebuild, "load what the archive job kept", "the archive"
    )
    job.add_argument(
        "--day", type=date.fromisoformat, help="only this UTC day (default: all)"
    )

    job = jobs.add(
        "archive",
        _run_archive,
        "keep raw messages",
        "the arriving files",
        "the archive",
    )
    shared.add_stream_options(job, remembers=False)
    job = jobs.add(
        "follow", _follow, "copy each appended row once", "the warehouse", "the copy"
    )
    shared.add_flush_interval(job)
    job.add_argument(
        "--drain", action="store_true", help="stop after what is there now"
    )
