"""Command-line options shared across jobs."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from rowyard.routes import STANDARD_ROUTES, Route
from rowyard.sinks.retry import RetryPolicy
from rowyard.sinks.sql_names import SqlViewRegistry
from rowyard.sinks.warehouse import Warehouse
from rowyard.sources.tables import read_stream
from rowyard.streaming.flushes import FLUSH_INTERVAL

JobRunner = Callable[[SparkSession, Namespace], None]


def seconds(text: str) -> timedelta:
    if float(text) <= 0:
        raise ValueError(text)
    return timedelta(seconds=float(text))


def positive_integer(text: str) -> int:
    if int(text) <= 0:
        raise ValueError(text)
    return int(text)


def whole_number(text: str) -> int:
    if int(text) < 0:
        raise ValueError(text)
    return int(text)


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


class Jobs:
    """Registers jobs as subcommands of an argument parser."""

    def __init__(self, parser: ArgumentParser, title: str) -> None:
        self._commands = parser.add_subparsers(title=title, metavar="JOB")

    def add(
        self,
        name: str,
        run: JobRunner,
        description: str,
        source: str = "",
        output: str = "the warehouse",
    ) -> ArgumentParser:
        job = self._commands.add_parser(name, help=description, description=description)
        job.set_defaults(run=run)
        if source:
            job.add_argument("--source", required=True, help=f"location of {source}")
        job.add_argument("--output", required=True, help=f"location of {output}")
        return job

    def add_writer(
        self, name: str, run: JobRunner, description: str, source: str = ""
    ) -> ArgumentParser:
        """Register a job that writes to a warehouse opened with ``open_warehouse``."""
        return _add_warehouse_options(self.add(name, run, description, source))


def add_duration(
    job: ArgumentParser, flag: str, default: timedelta | None, description: str
) -> None:
    default_label = f"{default.total_seconds():g}" if default else "forever"
    help_text = f"{description} (default: {default_label})"
    job.add_argument(
        flag, type=seconds, default=default, metavar="SECONDS", help=help_text
    )


def add_flush_interval(job: ArgumentParser) -> None:
    add_duration(job, "--flush-interval", FLUSH_INTERVAL, "time between flushes")


def add_stream_options(job: ArgumentParser, remembers: bool) -> None:
    add_flush_interval(job)
    job.add_argument(
        "--drain", action="store_true", help="stop after what is there now"
    )
    job.add_argument("--format", default="parquet", help="format of the source's files")
    job.add_argument(
        "--max-flush-bytes", type=positive_integer, help="most input per flush"
    )
    if remembers:
        add_duration(
            job, "--remember-for", None, "how long to keep a row's id after it arrived"
        )


def _add_warehouse_options(job: ArgumentParser) -> ArgumentParser:
    job.add_argument(
        "--retry-limit",
        type=whole_number,
        default=RetryPolicy.max_retries,
        help="how often to repeat a write after transient failures (default: %(default)s)",
    )
    job.add_argument(
        "--serve",
        action="store_true",
        help="keep the tables' names in Spark's catalog current",
    )
    return job


def open_warehouse(
    spark: SparkSession, options: Namespace, routes: Sequence[Route] = STANDARD_ROUTES
) -> Warehouse:
    """Open the warehouse at ``--output`` with the job's retry limit."""
    warehouse = Warehouse(
        spark, options.output, routes, retry=RetryPolicy(options.retry_limit)
    )
    if options.serve:
        SqlViewRegistry.serve(warehouse)
    return warehouse


def open_stream(spark: SparkSession, options: Namespace, table: str) -> DataFrame:
    reader_options = (
        {"maxBytesPerTrigger": options.max_flush_bytes}
        if options.max_flush_bytes
        else {}
    )
    return read_stream(spark, options.source, table, options.format, reader_options)


def stream_arguments(options: Namespace) -> dict[str, timedelta | None]:
    """Convert the ``add_stream_options`` options to keyword arguments for starting a stream."""
    kwargs = {"flush_interval": None if options.drain else options.flush_interval}
    if "remember_for" in options:
        kwargs["remember_for"] = options.remember_for
    return kwargs
