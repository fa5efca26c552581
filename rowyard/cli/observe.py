"""Streaming monitors, and batch reports that read from a data directory."""

from __future__ import annotations

import inspect
from argparse import Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowyard.analysis import (
    balancing,
    causes,
    chains,
    intervals,
    sketches,
    templates,
    volume,
)
from rowyard.audits import attempts, inbound, keyed, stored
from rowyard.cli import options as shared
from rowyard.sinks.merged import MergedTable
from rowyard.streaming import (
    branches,
    current_rows,
    heavy_senders,
    sent_records,
    sequences,
    sessions,
    windows,
)


@dataclass(frozen=True)
class Monitor:
    """A streaming job that maintains a summary table, and the function that reads its results."""

    purpose: str
    open_table: Callable[[SparkSession, str], MergedTable]
    start: Callable[..., StreamingQuery]
    result: Callable[[MergedTable], DataFrame]
    source: str = "inbound_messages"
    remembers: bool = False

    def run(self, spark: SparkSession, options: Namespace) -> None:
        stream_df = shared.open_stream(spark, options, self.source)
        table = self.open_table(spark, options.output)
        self.start(
            stream_df, table, **shared.stream_arguments(options)
        ).awaitTermination()


MONITORS = {
    "throughput": Monitor(
        "count messages per key and five minutes",
        windows.throughput_table,
        windows.start_throughput,
        windows.throughput,
        remembers=True,
    ),
    "records": Monitor(
        "keep each sent record once",
        sent_records.sent_records_table,
        sent_records.start_sent_records,
        MergedTable.read,
        remembers=True,
    ),
    "sessions": Monitor(
        "track each publisher's bursts",
        sessions.session_table,
        sessions.start_sessions,
        sessions.sessions,
    ),
    "sequences": Monitor(
        "track holes in sequence numbers",
        sequences.sequence_table,
        sequences.start_sequences,
        sequences.gaps,
    ),
    "senders": Monitor(
        "count the heaviest senders",
        heavy_senders.sender_table,
        heavy_senders.start_sender_counts,
        heavy_senders.heavy_senders,
    ),
    "faults": Monitor(
        "count the rows that would be rejected, and log alerts",
        windows.fault_table,
        windows.start_fault_alerts,
        windows.standing_alerts,
        source="keyed_rows",
    ),
    "branches": Monitor(
        "pair wide and narrow rows",
        branches.match_table,
        branches.start_matching_outputs,
        MergedTable.read,
        source="keyed_rows",
        remembers=True,
    ),
    "current-rows": Monitor(
        "keep each id's newest row",
        current_rows.current_rows_table,
        current_rows.start_current_rows,
        current_rows.current_rows,
        source="keyed_rows",
    ),
}

REPORTS = {
    report.__name__: report
    for report in (
        inbound.infer_payload_schema,
        inbound.find_late_messages,
        keyed.audit_key_balance,
        keyed.audit_fanout_pairs,
        keyed.report_dropped_fields,
        keyed.approx_unseen_ids,
        keyed.sample_rows_per_destination,
        stored.read_complete_flushes,
        stored.reconcile_routes,
        stored.measure_route_lag,
        stored.find_replayed_flushes,
        stored.profile_destination_columns,
        attempts.audit_retry_outcomes,
        attempts.find_failure_episodes,
        attempts.find_first_failures,
        attempts.audit_destination_id_clashes,
        attempts.compare_id_schemes,
        attempts.audit_flush_gaps,
        sketches.approx_distinct_publishers,
        sketches.approx_delay_quantiles,
        volume.detect_volume_anomalies,
        volume.forecast_key_volume,
        balancing.balance_publishers_over_keys,
        intervals.compare_flush_intervals,
        chains.trace_resubmission_chains,
        causes.classify_dead_letters,
        templates.group_error_templates,
    )
}


def _findings(spark: SparkSession, options: Namespace) -> None:
    monitor = MONITORS[options.monitor]
    monitor.result(monitor.open_table(spark, options.source)).write.parquet(
        options.output
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    report = REPORTS[options.report]
    if options.at:
        if "at" not in inspect.signature(report).parameters:
            raise SystemExit(f"{options.report} does not depend on an instant.")
        report = partial(report, at=options.at)
    report(spark, options.source).write.parquet(options.output)


def register(jobs: shared.Jobs) -> None:
    for name, monitor in MONITORS.items():
        job = jobs.add(
            f"watch-{name}", monitor.run, monitor.purpose, "arriving files", "its table"
        )
        shared.add_stream_options(job, monitor.remembers)
    job = jobs.add(
        "findings", _findings, "write what a monitor has found", "its table", "a copy"
    )
    job.add_argument("monitor", choices=MONITORS)

    job = jobs.add(
        "report", _report, "write a report as Parquet", "a data folder", "the report"
    )
    job.add_argument("report", choices=REPORTS, metavar="REPORT")
    job.add_argument(
        "--at", type=shared.instant, help="for the reports that speak of an instant"
    )
    job.formatter_class = RawDescriptionHelpFormatter
    job.epilog = "\n".join(
        f"{name}\n    {report.__doc__}" for name, report in REPORTS.items()
    )
