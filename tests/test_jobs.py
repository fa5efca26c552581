"""End-to-end job tests: invariants of nondeterministic output and restart behavior."""

import json
import math
from datetime import datetime, timedelta, timezone

import pytest

from rowyard.plans import (
    backfill,
    decoded,
    event_days,
    event_log,
    key_history,
    messages,
    probe,
)
from rowyard.plans.tenants import TENANT_ROUTE, start_tenant_job
from rowyard.routes import NARROW, WIDE
from rowyard.sinks.warehouse import Warehouse
from rowyard.sources.tables import read_table
from rowyard.sources.ticks import live_ticks, source_ticks, stop_after_last_tick
from rowyard.streaming.flushes import start_flushes
from rowyard.streaming.quota import OVERFLOW, QUOTA_ROUTES, start_quota_job
from tests.support import (
    FileStreamSource,
    assert_uniform_keys,
    at,
    to_multiset,
    create_df,
    message,
    get_parquet_mtimes,
    collect_records,
)

TABLE = "gps_test"
TRIGGER_INTERVAL = timedelta(milliseconds=100)


@pytest.mark.parametrize(
    ("query", "agreement"),
    [
        (messages.ingest_messages_shared_key, 1),
        (messages.ingest_messages_independent_keys, 0.1),
    ],
)
def test_each_delivery_is_written_to_both_routes_with_uniform_keys(
    spark, run_sql, data_dir, query, agreement
):
    rows = collect_records(query(spark, data_dir))
    wide, narrow = (
        [row for row in rows if row["route"] == name] for name in ("wide", "narrow")
    )
    delivered = run_sql(
        "SELECT message_id, attributes['kind'], attributes['tenant'] FROM inbound_messages",
        data_dir,
    )
    assert to_multiset(tuple(row.values())[-3:] for row in wide) == to_multiset(
        delivered
    )
    assert to_multiset(tuple(row.values())[-3:] for row in narrow) == to_multiset(
        (*row[:2], None) for row in to_multiset(delivered).elements()
    )
    assert all(
        (row["dataset"], row["table_name"]) == ("ALL_TEST", TABLE) for row in wide
    )
    assert all(
        row["dataset"] == f"INDIVIDUAL_TEST_{row['destination']}" for row in narrow
    )

    assignments = [
        {(row["id"], row["destination"]) for row in route} for route in (wide, narrow)
    ]
    distinct_count = len({row["id"] for row in wide})
    for route_assignments in assignments:
        assert len(route_assignments) == distinct_count
        assert_uniform_keys(key for _, key in route_assignments)
    tolerance = 0 if agreement == 1 else 2 * math.sqrt(distinct_count)
    assert (
        abs(len(assignments[0] & assignments[1]) - agreement * distinct_count)
        <= tolerance
    )


def assert_fanned_out(report, input_count):
    assert all(row["route_rows"] == input_count for row in report)
    assert sum(row["row_count"] for row in report) == 2 * input_count
    assert_uniform_keys(
        row["dataset"].removeprefix("INDIVIDUAL_TEST_")
        for row in report
        if row["dataset"] != "ALL_TEST"
        for _ in range(row["row_count"])
    )


def test_events_fan_out_to_both_routes_deterministically(spark, data_dir):
    report_df = event_log.route_event_log(spark, data_dir)
    assert_fanned_out(
        collect_records(report_df), read_table(spark, data_dir, "events").count()
    )
    for row in collect_records(report_df):
        is_shared = row["dataset"] == "ALL_TEST"
        assert row["column_names"] == (
            "id,name,extra_field" if is_shared else "id,name"
        )
    assert to_multiset(report_df) == to_multiset(
        event_log.route_event_log(spark, data_dir)
    )


def test_each_tick_writes_probe_row_to_both_routes(spark, data_dir):
    report = collect_records(probe.ingest_ticks_prefixed(spark, data_dir))
    assert_fanned_out(report, source_ticks(spark, data_dir).count())
    for row in report:
        extra_field = "test" if row["dataset"] == "ALL_TEST" else None
        assert (row["id"], row["name"], row["extra_field"]) == (1, "probe", extra_field)


def test_live_ticks_follow_interval_resume_after_restart_and_terminate(spark, tmp_path):
    interval = timedelta(milliseconds=700)
    duration = timedelta(milliseconds=3_500)
    ticks = {}

    def record_ticks(batch_df, flush):
        ticks[flush.number] = collect_records(batch_df)
        assert all(
            row["tick_ts"] <= datetime.now(timezone.utc) for row in ticks[flush.number]
        )

    def start_query():
        return start_flushes(
            live_ticks(spark, interval, duration),
            record_ticks,
            str(tmp_path),
            TRIGGER_INTERVAL,
        )

    query = start_query()
    while not ticks:
        query.awaitTermination(0.1)
    query.stop()
    query = start_query()
    stop_after_last_tick(query, duration)

    assert not query.isActive
    actual = sorted(
        (row["seq"], row["tick_ts"]) for rows in ticks.values() for row in rows
    )
    assert actual == [(seq, actual[0][1] + seq * interval) for seq in range(5)]


def test_restarting_completed_probe_run_adds_no_rows(warehouse):
    for _ in range(2):
        probe.run_probe(
            warehouse, duration=timedelta(seconds=2), flush_interval=TRIGGER_INTERVAL
        )
        assert to_multiset(warehouse.table("ALL_TEST", TABLE)) == {
            (1, "probe", "test"): 4
        }
        assert warehouse.read(NARROW).count() == 4


def test_decoding_job_preserves_raw_rejected_payloads_and_resumes(
    spark, warehouse, tmp_path
):
    # The second payload is deliberately not UTF-8.
    payloads = [b'{"id":1,"more":2}', b"\xff", b'{"id":"x"}', b'{"id":4}']
    deliveries = [
        message(
            message_id,
            payload=payload,
            attributes={"route_key": "3" if message_id < 3 else "03"},
        )
        for message_id, payload in enumerate(payloads)
    ]
    source = FileStreamSource(spark, tmp_path, "inbound_messages")
    for batch in (deliveries[:2], deliveries):
        source.deliver(batch)
        decoded.start_decoding_job(
            source.stream, warehouse, flush_interval=None
        ).awaitTermination()

    assert to_multiset(warehouse.table("ALL_TEST", TABLE)) == to_multiset(
        [(1, None, None), (4, None, None)]
    )
    assert to_multiset(warehouse.table("INDIVIDUAL_TEST_3", TABLE)) == to_multiset(
        [(1, None)]
    )
    assert to_multiset(
        warehouse.rejects.read().select("reason", "payload")
    ) == to_multiset(zip(["malformed", "bad_id", "bad_key"], payloads[1:]))


def test_tenant_tables_are_created_on_first_row_for_valid_names_only(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), [TENANT_ROUTE])
    source = FileStreamSource(spark, tmp_path, "inbound_messages")
    for tenants, tables in (
        (["Acme", "../up"], {"acme"}),
        (["ACME", "007"], {"acme", "007"}),
    ):
        source.deliver(message(1, attributes={"tenant": tenant}) for tenant in tenants)
        start_tenant_job(
            source.stream, warehouse, flush_interval=None
        ).awaitTermination()
        expected = {f"TENANT_{name}" for name in tables}
        assert {row.dataset for row in warehouse.tables().collect()} == expected
        assert {
            path.name.partition("=")[2] for path in tmp_path.rglob("_dataset=*")
        } == expected
    assert to_multiset(warehouse.table("TENANT_acme", TABLE)) == {(1, None): 2}


def test_late_row_is_written_to_its_event_day_partition(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), [NARROW])
    source = FileStreamSource(spark, tmp_path, "inbound_messages")
    for delay_days in (0, 3, 8):
        timestamps = {"event_ts": at(), "publish_ts": at(days=delay_days)}
        source.deliver(
            [message(delay_days, attributes={"route_key": "1"}, **timestamps)]
        )
    event_days.start_event_day_job(
        source.stream, warehouse, flush_interval=None
    ).awaitTermination()
    event_day_df = warehouse.table("INDIVIDUAL_TEST_1", TABLE, at().date())
    assert to_multiset(event_day_df.select("id")) == to_multiset([(0,), (3,)])


def test_new_key_assignment_takes_effect_in_next_batch(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), [NARROW])
    source = FileStreamSource(spark, tmp_path, "inbound_messages")
    assignments = []

    def read_assignments():
        return create_df(spark, "key_assignments", assignments)

    query = key_history.start_key_history_job(
        source.stream, read_assignments, warehouse, flush_interval=TRIGGER_INTERVAL
    )
    try:
        for i, key in enumerate(["4", "5"]):
            assignments.append((i, 9, key, at()))
            source.deliver([message(i, publisher_id=9)])
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(warehouse.read().select("id", "_dataset")) == to_multiset(
        [(0, "INDIVIDUAL_TEST_4"), (1, "INDIVIDUAL_TEST_5")]
    )


def create_archive_df(spark, first_line_id, *message_ids):
    def make_line(message_id):
        fields = {
            "message_id": message_id,
            "publish_ms": 1,
            "attributes": {"route_key": "1"},
        }
        return json.dumps(fields) if message_id else "# a made-up line that is not JSON"

    lines = [
        (first_line_id + n, "file", make_line(message_id))
        for n, message_id in enumerate(message_ids)
    ]
    return create_df(spark, "archive_lines", lines)


def test_backfill_is_idempotent_for_repeated_and_overlapping_input(spark, warehouse):
    first_df = create_archive_df(spark, 0, 1, 2, 2, None)
    for archive_df in (first_df, first_df, create_archive_df(spark, 10, 2, 3)):
        backfill.load_archive(archive_df, warehouse)
    assert to_multiset(warehouse.read().select("id")) == {(1,): 2, (2,): 2, (3,): 2}
    quarantined_df = (
        backfill.quarantine_table(warehouse).read().select(first_df.columns)
    )
    assert to_multiset(quarantined_df) == to_multiset(first_df.filter("line_id = 3"))


def test_cutover_skips_backfilled_messages_and_resumes(spark, warehouse, tmp_path):
    backfill.load_archive(create_archive_df(spark, 0, 2, 4), warehouse)
    backfill_mtimes = get_parquet_mtimes(warehouse.location)
    source = FileStreamSource(spark, tmp_path, "inbound_messages")
    for message_ids in ([3, 4, 5], [5, 6], [1, 2, 3]):
        source.deliver(
            message(message_id, attributes={"route_key": "1"})
            for message_id in message_ids
        )
        backfill.start_cutover_job(
            source.stream, warehouse, flush_interval=None
        ).awaitTermination()
    expected = {(n, "archive" if n in (2, 4) else "live"): 2 for n in range(1, 7)}
    assert to_multiset(warehouse.read().select("id", "_origin")) == expected
    assert backfill_mtimes.items() <= get_parquet_mtimes(warehouse.location).items()


def test_quota_is_enforced_across_restarts_and_admissions_are_final(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), QUOTA_ROUTES)
    source = FileStreamSource(spark, tmp_path, "inbound_messages")
    batches = [
        [message(n, publisher_id=1) for n in (8, 9)],
        [message(20, publisher_id=1, publish_ts=at(days=2))],
        [message(n, publisher_id=1) for n in (9, 1, 2, 3)]
        + [message(n) for n in range(30, 35)],
    ]
    for batch in batches:
        source.deliver(batch)
        start_quota_job(
            source.stream, warehouse, flush_interval=None, quota=3
        ).awaitTermination()
    assert to_multiset(warehouse.read(WIDE).select("id")) == to_multiset(
        zip([8, 9, 20, 1, *range(30, 35)])
    )
    assert to_multiset(warehouse.read(OVERFLOW).select("id")) == to_multiset(
        zip([2, 3])
    )
