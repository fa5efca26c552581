"""Operational tests: SQL views, outages, consumers, archives, erasure, backlogs and long runs."""

import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from rowyard.audits.attempts import retry_outcomes
from rowyard.cli import main, parse_arguments
from rowyard.files import Folder
from rowyard.maintenance.compaction import compact
from rowyard.maintenance.erasure import erase
from rowyard.maintenance.replay import replay_rejects
from rowyard.maintenance.retention import expire_flushes
from rowyard.plans import archiving, key_history
from rowyard.plans.keyed_rows import start_keyed_rows_job, with_row_lineage
from rowyard.plans.messages import delivery_log_table, start_delivery_log
from rowyard.plans.serving import set_up_standard_tables
from rowyard.routes import NARROW
from rowyard.session import temporary_settings
from rowyard.sinks.guarded import RetryingSink
from rowyard.sinks.retry import RetryPolicy
from rowyard.sinks.router import Flush, write_flush
from rowyard.sinks.sql_names import STORAGE_DATABASE, SqlViewRegistry
from rowyard.sinks.warehouse import Warehouse
from rowyard.sources.tables import MAX_FLUSH_BYTES, read_stream
from rowyard.streaming import branches, drills, following, quota
from tests.support import (
    FileStreamSource,
    at,
    to_multiset,
    with_read_counter,
    create_df,
    keyed_row,
    message,
    get_parquet_mtimes,
)


def create_narrow_rows_df(spark, key, *ids):
    rows = [
        keyed_row(row_id, "narrow", key, id=str(row_id), name="n") for row_id in ids
    ]
    return with_row_lineage(create_df(spark, "keyed_rows", rows))


def test_sql_view_stays_current_after_writes_compaction_and_expiry(spark, warehouse):
    def read_view_ids():
        df = spark.sql("SELECT * FROM INDIVIDUAL_TEST_7.gps_test")
        assert df.dtypes == [("id", "bigint"), ("name", "string")]
        return sorted(row.id for row in df.collect())

    SqlViewRegistry.serve(warehouse)
    write_flush(
        warehouse,
        create_narrow_rows_df(spark, "7", 1, 1).withColumn("_committed_ts", lit(at())),
    )
    assert read_view_ids() == [1, 1]
    write_flush(
        warehouse,
        create_narrow_rows_df(spark, "7", 2).union(
            create_narrow_rows_df(spark, "8", 3)
        ),
    )
    assert read_view_ids() == [1, 1, 2]
    assert compact(warehouse) == 2
    assert read_view_ids() == [1, 1, 2]
    assert expire_flushes(warehouse, timedelta(hours=1)) == 2
    assert read_view_ids() == [2]


def test_table_setup_is_idempotent_and_views_can_be_recreated_from_files(
    spark, warehouse, tmp_path
):
    main(["set-up", "--output", warehouse.location])
    mtimes = get_parquet_mtimes(warehouse.location)
    set_up_standard_tables(warehouse)
    assert get_parquet_mtimes(warehouse.location) == mtimes
    assert spark.table("INDIVIDUAL_TEST_0.gps_test").count() == 0

    write_flush(warehouse, create_narrow_rows_df(spark, "7", 5))
    spark.sql("DROP VIEW INDIVIDUAL_TEST_7.gps_test")
    for view in spark.sql(f"SHOW VIEWS IN {STORAGE_DATABASE} LIKE 'route_*'").collect():
        spark.sql(f"DROP VIEW {STORAGE_DATABASE}.{view.viewName}")
    output_path = str(tmp_path / "result")
    statement = "SELECT * FROM INDIVIDUAL_TEST_7.gps_test"
    main(["sql", "--source", warehouse.location, "--output", output_path, statement])
    assert to_multiset(spark.read.parquet(output_path)) == {(5, "n"): 1}


def test_write_jobs_accept_retry_limit_option():
    assert parse_arguments("guarded --source s --output o".split()).retry_limit == 10
    assert parse_arguments("probe --output o --retry-limit 0".split()).retry_limit == 0


class TimeoutAfterWriteService(RetryingSink):
    """Test sink that times out after writing for key 1 and without writing for key 2."""

    def append(self, request):
        if not request.dataset.endswith("2"):
            super().append(request)
        if not request.dataset.endswith("3"):
            raise TimeoutError


def test_dead_letters_are_redelivered_exactly_once_and_attempts_are_auditable(
    spark, tmp_path
):
    warehouse = Warehouse(
        spark, str(tmp_path), retry=RetryPolicy(1, first_wait_seconds=0)
    )
    df = create_narrow_rows_df(spark, "1", 1).union(
        create_narrow_rows_df(spark, "2", 2, 2)
    )
    sink = TimeoutAfterWriteService(warehouse)
    sink.write(df.union(create_narrow_rows_df(spark, "3", 3)), Flush())
    dead_letters_df = sink.undelivered().select(
        "tag", "route_key", "row_fields.id", "cause"
    )
    assert to_multiset(dead_letters_df) == {("narrow", "2", "2", "retries_spent"): 2}
    outcomes_df = retry_outcomes(sink.attempts.read())
    assert to_multiset(outcomes_df.select("attempts")) == {(2,): 2, (1,): 1}

    for _ in range(2):
        main(["redeliver", "--output", str(tmp_path)])
        assert to_multiset(warehouse.read().select("id", "_source_id")) == {
            (1, 1): 1,
            (2, 2): 2,
            (3, 3): 1,
        }
    assert sink.undelivered().isEmpty()


def test_rejected_row_with_padded_key_is_replayed_exactly_once(spark, warehouse):
    write_flush(
        warehouse,
        create_narrow_rows_df(spark, " 7", 1, 1).union(
            create_narrow_rows_df(spark, "x", 2)
        ),
    )
    for _ in range(2):
        replay_rejects(warehouse)
        assert to_multiset(warehouse.read().select("_dataset", "id")) == {
            ("INDIVIDUAL_TEST_7", 1): 2
        }
        assert warehouse.rejects.read().count() == 4


def test_consumer_reprocesses_failed_batch_and_discovers_new_tables(
    spark, warehouse, tmp_path
):
    location = str(tmp_path / "received")
    received = following.received_table(spark, location)

    def fail_batch(batch_df, flush):
        raise RuntimeError("stopped")

    write_flush(warehouse, create_narrow_rows_df(spark, "1", 1, 1))
    with pytest.raises(Exception, match="stopped"):
        following.start_incremental_consumer(
            warehouse, fail_batch, received.progress, None
        ).awaitTermination()
    write_flush(
        warehouse,
        create_narrow_rows_df(spark, "1", 2).union(
            create_narrow_rows_df(spark, "9", 3)
        ),
    )
    compact(warehouse)
    for _ in range(2):
        main(
            ["follow", "--drain", "--source", warehouse.location, "--output", location]
        )
        assert to_multiset(received.read().select("id")) == {(1,): 2, (2,): 1, (3,): 1}


def test_archive_resumes_accepts_late_rows_and_rebuilds_tables(
    spark, warehouse, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "inbound_messages")
    location = str(tmp_path / "archive")
    long_message = message(
        1, payload=bytes(range(256)), attributes={"route_key": "2", "kind": None}
    )
    for batch in (
        [long_message, long_message, message(2, publish_ts=at(days=1))],
        [message(3, payload=b"")],
    ):
        source.deliver(batch)
        main(
            ["archive", "--source", str(source.folder), "--output", location, "--drain"]
        )

    first_day_df = archiving.read_archive(
        archiving.message_archive(spark, location), at().date()
    )
    lines = [json.loads(row.line_text) for row in first_day_df.collect()]
    assert sorted((line["message_id"], len(line["data"])) for line in lines) == [
        (1, 344),
        (1, 344),
        (3, 0),
    ]
    main(["rebuild", "--source", location, "--output", warehouse.location])
    assert to_multiset(
        warehouse.table("ALL_TEST", "gps_test").select("id")
    ) == to_multiset(zip([1, 2, 3]))


def read_ids_from_files(location):
    tables = (pq.ParquetFile(path).read() for path in get_parquet_mtimes(location))
    rows = (row for table in tables for row in table.to_pylist())
    return sorted(int(dict(row.get("row_fields", row))["id"]) for row in rows)


def test_erasure_purges_rows_from_all_files_written_by_same_warehouse(
    spark, warehouse, monkeypatch
):
    def simulate_crash(*args):
        raise RuntimeError("stopped")

    for key, ids in (("1", (1, 2, 2)), ("1", (3,)), ("2", (1,)), ("illegal", (1, 4))):
        write_flush(warehouse, create_narrow_rows_df(spark, key, *ids))
    compact(warehouse)
    erase_ids_df = create_df(spark, "id bigint", [(1,), (1,), (None,)])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Folder, "claim", simulate_crash)
        erase(warehouse, erase_ids_df)
    assert warehouse.read_with_rejects(NARROW).count() == 7

    results = [erase(warehouse, erase_ids_df) for _ in range(2)]
    assert [(result.rows, result.left_to_reclaim) for result in results] == [
        (3, []),
        (0, []),
    ]
    assert read_ids_from_files(warehouse.location) == [2, 2, 3, 4]
    assert warehouse.table("INDIVIDUAL_TEST_2", "gps_test").isEmpty()


def test_erasure_reports_files_from_other_runs_without_deleting_them(spark, warehouse):
    write_flush(warehouse, create_narrow_rows_df(spark, "1", 1, 2))
    (path,) = get_parquet_mtimes(warehouse.location)
    result = erase(
        Warehouse(spark, warehouse.location), create_df(spark, "id bigint", [(1,)])
    )
    assert to_multiset(warehouse.read().select("id")) == {(2,): 1}
    assert path.exists()
    assert result.left_to_reclaim == [f"file:{path.parents[2]}"]


def test_backlog_is_fully_processed_across_multiple_batches(spark, warehouse, tmp_path):
    source = FileStreamSource(spark, tmp_path, "keyed_rows")
    for row_id in range(3):
        source.deliver([keyed_row(row_id)])
    with temporary_settings(spark, {MAX_FLUSH_BYTES: "1"}):
        backlog_df = read_stream(spark, str(source.folder), "keyed_rows")
    start_keyed_rows_job(backlog_df, warehouse, flush_interval=None).awaitTermination()
    assert sorted(to_multiset(warehouse.read().select("_flush_id")).values()) == [
        1,
        1,
        1,
    ]


def test_delivery_log_resumes_from_checkpoint(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "inbound_messages")
    for batch in ([message(1), message(1)], [message(2)], []):
        source.deliver(batch)
        log = delivery_log_table(spark, str(tmp_path / "log"))
        start_delivery_log(source.stream, log, flush_interval=None).awaitTermination()
    assert to_multiset(log.read().select("message_id")) == {(1,): 2, (2,): 1}


def test_crash_drill_fails_if_no_crash_is_injected(
    spark, warehouse, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path, "keyed_rows")
    for row_id in range(2):
        source.deliver([keyed_row(row_id)])
    monkeypatch.setattr(drills, "_stop_after_first_route", lambda *_: None)
    with pytest.raises(RuntimeError, match="did not stop"):
        drills.fail_between_routes(source.stream, warehouse, "job")


def test_key_assignments_are_read_once_per_batch(spark, tmp_path):
    history_df = create_df(
        spark, "key_assignments", [(n, n, "3", at(days=-1)) for n in range(5)]
    )
    assignments_df, read_counter = with_read_counter(history_df)
    source = FileStreamSource(spark, tmp_path, "inbound_messages")
    warehouse = Warehouse.scratch(spark, [NARROW])
    source.deliver([message(1, publisher_id=2)])
    key_history.start_key_history_job(
        source.stream, lambda: assignments_df, warehouse, flush_interval=None
    ).awaitTermination()
    assert read_counter.value == 5
    assert warehouse.table("INDIVIDUAL_TEST_3", "gps_test").count() == 1


def test_quota_is_enforced_across_usage_table_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quota, "MAX_USAGE_WRITES", 2)
    source = FileStreamSource(spark, tmp_path, "inbound_messages")
    for message_id in range(5):
        source.deliver([message(message_id, publisher_id=1)])
    warehouse = Warehouse.scratch(spark, quota.QUOTA_ROUTES)
    quota.start_quota_job(
        source.stream, warehouse, flush_interval=None, quota=3
    ).awaitTermination()
    assert to_multiset(
        quota.quota_report(warehouse).select("admitted", "overflowed")
    ) == {(3, 2): 1}
    assert len(warehouse.side_table("usage-quota", "").snapshot().folders) == 2


def test_hot_join_key_is_distributed_across_state_partitions(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "keyed_rows")
    source.deliver(
        [
            keyed_row(n, "wide" if n else "narrow") | {"element_id": 1}
            for n in range(101)
        ]
    )
    table = branches.match_table(spark, str(tmp_path / "matches"))
    branches.start_matching_outputs(
        source.stream, table, flush_interval=None
    ).awaitTermination()
    assert (
        table.read().filter("narrow_row_id = 0").count() == table.read().count() == 100
    )
    state_df = (
        spark.read.format("statestore").option("joinSide", "left").load(table.progress)
    )
    assert state_df.select("partition_id").distinct().count() > 1
