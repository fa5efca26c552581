"""Test row visibility and exactly-once writes for streaming flushes."""

import time
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from rowyard.plans.keyed_rows import start_keyed_rows_job, write_routed
from rowyard.routes import NARROW, WIDE
from rowyard.session import temporary_settings
from rowyard.sinks.warehouse import Warehouse
from rowyard.streaming.drills import (
    ADDED_COLUMN,
    fail_between_routes,
    stream_triggered_flush,
)
from rowyard.streaming.flushes import start_flushes, start_routing
from rowyard.streaming.redeliveries import deduplicate_messages, deduplicate_locally
from tests.support import (
    FileStreamSource,
    at,
    to_multiset,
    keyed_row,
    message,
    get_parquet_mtimes,
)


def make_row_pair(index):
    return [
        keyed_row(2 * index, "wide", id="1"),
        keyed_row(2 * index + 1, "narrow", id="1"),
    ]


def test_micro_batch_boundaries_affect_only_flush_number(spark, data_dir):
    flushed_df = stream_triggered_flush(spark, data_dir)
    assert to_multiset(flushed_df.drop("row_id", "flush_no")) == to_multiset(
        write_routed(spark, data_dir).drop("table_name")
    )
    assert set(to_multiset(flushed_df.select("flush_no"))) in (
        set(),
        {(0,), (1,), (2,)},
    )


def test_rows_are_readable_while_stream_is_active_and_empty_flushes_write_nothing(
    spark, warehouse, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "keyed_rows")
    query = start_routing(source.stream, warehouse, "job", timedelta(milliseconds=50))
    try:
        for i in range(2):
            source.deliver(make_row_pair(i))
            query.processAllAvailable()
            assert warehouse.read().count() == 2 * (i + 1)
        paths_before = set((tmp_path / "warehouse").glob("route-*/**/*"))
        source.deliver([])
        query.processAllAvailable()
        assert set((tmp_path / "warehouse").glob("route-*/**/*")) == paths_before
        assert query.isActive
    finally:
        query.stop()


def test_restart_completes_flush_that_failed_between_routes(spark, warehouse, tmp_path):
    source = FileStreamSource(spark, tmp_path, "keyed_rows")
    for i in range(3):
        source.deliver(make_row_pair(i))

    fail_between_routes(source.stream, warehouse, "job")
    assert (warehouse.read(WIDE).count(), warehouse.read(NARROW).count()) == (2, 1)
    mtimes_before_restart = get_parquet_mtimes(warehouse.location)

    start_keyed_rows_job(source.stream, warehouse, "job", None).awaitTermination()
    mtimes_after_restart = get_parquet_mtimes(warehouse.location)
    assert mtimes_before_restart.items() <= mtimes_after_restart.items()
    assert to_multiset(warehouse.read().select("_source_id")) == to_multiset(
        zip(range(6))
    )

    start_keyed_rows_job(source.stream, warehouse, "job", None).awaitTermination()
    assert get_parquet_mtimes(warehouse.location) == mtimes_after_restart


def test_schema_evolution_is_explicit_and_does_not_rewrite_existing_files(
    spark, tmp_path
):
    location = str(tmp_path / "warehouse")
    source = FileStreamSource(spark, tmp_path, "keyed_rows")
    evolved_route = replace(WIDE, schema=StructType([*WIDE.schema, ADDED_COLUMN]))

    def run_job(route):
        warehouse = Warehouse(spark, location, [route])
        start_keyed_rows_job(source.stream, warehouse, "job", None).awaitTermination()
        return warehouse

    source.deliver([keyed_row(1, id="1", speed="dropped")])
    warehouse = run_job(WIDE)
    original_mtimes = get_parquet_mtimes(location)
    source.deliver([keyed_row(2, id="2", speed="kept")])
    with pytest.raises(StreamingQueryException, match="has no column speed"):
        run_job(evolved_route)
    assert warehouse.add_column(WIDE, ADDED_COLUMN) == evolved_route
    table_df = run_job(evolved_route).table(WIDE.dataset, WIDE.table_name)
    assert to_multiset(table_df.select("id", "speed")) == to_multiset(
        [(1, None), (2, "kept")]
    )
    assert original_mtimes.items() < get_parquet_mtimes(location).items()


def test_stateful_stream_splits_skewed_destination_across_tasks(
    spark, warehouse, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "inbound_messages")
    source.deliver(message(message_id) for message_id in range(20_000))
    keyed_df = deduplicate_messages(source.stream.select("message_id")).selectExpr(
        "'narrow' AS tag",
        "'7' AS route_key",
        "map('id', string(hash(message_id))) AS row_fields",
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
    ):
        start_routing(keyed_df, warehouse, "job", None).awaitTermination()
    row_counts = [row.row_count for row in warehouse.data_files().collect()]
    assert sum(row_counts) == 20_000
    assert max(row_counts) < 10_000


def test_small_stateful_flush_writes_one_file_per_table(spark, warehouse, tmp_path):
    source = FileStreamSource(spark, tmp_path, "inbound_messages")
    source.deliver(message(message_id) for message_id in range(300))
    keyed_df = deduplicate_messages(source.stream.select("message_id")).selectExpr(
        "array('wide', 'narrow', 'other')[int(message_id % 3)] AS tag",
        "'7' AS route_key",
        "map('id', '1') AS row_fields",
    )
    start_routing(keyed_df, warehouse, "job", None).awaitTermination()
    assert len(get_parquet_mtimes(warehouse.location)) == 3


def test_self_union_of_micro_batch_updates_state_once(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "inbound_messages")
    source.deliver(message(message_id) for message_id in range(10))
    query = start_flushes(
        deduplicate_messages(source.stream.select("message_id")),
        lambda batch_df, flush: batch_df.union(batch_df).count(),
        str(tmp_path / "progress"),
        None,
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 10


def test_local_deduplication_reduces_duplicates_before_shuffle(spark):
    messages_df = spark.range(0, 90_000, 1, 3).selectExpr(
        "if(id % 3 = 0, -1, id) AS message_id"
    )
    remaining_counts = to_multiset(deduplicate_locally(messages_df))
    assert len(remaining_counts) == 60_001
    assert remaining_counts[(-1,)] < 10


def _first_ids(source, tmp_path, **options):
    emitted_ids = []
    start_flushes(
        deduplicate_messages(
            source.stream.select("message_id", "publish_ts"), **options
        ),
        lambda batch_df, flush: emitted_ids.extend(
            row.message_id for row in batch_df.collect()
        ),
        str(tmp_path / "progress"),
        None,
    ).awaitTermination()
    return sorted(emitted_ids)


@pytest.mark.parametrize("options", [{}, {"remember_for": timedelta(days=1)}])
def test_deduplication_survives_restart_and_keeps_late_messages(
    spark, tmp_path, options
):
    source = FileStreamSource(spark, tmp_path, "inbound_messages")
    source.deliver([message(1)] * 3)
    assert _first_ids(source, tmp_path, **options) == [1]
    source.deliver([message(1), message(2, publish_ts=at(days=-9_000))])
    assert _first_ids(source, tmp_path, **options) == [2]


def test_deduplication_state_expires_when_ttl_is_set(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "inbound_messages")
    ttl = timedelta(milliseconds=10)
    for message_id in (1, 2, 3, 1):
        time.sleep(0.05)
        source.deliver([message(message_id)])
        assert _first_ids(source, tmp_path, remember_for=ttl) == [message_id]


def test_starting_stream_preserves_session_config(spark, warehouse, tmp_path):
    original_conf = spark.conf.getAll
    source = FileStreamSource(spark, tmp_path, "keyed_rows")
    source.deliver(make_row_pair(0))
    start_routing(source.stream, warehouse, "job", None).awaitTermination()
    assert spark.conf.getAll == original_conf
