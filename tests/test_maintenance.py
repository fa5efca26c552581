"""Maintenance operations modify only the targeted data, even when interrupted or rerun."""

import math
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit
from rowyard.maintenance.compaction import compact, compact_destinations
from rowyard.maintenance.repair import repair
from rowyard.maintenance.replay import replay
from rowyard.maintenance.retention import expire_flushes
from rowyard.operators.fanout import fan_out, build_rows_by_tag
from rowyard.sinks.router import write_flush
from rowyard.sources.tables import read_table
from tests.support import at, to_multiset, get_parquet_mtimes


def create_identical_rows_df(spark, count, key="7", **lineage):
    base_df = spark.range(0, count, 1, 3).selectExpr(
        "1L AS id", "'n' AS name", "'e' AS extra_field"
    )
    input_df = base_df.withColumns(
        {name: lit(value) for name, value in lineage.items()}
    )
    return fan_out(input_df, build_rows_by_tag(), lit(key))


def test_compaction_leaves_one_file_per_destination_and_day(spark, run_sql, data_dir):
    expected = run_sql(
        """
        SELECT dataset, committed_ts::DATE, count(*), count(DISTINCT (id, name, extra_field)),
            count(DISTINCT hour(committed_ts) // 6) AS blocks
        FROM (SELECT 'ALL_TEST' AS dataset, * FROM stored_wide UNION ALL BY NAME FROM stored_narrow)
        GROUP BY ALL
        """,
        data_dir,
    )
    block_counts = {row[:4]: row[4] for row in to_multiset(expected)}
    report = list(to_multiset(compact_destinations(spark, data_dir)).elements())
    assert to_multiset(row[:4] for row in report) == to_multiset(block_counts.keys())
    assert all(row[4] >= block_counts[row[:4]] and row[5] == 1 for row in report)


def test_compaction_minimizes_file_count_and_is_idempotent(spark, warehouse):
    for count in (130, 7, 613, 1):
        write_flush(
            warehouse,
            create_identical_rows_df(spark, count, _note="kept", _day=at().date()),
        )
    before = to_multiset(warehouse.read().drop("_write"))
    assert compact(warehouse, max_rows_per_file=100) == 8
    assert to_multiset(warehouse.read().drop("_write")) == before
    for route in warehouse.routes:
        row_counts = [
            row.row_count for row in warehouse.storage(route).data_files().collect()
        ]
        assert (len(row_counts), max(row_counts)) == (math.ceil(751 / 100), 100)

    mtimes = get_parquet_mtimes(warehouse.location)
    assert compact(warehouse, max_rows_per_file=100) == 0
    assert get_parquet_mtimes(warehouse.location) == mtimes


def test_compaction_includes_rejects_table(spark, warehouse):
    for _ in range(3):
        write_flush(
            warehouse, create_identical_rows_df(spark, 5, "illegal", _day=at().date())
        )
    before = to_multiset(warehouse.rejects.read().drop("_write"))
    compact(warehouse)
    assert to_multiset(warehouse.rejects.read().drop("_write")) == before
    assert to_multiset(warehouse.rejects.data_files().select("row_count")) == {(15,): 1}


def test_compacting_one_day_does_not_read_other_partitions(spark, warehouse):
    for days in (0, 0, 1, 1):
        write_flush(
            warehouse, create_identical_rows_df(spark, 5, _day=at(days=days).date())
        )
    for path in get_parquet_mtimes(warehouse.location):
        if f"_day={at(days=1).date()}" in str(path):
            path.write_text("deliberately corrupted for the test")
    assert compact(warehouse, day=at().date()) == 4


def test_expiry_is_metadata_only_and_leaves_empty_table_readable(spark, warehouse):
    write_flush(warehouse, create_identical_rows_df(spark, 5, "1", _committed_ts=at()))
    write_flush(
        warehouse, create_identical_rows_df(spark, 3, "2", _committed_ts=at(hours=2))
    )
    mtimes = get_parquet_mtimes(warehouse.location)
    assert expire_flushes(warehouse, timedelta(hours=2)) == 0
    assert expire_flushes(warehouse, timedelta(hours=1)) == 10
    assert expire_flushes(warehouse, timedelta(hours=1)) == 0
    assert get_parquet_mtimes(warehouse.location) == mtimes
    empty_df = warehouse.table("INDIVIDUAL_TEST_1", "gps_test")
    assert (empty_df.columns, empty_df.count()) == (["id", "name"], 0)
    assert warehouse.read().count() == 6


def test_replay_skips_already_processed_dead_letters(spark, warehouse, awkward_dir):
    def get_processed_ids():
        written_df = warehouse.read().select("_source_id")
        return to_multiset(
            written_df.union(warehouse.rejects.read().select("_source_id"))
        )

    dead_letters_df = read_table(spark, awkward_dir, "dead_letters").filter(
        "letter_id >= 140"
    )
    replay(dead_letters_df.filter("letter_id < 180"), warehouse)
    assert get_processed_ids() == to_multiset(zip(range(140, 180)))
    for _ in range(2):
        replay(dead_letters_df, warehouse)
        assert get_processed_ids() == to_multiset(dead_letters_df.select("letter_id"))
