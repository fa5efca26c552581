"""Tests for writing keyed rows to destination tables and reading each table individually."""

import math
import time
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField
from rowyard.maintenance.compaction import compact
from rowyard.plans.configured import write_configured
from rowyard.plans.keyed_rows import with_row_lineage, write_rebalanced, write_routed
from rowyard.routes import NARROW, WIDE
from rowyard.sinks.router import Flush, FlushWriter, write_flush
from rowyard.sinks.warehouse import Warehouse
from tests.awkward_tables import CATALOG_TABLES
from tests.support import (
    to_multiset,
    with_read_counter,
    create_df,
    keyed_row,
    get_parquet_mtimes,
    collect_records,
)

TABLE = "gps_test"


def create_keyed_rows_df(spark, *rows):
    return with_row_lineage(create_df(spark, "keyed_rows", rows))


def test_each_destination_exposes_only_declared_columns(spark, warehouse):
    fields = {"id": "1", "name": "n", "extra_field": "e", "unknown": "u"}
    rows = [
        keyed_row(n, tag, "10", **fields)
        for n, tag in enumerate(["wide", "narrow"] * 100)
    ]
    write_flush(warehouse, create_keyed_rows_df(spark, *rows))

    reopened = Warehouse(spark, warehouse.location)
    wide_df = reopened.table("ALL_TEST", TABLE)
    narrow_df = reopened.table("INDIVIDUAL_TEST_10", TABLE)
    assert wide_df.dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("extra_field", "string"),
    ]
    assert narrow_df.dtypes == wide_df.dtypes[:2]
    assert to_multiset(wide_df) == {(1, "n", "e"): 100}
    assert to_multiset(narrow_df) == {(1, "n"): 100}
    assert reopened.table("INDIVIDUAL_TEST_1", TABLE).isEmpty()
    with pytest.raises(LookupError):
        reopened.table("INDIVIDUAL_TEST_11", TABLE)


def test_read_prunes_partitions_by_day_and_destination(spark, warehouse):
    df = create_keyed_rows_df(
        spark, *(keyed_row(n, "narrow", key, id=str(n)) for n, key in enumerate("112"))
    )
    write_flush(
        warehouse,
        df.selectExpr("*", "date_from_unix_date(int(_source_id % 2)) AS _day"),
    )
    for path in get_parquet_mtimes(warehouse.location):
        if "_day=1970-01-01/_dataset=INDIVIDUAL_TEST_1" not in str(path):
            path.write_text("deliberately corrupted for the test")
    assert to_multiset(
        warehouse.table("INDIVIDUAL_TEST_1", TABLE, date(1970, 1, 1))
    ) == {(0, None): 1}


def test_rejects_preserve_raw_row_and_create_no_table(spark, warehouse):
    write_flush(
        warehouse,
        create_keyed_rows_df(spark, keyed_row(1, "narrow", "../5", id="x", more="m")),
    )
    (reject,) = collect_records(warehouse.rejects.read())
    assert (reject["tag"], reject["route_key"], reject["reason"]) == (
        "narrow",
        "../5",
        "bad_key",
    )
    assert dict(reject["row_fields"]) == {"id": "x", "more": "m"}
    assert warehouse.tables().isEmpty()


def test_existing_table_schemas_are_preserved(spark, warehouse):
    warehouse.create_tables(create_df(spark, "catalog_tables", CATALOG_TABLES))
    rows = [keyed_row(int(key), "narrow", key, id="5", name="n") for key in "129"]
    write_flush(warehouse, create_keyed_rows_df(spark, *rows))
    catalog_before = sorted(map(str, warehouse.tables().collect()))
    redefined_df = warehouse.tables().withColumn(
        "table_fields", F.slice("table_fields", 1, 1)
    )
    warehouse.create_tables(redefined_df)

    assert sorted(map(str, warehouse.tables().collect())) == catalog_before
    assert len(catalog_before) == len(CATALOG_TABLES) + 1
    assert collect_records(warehouse.table("INDIVIDUAL_TEST_1", TABLE)) == [
        {"NAME": "n", "more": None, "Id": 5}
    ]
    assert warehouse.table("INDIVIDUAL_TEST_2", TABLE).isEmpty()
    assert collect_records(warehouse.table("INDIVIDUAL_TEST_9", TABLE)) == [
        {"id": 5, "name": "n"}
    ]


def test_adding_route_column_updates_its_precreated_tables(spark, warehouse):
    warehouse.create_tables(create_df(spark, "catalog_tables", CATALOG_TABLES))
    for _ in range(2):
        warehouse.add_column(NARROW, StructField("speed", LongType()))
    write_flush(
        warehouse, create_keyed_rows_df(spark, keyed_row(1, "narrow", "1", speed="12"))
    )
    assert collect_records(warehouse.table("INDIVIDUAL_TEST_1", TABLE)) == [
        {"NAME": None, "more": None, "Id": None, "speed": 12}
    ]
    assert warehouse.table("ALL_TEST", TABLE).columns == ["id", "name"]


def test_retried_flush_completes_idempotently_and_new_flush_appends(spark, warehouse):
    df = create_keyed_rows_df(
        spark, keyed_row(1, "wide"), keyed_row(2, "narrow"), keyed_row(3, "other")
    )
    flush = Flush()
    FlushWriter(warehouse, df, flush).write_route(WIDE)
    mtimes_before = get_parquet_mtimes(warehouse.location)
    write_flush(warehouse, df, flush)
    write_flush(warehouse, df, flush)
    assert (warehouse.read().count(), warehouse.rejects.read().count()) == (2, 1)
    assert to_multiset(warehouse.read().select("_flush_id")) == {(flush.flush_id,): 2}

    write_flush(warehouse, df)
    assert (warehouse.read().count(), warehouse.rejects.read().count()) == (4, 2)
    assert mtimes_before.items() <= get_parquet_mtimes(warehouse.location).items()


def test_routes_sharing_a_table_are_logged(spark, tmp_path, caplog):
    Warehouse(spark, str(tmp_path), [WIDE, replace(WIDE, name="twin")])
    assert "twin, wide all lead to ALL_TEST.gps_test" in caplog.text


def test_rebalanced_write_respects_file_size_and_count_limits(spark, data_dir):
    report = collect_records(write_rebalanced(spark, data_dir))
    row_counts = dict(
        write_routed(spark, data_dir).groupBy("dataset").count().collect()
    )
    assert {row["dataset"]: row["row_count"] for row in report} == row_counts
    for row in report:
        assert (
            row["largest_file_rows"]
            <= row["target_rows"]
            == math.ceil(sum(row_counts.values()) / 40)
        )
        assert row["file_count"] <= 2 * math.ceil(row["row_count"] / row["target_rows"])


@pytest.mark.parametrize("partitions", [1, 50])
def test_file_limits_hold_for_duplicate_rows_regardless_of_partitioning(
    spark, warehouse, partitions
):
    df = spark.range(0, 1_000, 1, partitions).selectExpr(
        "'narrow' AS tag",
        "if(id % 20 = 0, '2', '7') AS route_key",
        "map('id', '1') AS row_fields",
    )
    FlushWriter(warehouse, df, max_rows_per_file=100).write()
    for key, expected_count in (("2", 50), ("7", 950)):
        paths = [
            path
            for path in get_parquet_mtimes(warehouse.location)
            if f"TEST_{key}" in str(path)
        ]
        row_counts = [pq.read_metadata(path).num_rows for path in paths]
        assert sum(row_counts) == expected_count
        assert 0 < min(row_counts) and max(row_counts) <= 100
        assert len(row_counts) <= 2 * math.ceil(expected_count / 100)


def test_single_input_partition_is_written_by_multiple_tasks(spark, warehouse):
    df = create_keyed_rows_df(spark, *map(keyed_row, range(1_000))).coalesce(1)
    FlushWriter(warehouse, df, max_rows_per_file=100).write()
    assert (
        len(
            {path.name.split("-")[1] for path in get_parquet_mtimes(warehouse.location)}
        )
        >= 4
    )


def test_shared_table_contains_rows_from_both_routes(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path), [WIDE, replace(WIDE, name="twin", tag="other")]
    )
    write_flush(
        warehouse,
        create_keyed_rows_df(
            spark, keyed_row(1, id="1"), keyed_row(2, "other", id="2")
        ),
    )
    assert to_multiset(warehouse.table("ALL_TEST", TABLE).select("id")) == to_multiset(
        [(1,), (2,)]
    )
    assert to_multiset(warehouse.shared_tables()) == {
        ("ALL_TEST", TABLE, ("twin", "wide")): 1
    }


def test_valid_rows_are_written_despite_many_tables_with_schema_mismatches(
    spark, tmp_path
):
    warehouse = Warehouse(
        spark, str(tmp_path), [replace(NARROW, dataset="T_", keys=None)]
    )
    mismatched_schema_expr = (
        "array(struct('id' AS field_name, 'STRING' AS field_type)) AS table_fields"
    )
    table_names_df = spark.range(10_001).selectExpr(
        "'T_' || id AS dataset", f"'{TABLE}' AS table_name"
    )
    warehouse.create_tables(table_names_df.selectExpr("*", mismatched_schema_expr))
    rows = [
        keyed_row(n, "narrow", key)
        for n, key in enumerate(["0", "10000", "new", "a/b"])
    ]
    write_flush(warehouse, create_keyed_rows_df(spark, *rows))
    assert to_multiset(warehouse.read().select("_dataset")) == {("T_new",): 1}
    reject_reasons = to_multiset(warehouse.rejects.read().select("reason"))
    assert reject_reasons == {("schema_mismatch",): 2, ("bad_key",): 1}


def test_source_is_scanned_once_for_fifty_routes(spark, tmp_path):
    routes = [
        replace(WIDE, name=f"r{n}", tag=f"t{n % 25}", dataset=f"D{n}")
        for n in range(50)
    ]
    warehouse = Warehouse(spark, str(tmp_path), routes)
    source_df = create_df(
        spark, "keyed_rows", [keyed_row(n, f"t{n}") for n in range(25)]
    )
    instrumented_df, read_counter = with_read_counter(source_df)
    write_configured(instrumented_df, warehouse)
    assert read_counter.value == 25
    assert len(get_parquet_mtimes(tmp_path)) == 50
