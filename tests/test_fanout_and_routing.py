"""Test fan-out of source records to keyed rows and routing to tables, without writing output."""

import math
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from rowyard.functions.keys import random_key
from rowyard.operators import fanout
from rowyard.operators.conform import conform, select_declared_fields
from rowyard.operators.routing import Routing
from rowyard.plans.tenants import TENANT_ROUTE
from rowyard.routes import NARROW, STANDARD_ROUTES, WIDE, find_destination_conflicts
from rowyard.sources.tables import read_table
from tests.support import (
    assert_uniform_keys,
    to_multiset,
    create_df,
    keyed_row,
    get_physical_plan,
    collect_records,
)


def keys_by_id(rows):
    keys = defaultdict(lambda: defaultdict(set))
    for tag, key, row_id in to_multiset(rows):
        keys[tag][row_id].add(key)
    return keys["wide"], keys["narrow"]


def test_shared_key_is_uniform_and_identical_in_both_outputs(spark, data_dir):
    keyed_df = fanout.fanout_shared_key(spark, data_dir)
    wide, narrow = keys_by_id(keyed_df)
    assert (
        keyed_df.count() == 2 * read_table(spark, data_dir, "inbound_messages").count()
    )
    assert wide == narrow
    assert_uniform_keys(key for (key,) in wide.values())


def test_independent_keys_match_for_about_ten_percent_of_rows(spark, data_dir):
    wide, narrow = keys_by_id(fanout.fanout_independent_keys(spark, data_dir))
    assert_uniform_keys(key for (key,) in wide.values())
    assert_uniform_keys(key for (key,) in narrow.values())
    match_count = sum(wide[row_id] == narrow[row_id] for row_id in wide)
    assert abs(match_count - len(wide) / 10) <= 2 * math.sqrt(len(wide))


def test_fan_out_supports_shared_and_independent_random_keys(spark):
    source_df = spark.range(3_000)
    rows_by_tag = {"wide": struct("id"), "narrow": struct("id")}
    columns = "tag", "route_key", "coalesce(wide.id, narrow.id)"
    wide, narrow = keys_by_id(
        fanout.fan_out(source_df, rows_by_tag, random_key()).selectExpr(*columns)
    )
    assert wide == narrow
    wide, narrow = keys_by_id(
        fanout.fan_out_independently(source_df, rows_by_tag).selectExpr(*columns)
    )
    assert 190 < sum(wide[row_id] == narrow[row_id] for row_id in wide) < 410


def test_assign_key_distributes_duplicates_uniformly_and_preserves_data(
    spark, data_dir
):
    rows = list(to_multiset(fanout.assign_key(spark, data_dir)).elements())
    stored_df = read_table(spark, data_dir, "stored_wide").select(*WIDE.schema.names)
    assert to_multiset(row[:3] for row in rows) == to_multiset(stored_df)
    assert_uniform_keys(row[3] for row in rows)
    for values, count in to_multiset(stored_df).items():
        if count >= 100:
            assert_uniform_keys(row[3] for row in rows if row[:3] == values)


def test_typed_output_flattens_to_declared_fields_only(spark):
    source_df = spark.range(100).selectExpr(
        "1L AS id", "'n' AS name", "'e' AS extra_field"
    )
    narrow_df = fanout.extract_output(
        fanout.fan_out(source_df, fanout.build_rows_by_tag(), random_key()), "narrow"
    )
    assert narrow_df.columns == ["route_key", "value"]
    assert to_multiset(fanout.flatten_output(narrow_df, NARROW.schema.names)) == {
        (1, "n"): 100
    }


def test_extract_output_rejects_undeclared_tag(spark):
    with pytest.raises(ValueError, match="no output 'Narrow'"):
        fanout.extract_output(create_df(spark, "keyed_rows", []), "Narrow")


def test_conform_flags_lossy_casts_as_invalid(spark):
    flat_df = create_df(
        spark, "junk string, size int, id double", [("x", 1, 1.5), ("x", 300, None)]
    )
    nested_df = flat_df.select(struct("*").alias("row"))
    conformed = conform(
        nested_df, "row", StructType.fromDDL("id bigint, size tinyint, name string")
    )
    result_df = nested_df.select(*conformed.columns, conformed.invalid)
    assert result_df.dtypes[:3] == [
        ("id", "bigint"),
        ("size", "tinyint"),
        ("name", "string"),
    ]
    assert to_multiset(result_df) == to_multiset(
        [(None, 1, None, True), (None, None, None, True)]
    )


def test_select_declared_fields_is_idempotent(spark, awkward_dir):
    declared_fields = select_declared_fields(col("row_fields"), NARROW.schema.names)
    keyed_df = read_table(spark, awkward_dir, "keyed_rows")
    result_df = keyed_df.select(
        declared_fields.alias("once"),
        select_declared_fields(declared_fields, NARROW.schema.names).alias("twice"),
    )
    assert all(row["once"] == row["twice"] for row in collect_records(result_df))


def test_rejection_by_one_route_does_not_affect_other_routes(spark):
    per_key_route = replace(NARROW, name="per key", tag="wide")
    keyed_df = create_df(spark, "keyed_rows", [keyed_row(1, key="a/b", id="5")])
    routing = Routing(keyed_df, [WIDE, per_key_route])
    assert to_multiset(routing.accepted(WIDE)) == to_multiset(
        [(5, None, None, "ALL_TEST")]
    )
    assert routing.accepted(per_key_route).isEmpty()
    assert to_multiset(
        routing.rejected().select("route", "dataset", "reason", "route_key")
    ) == to_multiset([("per key", None, "bad_key", "a/b")])


def test_routing_avoids_shuffle_and_pushes_down_filters(spark, sample_dir):
    plan = get_physical_plan(
        Routing(read_table(spark, sample_dir, "keyed_rows")).accepted(NARROW)
    )
    assert "Exchange" not in plan
    assert "EqualTo(tag,narrow)" in plan
    assert "emitted_ts" not in plan


def test_detects_routes_with_conflicting_destinations():
    key_route = replace(WIDE, name="one key", dataset="INDIVIDUAL_TEST_10")
    acme_route = replace(WIDE, name="one tenant", dataset="TENANT_acme")
    other_table_route = replace(WIDE, name="elsewhere", table_name="other")
    assert find_destination_conflicts(
        [*STANDARD_ROUTES, TENANT_ROUTE, key_route, acme_route, other_table_route]
    ) == {
        ("INDIVIDUAL_TEST_10", "gps_test"): ["narrow", "one key"],
        ("TENANT_acme", "gps_test"): ["one tenant", "tenant"],
    }


@pytest.mark.parametrize("tag", ["", "a.b", "_hidden", "Reason"])
def test_rejects_tags_that_are_invalid_column_names(spark, tag):
    with pytest.raises(ValueError, match="cannot name"):
        fanout.fan_out(spark.range(1), {tag: struct("id")}, random_key())


@pytest.mark.parametrize(
    "change", [{"keys": ()}, {"schema": StructType().add("_day", "date")}]
)
def test_rejects_invalid_route_definition(change):
    with pytest.raises(ValueError):
        replace(NARROW, **change)
