"""Test column expressions against plain Python reference implementations."""

import json
import random
import re
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, struct, transform_values

from rowyard.functions import strict_json
from rowyard.functions.clock import (
    floor_div,
    time_bucket_index,
    time_bucket_start,
    utc_day,
)
from rowyard.functions.error_text import error_shape
from rowyard.functions.keys import stable_key
from rowyard.functions.text import is_base64, parse_integer
from tests.awkward_tables import LONG_MAX, LONG_MIN, EDGE_CASE_IDS
from rowyard.operators.payloads import decode_payloads, unpack_records
from tests.support import (
    assert_uniform_keys,
    to_multiset,
    create_df,
    message,
    get_physical_plan,
    collect_records,
)


def evaluate_column_function(spark, column_fn, values, value_type="string"):
    df = create_df(spark, f"value {value_type}", [(value,) for value in values])
    return [
        row["result"]
        for row in collect_records(df.select(column_fn(col("value")).alias("result")))
    ]


def test_parse_integer_requires_ascii_digits_within_int64_range(spark):
    def parse_expected(text):
        if text is not None and re.fullmatch("-?[0-9]+", text):
            return int(text) if LONG_MIN <= int(text) <= LONG_MAX else None

    assert evaluate_column_function(spark, parse_integer, EDGE_CASE_IDS) == [
        parse_expected(text) for text in EDGE_CASE_IDS
    ]


def test_is_base64_requires_valid_padding_and_alphabet(spark):
    valid = ["", "YQ==", "YWI=", "+/+/" * 50_000]
    invalid = ["YQ", "Y===", "YQ==YQ==", "YWI\n", "-_-_"]
    assert evaluate_column_function(spark, is_base64, valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)


def test_floor_div_is_exact_for_negative_and_large_values(spark):
    values = [-1001, -1000, -1, 0, 999, 2**53 + 1001, LONG_MAX]
    actual = evaluate_column_function(
        spark, lambda value: floor_div(value, 1000), values, "bigint"
    )
    assert actual == [value // 1000 for value in values]


def test_days_and_time_buckets_align_to_utc(spark):
    midnight = datetime(1970, 1, 1, tzinfo=timezone.utc)
    timestamps = [midnight - timedelta(microseconds=1), midnight]
    hour = timedelta(hours=1)
    days = evaluate_column_function(spark, utc_day, timestamps, "timestamp")
    bucket_starts = evaluate_column_function(
        spark,
        lambda ts: time_bucket_start(time_bucket_index(ts, hour), hour),
        timestamps,
        "timestamp",
    )
    assert days == [date(1969, 12, 31), date(1970, 1, 1)]
    assert bucket_starts == [midnight - hour, midnight]


@pytest.mark.parametrize("step", [1, 10, 1 << 32])
def test_stable_keys_are_uniform_for_evenly_spaced_ids_and_independent_of_partitioning(
    spark, step
):
    def compute_keys(num_partitions):
        return to_multiset(
            spark.range(0, 5_000 * step, step, num_partitions).select(
                "id", stable_key("id")
            )
        )

    assert compute_keys(1) == compute_keys(7)
    assert_uniform_keys(key for _, key in compute_keys(1))


def _random_json(rng, depth=0):
    def random_string():
        return "".join(rng.choices("a'\"\\:,{}[] \né😀", k=rng.randrange(4)))

    kind = rng.randrange(1, 7) if depth else 0
    if kind <= 1 and depth < 3:
        return {
            random_string(): _random_json(rng, depth + 1)
            for _ in range(rng.randrange(4))
        }
    if kind == 2 and depth < 3:
        return [_random_json(rng, depth + 1) for _ in range(rng.randrange(3))]
    return rng.choice(
        [None, True, False, -7, 10**30, 1.5, random_string(), random_string()]
    )


def _corrupt_text(rng, text):
    position = rng.randrange(len(text) + 1)
    replacement = rng.choice(["", *"\"'\\,:{}[]0 x"])
    return text[:position] + replacement + text[position + rng.randrange(2) :]


def test_strict_json_matches_standard_library(spark):
    # Synthetic documents, two thirds of which are deliberately corrupted.
    rng = random.Random(1)
    texts = []
    for _ in range(1_000):
        text = json.dumps(
            _random_json(rng), ensure_ascii=False, indent=rng.choice([None, 1])
        )
        texts += [
            text,
            _corrupt_text(rng, text),
            _corrupt_text(rng, _corrupt_text(rng, text)),
        ]
    type_names = {
        str: "string",
        dict: "object",
        list: "array",
        bool: "boolean",
        type(None): "null",
    }

    def describe_value(_, value):
        json_type = strict_json.type_name(value)
        text = strict_json.as_text(value)
        return struct(json_type.alias("type"), text.alias("text"))

    documents_df = create_df(spark, "text string", zip(texts))
    parsed_df = strict_json.with_json_object(documents_df, "members", col("text"))
    for row in collect_records(
        parsed_df.withColumn("members", transform_values("members", describe_value))
    ):
        try:
            expected = json.loads(row["text"])
        except ValueError:
            expected = None
        if not isinstance(expected, dict):
            assert row["members"] is None, row["text"]
            continue
        members = dict(row["members"])
        assert members.keys() == expected.keys(), row["text"]
        for name, value in expected.items():
            actual = members[name]
            assert actual["type"] == type_names.get(type(value), "number"), row["text"]
            is_string_or_null = actual["type"] in ("string", "null")
            assert (
                actual["text"] if is_string_or_null else json.loads(actual["text"])
            ) == value, row["text"]


def test_json_is_parsed_once_with_multiple_filters(spark):
    documents_df = spark.range(3).select(col("id").cast("string").alias("text"))
    parsed_df = strict_json.with_json_object(documents_df, "members", col("text"))
    filtered_df = parsed_df.filter(
        "members['a'] = 'x' OR members['b'] = 'y'"
    ).selectExpr("members['c']")
    assert get_physical_plan(filtered_df).count("from_json(ArrayType(MapType") == 1


def _decode_payloads(spark, *payloads):
    """Return (id, name, reason) lists for payloads decoded as messages and as nested records."""
    texts = [*payloads, *(f'{{"records": [ {text} , {{}}]}}' for text in payloads)]
    rows = [
        message(message_id, payload=text.encode(), attributes={"route_key": "1"})
        for message_id, text in enumerate(texts)
    ]
    messages_df = create_df(spark, "inbound_messages", rows)
    top_level_df = decode_payloads(messages_df).filter(
        col("message_id") < len(payloads)
    )
    nested_df = unpack_records(messages_df).filter("record_no = 0")
    return [
        [(row.id, row.name, row.reason) for row in sorted(decoded_df.collect())]
        for decoded_df in (top_level_df, nested_df)
    ]


def test_json_number_literals_are_preserved(spark):
    numbers = [
        "1.10",
        "12345678.9",
        "1e400",
        "-1E-400",
        "12345678901234567890.1234567890",
        "-0",
    ]
    names = [
        *numbers,
        "7" * 30,
        *(f'{{"a":[{number},"{number}",3]}}' for number in numbers),
    ]
    expected = [(-(2**63), name, None) for name in names]
    payloads = (f'{{"id": -9223372036854775808, "name": {name}}}' for name in names)
    assert _decode_payloads(spark, *payloads) == [expected, expected]


def test_json_supports_deep_nesting_long_keys_and_long_numbers(spark):
    deep_array = "[" * 5_000 + "1.50" + "]" * 5_000
    long_name = "n" * 60_000
    long_number = "9" * 200_000
    cases = {
        f'{{"more": {deep_array}, "id": 1, "name": "a\\n,]\\u00e9"}}': (
            1,
            "a\n,]é",
            None,
        ),
        f'{{"id": "2", "name": {deep_array}, "id": "2"}}': (2, deep_array, None),
        f'{{"{long_name}": true, "id": 3, "name": null}}': (3, None, None),
        f'{{"id": 4, "name": {{"{long_name}": "x"}}}}': (
            4,
            f'{{"{long_name}":"x"}}',
            None,
        ),
        f'{{"id": 5, "name": {long_number}}}': (5, long_number, None),
        f'{{"id": {long_number}}}': (None, None, "bad_id"),
    }
    assert _decode_payloads(spark, *cases) == [list(cases.values())] * 2


def test_fallback_json_parser_rejects_malformed_payloads(spark):
    # Synthetic payloads, deliberately corrupted after a member too deep for the primary parser.
    prefix = '{"more": ' + "[" * 2_000 + "]" * 2_000
    suffixes = ["", "} x", "},{}", ",}", ",1.5:2}"]
    suffixes += [f',"a":{value}}}' for value in ("01", "1.", '"\t"', '"\\x"')]
    payloads = [
        *(prefix + suffix for suffix in suffixes),
        prefix[:-1] + "}}",
        f"[{prefix}}}]",
    ]
    assert _decode_payloads(spark, *payloads)[0] == [(None, None, "malformed")] * len(
        payloads
    )


def test_error_shape_masks_values_and_strips_prefixes_and_stack_traces(spark):
    # Synthetic error messages.
    texts = [
        "Key 11 is not allowed",
        "flush 7: KEY 'a b' IS NOT ALLOWED",
        "key  is not allowed\n  in step one.two:3\n  in step one.four:5",
        "key 2\n is not allowed",
    ]
    assert set(evaluate_column_function(spark, error_shape, texts)) == {
        "key * is not allowed"
    }
    assert evaluate_column_function(
        spark, error_shape, [None, "it can't and won't"]
    ) == ["", "it can't and won't"]
