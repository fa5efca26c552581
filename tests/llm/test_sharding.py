"""Test that shards are balanced, never split a group, and have contiguous row positions."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, octet_length

from rowyard.llm.corpus import read_documents
from rowyard.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    shard_corpus,
    write_shards,
)
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    verify_and_collect_results,
)
from tests.support import to_multiset, collect_records


def sum_weights_by_partition(weights, assignments, n_partitions):
    return [
        sum(
            w
            for w, assigned_id in zip(weights, assignments)
            if assigned_id == partition_id
        )
        for partition_id in range(n_partitions)
    ]


def assert_contiguous_positions(positions):
    slots_by_shard = defaultdict(list)
    for shard, slot in positions:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_differencing_balances_better_than_greedy_partitioning():
    weights = [8, 7, 6, 5, 4]
    assert sum_weights_by_partition(
        weights, partition_by_differencing(weights, 2), 2
    ) == [16, 14]
    assert partition_by_differencing([], 3) == []


@pytest.mark.parametrize("count", [1, 2, 5, 24])
def test_differencing_matches_reference_implementation(count):
    weights = random.Random(count).sample(range(10**12), 60)
    partitions = [[weight] + [0] * (count - 1) for weight in weights]
    while len(partitions) > 1:
        *partitions, left, right = sorted(
            partitions, key=lambda totals: max(totals) - min(totals)
        )
        partitions.append(
            [a + b for a, b in zip(sorted(left), sorted(right, reverse=True))]
        )
    assert sum_weights_by_partition(
        weights, partition_by_differencing(weights, count), count
    ) == sorted(partitions[0], reverse=True)


def test_multilevel_sharding_isolates_oversized_groups_and_balances_other_shards(
    spark, as_on_large_data
):
    rows = [
        *make_edge_case_documents(10_000),
        *((n, generate_text(n % 700, 1 + n % 700 % 23)) for n in range(1_000)),
    ]
    sharded_df = assign_shards(
        create_documents_df(spark, rows), 5, octet_length("text"), col("text"), 30
    )
    results = verify_and_collect_results(sharded_df, "shard", "slot")
    assert to_multiset(row[:2] for row in results) == to_multiset(rows)
    assert len({row[1:3] for row in results}) == len({text for _, text in rows})
    assert_contiguous_positions(row[2:] for row in results)
    shard_sizes = sum_weights_by_partition(
        [len((row[1] or "").encode()) for row in results],
        [row[2] for row in results],
        5,
    )
    assert shard_sizes[:2] == [len(generate_text("long", 30_000).encode()), 100_000]
    assert shard_sizes[2] - shard_sizes[4] <= 0.001 * shard_sizes[4]


def test_shard_rows_are_written_in_slot_order(spark, tmp_path):
    docs_df = create_documents_df(spark, [(n, str(n)) for n in range(30)]).select(
        "doc_id", "text"
    )
    write_shards(
        assign_shards(docs_df, 3, lit(1), col("text")), str(tmp_path / "shards")
    )
    shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    assert [row.slot for row in shard_df.collect()] == list(range(10))


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(create_documents_df(spark, []), 3, lit(1), col("text")).collect()
        == []
    )


def test_shard_sizes_are_balanced_on_sample(spark, sample_dir):
    texts = dict(read_documents(spark, sample_dir).select("doc_id", "text").collect())
    results = collect_records(shard_corpus(spark, sample_dir))
    shard_sizes = Counter()
    assert sorted(row["doc_id"] for row in results) == sorted(texts)
    for row in results:
        text_bytes = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
        )
        shard_sizes[row["shard"]] += row["size"]
    assert (
        sorted(shard_sizes) == list(range(24))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 20
    )
    assert len({(texts[row["doc_id"]], row["shard"]) for row in results}) == len(
        set(texts.values())
    )
    assert_contiguous_positions((row["shard"], row["slot"]) for row in results)
