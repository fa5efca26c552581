"""Partition a corpus into shards balanced by byte size, without splitting groups.

Karmarkar-Karp differencing treats each group as a partial partition and repeatedly merges the two
with the largest spread, pairing the heaviest parts of one with the lightest of the other. To bound
task memory, groups are hash-partitioned into cells. Each cell is split into as many bundles as
there are shards, and the bundles become the next level's items until they all fit in one cell.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from rowyard.llm.corpus import read_documents, row_key, text_or_empty
from rowyard.llm.execution import materialise, ship_library
from rowyard.llm.groups import salted_join
from rowyard.session import task_count

NUM_SHARDS = 24
ROW_OVERHEAD_BYTES = 8
CELL_ITEMS = 4096


def partition_by_differencing(weights: Sequence[int], num_parts: int) -> list[int]:
    """Return each weight's part index using multi-way differencing. Part 0 is the heaviest."""
    # A partial partition lists its non-empty parts as (sum, members), in descending order of sum.
    heap = [(-weight, item, [(weight, [item])]) for item, weight in enumerate(weights)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        # The heaviest parts pair with the other side's empty parts, so only the lightest merge.
        overlap = len(first) + len(second) - num_parts
        combined = first + second
        if overlap > 0:
            pairs = zip(first[-overlap:], reversed(second[-overlap:]))
            merged = [(left[0] + right[0], left[1] + right[1]) for left, right in pairs]
            combined = first[:-overlap] + second[:-overlap] + merged
        combined.sort(key=itemgetter(0), reverse=True)
        min_weight = combined[-1][0] if len(combined) == num_parts else 0
        heapq.heappush(heap, (min_weight - combined[0][0], tiebreaker, combined))

    assignments = [0] * len(weights)
    for part, (_, members) in enumerate(heap[0][2] if heap else ()):
        for item in members:
            assignments[item] = part
    return assignments


def balance_shards(
    items: DataFrame, num_shards: int, cell_items: int = CELL_ITEMS
) -> DataFrame:
    """Map (item, weight) rows to (item, shard). Items must be distinct 64-bit integers."""
    ship_library(items.sparkSession)
    items = materialise(items)
    num_cells = math.floor(items.count() / max(cell_items, 4 * num_shards))
    is_last_level = num_cells <= 2

    def partition_cell(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        parts = partition_by_differencing(table["weight"].to_pylist(), num_shards)
        return table.append_column("part", pa.array(parts, pa.int32()))

    cell_id = pmod(xxhash64("item", lit(num_cells)), 1 if is_last_level else num_cells)
    by_cell = items.select("item", "weight", cell_id.alias("cell")).groupBy("cell")
    partitioned = by_cell.applyInArrow(
        partition_cell, "item bigint, weight bigint, cell bigint, part int"
    )
    if is_last_level:
        return partitioned.select("item", col("part").alias("shard"))

    # Leave one cell unbundled so the next level has small items to fine-tune the balance.
    bundle_id = when(col("cell") == 0, col("item")).otherwise(
        xxhash64("cell", "part", lit(num_cells))
    )
    bundled = materialise(
        partitioned.select("item", "weight", bundle_id.alias("bundle"))
    )
    bundles = bundled.groupBy("bundle").agg(F.sum("weight")).toDF("item", "weight")
    assignments = balance_shards(bundles, num_shards, cell_items).toDF(
        "bundle", "shard"
    )
    return bundled.join(assignments, "bundle").select("item", "shard")


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    size: Column,
    group_key: Column,
    cell_items: int = CELL_ITEMS,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based index in the shard, shuffled by doc_id.

    Rows with the same ``group_key`` share a shard, and null keys form one group. A group larger
    than the average shard gets its own shard. A null size counts as 0. Every row gets a unique
    slot, including duplicates and rows with a null id. Ties are broken by hash, not input order.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    rows = documents.select(
        struct("*").alias("row"),
        xxhash64(group_key).alias("item"),
        coalesce(size.cast("bigint"), lit(0)).alias("weight"),
        xxhash64("doc_id", group_key).alias("draw"),
    )
    group_weights = rows.groupBy("item").agg(F.sum("weight").alias("weight"))
    assignments = materialise(balance_shards(group_weights, num_shards, cell_items))
    numbered = _with_slots(salted_join(rows, assignments, "item", "draw"))
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return numbered.select(row.alias("row")).select("row.*")


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number each shard's rows by ``draw``, using hash ranges so no task sorts a whole shard."""
    range_bits = task_count(rows.sparkSession).bit_length()
    bucketed = rows.withColumn("range", shiftright("draw", 64 - range_bits))
    counts = bucketed.groupBy("shard", "range").count()
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("range")) - col(
        "count"
    )
    index_in_range = (
        row_number().over(Window.partitionBy("shard", "range").orderBy("draw")) - 1
    )
    numbered = bucketed.withColumn("within", index_in_range).join(
        counts.withColumn("before", offset), ["shard", "range"]
    )
    return numbered.withColumn("slot", col("before") + col("within"))


def write_shards(sharded: DataFrame, location: str) -> None:
    """Write Parquet partitioned by shard, with file names that sort in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(location)


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 24 size-balanced shards, co-locating identical texts."""
    size = octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES
    checksum = crc32(text_or_empty().cast("binary"))
    doc_stats = read_documents(spark, data_dir).select(
        *row_key(), size.alias("size"), checksum.alias("text_crc32")
    )
    return assign_shards(
        materialise(doc_stats), NUM_SHARDS, col("size"), col("text_key")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
