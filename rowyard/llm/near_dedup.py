"""Near-duplicate document clustering with MinHash LSH and sequential Bayesian verification.

Documents with identical shingle sets collapse into one node. Nodes that share an LSH bucket are
candidates, which are pruned by signature and then verified on their full shingle sets. To avoid
quadratic cost on large duplicate clusters, buckets are resolved in two passes:

1. Each member is compared with its bucket's most central member. This connects most clusters.
2. Only buckets that still span several components are revisited. Members whose overlap with other
   components is provably too small are pruned, and the rest are compared in tiles of bounded size.
   A tile emits a pair only if it passes the Bayesian test and an exact symmetric difference bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from rowyard.llm import corpus
from rowyard.llm.components import connected_components
from rowyard.llm.execution import map_texts, materialise
from rowyard.llm.groups import salted_join, with_group_aggregates
from rowyard.llm.kernels import minhash
from rowyard.llm.kernels.arrays import as_bytes
from rowyard.llm.signatures import SimilarityConfig

TILE_SIDE = 512


def mark_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Add n_shingles, component_id (the smallest doc_id in the connected component) and kept.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the
    shingle width forms a single shingle. Null texts and texts with no words match nothing. Rows
    with a null doc_id also match nothing, and are kept with a null component_id. Rows that share a
    doc_id are each matched on their own text, and identical rows all get the same result.
    """
    texts = corpus.select_keyed_texts(documents)
    sketches = materialise(_compute_sketches(texts, similarity))
    eligible_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = materialise(_deduplicate_shingle_sets(eligible_sketches))
    members = _shared_buckets(nodes, similarity)

    candidates = nodes.join(members, "node", "semi").join(texts, ["doc_id", "text_key"])
    candidates = materialise(
        candidates.select("node", "n_shingles", "signature", "text")
    )
    edges = _confirm(
        _star_pairs(members, candidates, similarity), candidates, similarity
    )
    components = connected_components(edges)
    unresolved = materialise(
        _get_unresolved_members(_with_component(members, components))
    )
    if not unresolved.isEmpty():
        pairs = _tile_pairs(
            _filter_by_overlap_bound(unresolved, candidates, similarity),
            similarity,
            tile_side,
        )
        if not (edges := _confirm(pairs, candidates, similarity)).isEmpty():
            components = connected_components(edges.union(components))

    labelled_nodes = _with_component(
        nodes.select("node", "fingerprint", "doc_id"), components
    )
    labelled_nodes = with_group_aggregates(
        labelled_nodes, "component", "node", component_id=(F.min, "doc_id")
    )
    rows = sketches.select("doc_id", "text_key", "n_shingles", "fingerprint")
    labelled_rows = salted_join(
        rows, _with_empty_set(labelled_nodes), "fingerprint", "doc_id"
    )
    return corpus.with_joined_results(
        documents, labelled_rows.drop("fingerprint").distinct(), _verdicts
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> list:
        sets = minhash.shingle_sets(batch["text"], similarity.shingle_words)
        sketch_columns = (
            sets.counts,
            minhash.fingerprints(sets),
            minhash.signatures(sets, batches),
        )
        return [batch["doc_id"], batch["text_key"], *sketch_columns]

    batches = similarity.batches
    schema = "n_shingles bigint, fingerprint binary, signature array<bigint>"
    sketches = map_texts(
        texts, sketch_batch, f"doc_id bigint, text_key bigint, {schema}"
    )
    is_empty = col("n_shingles") == 0
    return sketches.withColumn(
        "fingerprint", when(is_empty, b"").otherwise(col("fingerprint"))
    )


def _with_empty_set(nodes: DataFrame) -> DataFrame:
    """Return each fingerprint's component_id, plus a row mapping the empty shingle set to null."""
    empty_set = nodes.sparkSession.range(1).select(lit(b""), lit(None).cast("bigint"))
    return nodes.select("fingerprint", "component_id").union(empty_set)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    representative = F.min(
        struct("doc_id", "text_key", "n_shingles", "signature")
    ).alias("first")
    unique_sets = sketches.groupBy("fingerprint").agg(representative)
    return unique_sets.select(
        monotonically_increasing_id().alias("node"), "fingerprint", "first.*"
    )


def _shared_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return bucket, node and centre for LSH buckets with more than one member.

    The centre is the member with the largest total size across its shared buckets.
    """
    members = nodes.select(
        "node", explode(similarity.buckets(col("signature"))).alias("bucket")
    )
    with_size = with_group_aggregates(members, "bucket", "node", size=(F.sum, lit(1)))
    centrality = F.sum("size").over(Window.partitionBy("node"))
    shared_buckets = materialise(
        with_size.filter("size > 1").select("bucket", "node", centrality.alias("reach"))
    )
    with_centre = with_group_aggregates(
        shared_buckets, "bucket", "node", best=(F.max, struct("reach", "node"))
    )
    return materialise(
        with_centre.select("bucket", "node", col("best.node").alias("centre"))
    )


def _star_pairs(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = (
        members.filter("node != centre").select("centre", "node").toDF("left", "right")
    )
    with_signatures = _join_pair_values(pairs.distinct(), candidates, "signature")
    return with_signatures.filter(similarity.survives(col("of_left"), col("of_right")))


def _join_pair_values(
    pairs: DataFrame, candidates: DataFrame, column: str
) -> DataFrame:
    values = candidates.select("node", column)
    pairs = salted_join(pairs, values.toDF("left", "of_left"), "left", "right")
    return salted_join(pairs, values.toDF("right", "of_right"), "right", "left")


def _confirm(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the similarity threshold."""
    width = similarity.shingle_words
    percent = similarity.percent

    def verify_batch(batch: pa.RecordBatch) -> list:
        text_pairs = zip(as_bytes(batch["of_left"]), as_bytes(batch["text"]))
        is_similar = [
            minhash.meets_similarity_threshold(left, right, width, percent)
            for left, right in text_pairs
        ]
        return batch.select(["left", "right"]).filter(is_similar).columns

    with_texts = _join_pair_values(
        materialise(pairs.select("left", "right")), candidates, "text"
    )
    renamed = with_texts.withColumnRenamed("of_right", "text")
    return materialise(map_texts(renamed, verify_batch, "left bigint, right bigint"))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _get_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the non-centre members of buckets where those members span multiple components.

    Buckets with the same centre are merged to avoid comparing a cluster once per LSH band.
    """
    is_centre = col("node") == col("centre")
    component = col("component")
    with_stats = with_group_aggregates(
        members,
        "bucket",
        "node",
        main=(F.max, when(is_centre, component)),
        lowest=(F.min, when(~is_centre, component)),
        highest=(F.max, when(~is_centre, component)),
    )
    unresolved = with_stats.filter(~is_centre & (col("lowest") < col("highest")))
    is_outsider = (component != col("main")).alias("outsider")
    return unresolved.select(
        col("centre").alias("bucket"), "node", component, is_outsider
    ).distinct()


def _filter_by_overlap_bound(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members that could still match a member of another component in their bucket.

    Such a pair can only share shingles that occur in multiple components, so a member's count of
    those, ``shared``, is an exact upper bound on the overlap. This prunes pages that only share a
    template.
    """

    def explode_shingles(batch: pa.RecordBatch) -> list:
        sets = minhash.shingle_sets(batch["text"], similarity.shingle_words)
        id_columns = (
            np.repeat(batch[name].to_numpy(), sets.counts)
            for name in ("node", "component")
        )
        return [*id_columns, sets.values.view(np.int64)]

    nodes = candidates.join(members.select("node", "component").distinct(), "node")
    schema = "node bigint, component bigint, shingle bigint"
    shingles = map_texts(
        nodes.select("node", "component", "text"), explode_shingles, schema
    )
    aggregates = {"lowest": (F.min, "component"), "highest": (F.max, "component")}
    shared_shingles = with_group_aggregates(
        shingles, "shingle", "node", **aggregates
    ).filter("lowest < highest")
    bounds = shared_shingles.groupBy("node").agg(count("*").alias("shared"))
    bounds = bounds.join(candidates.drop("text"), "node")
    bounds = bounds.filter(
        100 * col("shared") >= similarity.percent * col("n_shingles")
    )

    with_bounds = materialise(members.join(bounds, "node"))
    with_min_size = with_group_aggregates(
        with_bounds, "bucket", "node", smallest=(F.min, "n_shingles")
    )
    sum_of_sizes = col("n_shingles") + col("smallest")
    remaining = with_min_size.filter(
        _meets_jaccard_threshold(col("shared"), sum_of_sizes, similarity)
    ).drop("smallest")
    return materialise(
        remaining.join(
            _compute_parity_bitmaps(with_bounds, candidates, similarity), "node"
        )
    )


def _compute_parity_bitmaps(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def build_bitmaps(batch: pa.RecordBatch) -> list:
        sets = minhash.shingle_sets(batch["text"], similarity.shingle_words)
        return [batch["node"], minhash.parity_bitmaps(sets)]

    texts = candidates.join(members, "node", "semi").select("node", "text")
    return map_texts(texts, build_bitmaps, "node bigint, parity array<bigint>")


def _min_symmetric_difference(one: Column, other: Column) -> Column:
    """Return a lower bound on two shingle sets' symmetric difference from their parity bitmaps.

    Shared shingles cancel out under XOR. If one bitmap is twice as long as the other, it is first
    XOR-folded in half.
    """
    size = least(F.size(one), F.size(other))

    def fold_bitmap(bitmap: Column) -> Column:
        halves = F.slice(bitmap, 1, size), F.slice(bitmap, size + 1, size)
        folded = zip_with(*halves, lambda a, b: a.bitwiseXOR(b))
        return when(F.size(bitmap) > size, folded).otherwise(bitmap)

    bit_counts = zip_with(
        fold_bitmap(one), fold_bitmap(other), lambda a, b: bit_count(a.bitwiseXOR(b))
    )
    hamming_distance = aggregate(bit_counts, lit(0), lambda acc, x: acc + x)
    return (
        when(F.size(one) + F.size(other) <= 3 * size, hamming_distance)
        .otherwise(0)
        .cast("bigint")
    )


def _meets_jaccard_threshold(
    overlap: Column, sum_of_sizes: Column, similarity: SimilarityConfig
) -> Column:
    return 100 * overlap >= similarity.percent * (sum_of_sizes - overlap)


def _tile_pairs(
    bucket_members: DataFrame, similarity: SimilarityConfig, side: int
) -> DataFrame:
    """Generate candidate pairs within each bucket using a tiled self-join.

    Outsiders (members outside the centre's component) are paired with members of other components.
    """
    aggregates = {
        "outsiders": (F.sum, col("outsider").cast("int")),
        "members": (F.sum, lit(1)),
    }
    with_counts = with_group_aggregates(
        bucket_members, "bucket", "node", **aggregates
    ).filter("outsiders > 0")
    n_rows = ceil(col("outsiders") / side)
    n_columns = ceil(col("members") / side)
    member = struct(*bucket_members.drop("bucket").columns)

    def hash_to_tile(n_tiles: Column) -> Column:
        return pmod(xxhash64("node", "bucket"), n_tiles)

    def explode_tiles(n_tiles: Column) -> Column:
        return explode(sequence(lit(0), n_tiles - 1))

    join_keys = ["bucket", "tile_row", "tile_column"]
    outsiders = with_counts.filter("outsider").select(
        "bucket", hash_to_tile(n_rows), explode_tiles(n_columns), member
    )
    members = with_counts.select(
        "bucket", explode_tiles(n_rows), hash_to_tile(n_columns), member
    )
    a, b = col("a"), col("b")
    sum_of_sizes = a.n_shingles + b.n_shingles
    percent = similarity.percent
    is_candidate = (
        (a.component != b.component)
        & (~b.outsider | (a.node < b.node))
        & _meets_jaccard_threshold(least(a.shared, b.shared), sum_of_sizes, similarity)
        & similarity.survives(a.signature, b.signature)
        # Reference this only once, or subexpression elimination evaluates it eagerly for every pair.
        & (
            _min_symmetric_difference(a.parity, b.parity) * (100 + percent)
            <= sum_of_sizes * (100 - percent)
        )
    )
    pairs = (
        outsiders.toDF(*join_keys, "a")
        .join(members.toDF(*join_keys, "b"), join_keys)
        .filter(is_candidate)
    )
    endpoints = least(a.node, b.node).alias("left"), greatest(a.node, b.node).alias(
        "right"
    )
    return pairs.select(*endpoints).distinct()


def _verdicts(found: Column) -> dict[str, Column]:
    doc_id = found["doc_id"]
    component_id = when(doc_id.isNotNull(), coalesce(found["component_id"], doc_id))
    return {
        "n_shingles": found["n_shingles"],
        "component_id": component_id,
        "kept": doc_id.eqNullSafe(component_id),
    }


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, by 4-word shingles, and whether it is kept."""
    documents = corpus.read_documents(spark, data_dir)
    marked = mark_near_duplicates(documents, SimilarityConfig(shingle_words=4))
    return marked.select("doc_id", "n_shingles", "component_id", "kept")
