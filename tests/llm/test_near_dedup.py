"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, arrays_overlap, col, lit

from rowyard.llm import near_dedup
from rowyard.llm.components import connected_components
from rowyard.llm.kernels import minhash
from rowyard.llm.near_dedup import mark_near_duplicates
from rowyard.llm.signatures import SimilarityConfig
from tests.llm.support import (
    WORDS,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    verify_and_collect_results,
)
from tests.support import to_multiset, create_df

RESULT_COLUMNS = ("n_shingles", "component_id", "kept")


def brute_force_near_dedup(rows, shingle_size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets = [get_shingles(text) for _, text in rows]
    clusters = {i: {i} for i, (doc_id, _) in enumerate(rows) if doc_id is not None}
    for i, j in combinations(list(clusters), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            clusters.update(dict.fromkeys(merged := clusters[i] | clusters[j], merged))
    for i, row in enumerate(rows):
        component_id = min(
            (rows[member][0] for member in clusters.get(i, ())), default=None
        )
        yield *row, len(shingle_sets[i]), component_id, component_id == row[0]


def make_near_duplicate(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def generate_near_duplicate_documents(rng):
    texts = []
    for cluster_id in range(5):
        variants = [generate_text(cluster_id, 90)]
        for _ in range(30):
            variants.append(
                make_near_duplicate(rng, rng.choice(variants), rng.randrange(4))
            )
        texts += variants
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_clusters_match_brute_force_including_threshold_and_edge_cases(spark):
    words = generate_text("threshold", 103).split()
    texts = [" ".join(part) for part in (words, words[:83], words[21:])]
    texts += [
        "a b",
        "A\tB",
        "b a",
        "a b a",
        "É",
        "é",
        "a a a a",
        "a a a a a a",
        "a a a",
    ]
    rows = [
        *generate_near_duplicate_documents(random.Random(0)),
        *enumerate(texts, 500),
        *make_edge_case_documents(),
    ]
    actual = verify_and_collect_results(
        mark_near_duplicates(create_documents_df(spark, rows), SimilarityConfig(4)),
        *RESULT_COLUMNS,
    )
    assert to_multiset(actual) == to_multiset(brute_force_near_dedup(rows, 4))
    assert {row[0]: row[3] for row in actual if row[0] in (501, 502)} == {
        501: 500,
        502: 502,
    }


def test_tiled_comparison_finds_edges_between_non_center_documents(spark, monkeypatch):
    def assign_single_bucket(self, signature):
        return array(lit(0).cast("bigint"))

    monkeypatch.setattr(SimilarityConfig, "buckets", assign_single_bucket)
    rows = generate_near_duplicate_documents(random.Random(1))
    actual = verify_and_collect_results(
        mark_near_duplicates(create_documents_df(spark, rows), tile_side=16),
        *RESULT_COLUMNS,
    )
    assert to_multiset(actual) == to_multiset(brute_force_near_dedup(rows, 5))


def test_large_cluster_avoids_quadratic_text_comparisons(spark, monkeypatch):
    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    original_confirm = near_dedup._confirm
    pair_counts = []
    rng = random.Random(2)
    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    rows = [
        (n, make_near_duplicate(rng, generate_text("template", 150), (n + 3) % 6))
        for n in range(600)
    ]
    actual = verify_and_collect_results(
        mark_near_duplicates(create_documents_df(spark, rows)), *RESULT_COLUMNS
    )
    assert to_multiset(actual) == to_multiset(brute_force_near_dedup(rows, 5))
    assert sum(pair_counts) < 10 * len(rows)


def test_parity_bitmaps_of_any_length_lower_bound_symmetric_difference(spark):
    def make_range_text(start, end):
        return " ".join(map(str, range(start, end)))

    def compute_bitmaps(texts):
        return minhash.parity_bitmaps(minhash.shingle_sets(pa.array(texts), 1))

    sizes = [(100, 100), (120, 140), (140, 120), (20, 200)]
    left_texts = [make_range_text(0, a) for a, _ in sizes]
    right_texts = [make_range_text(5, b + 5) for _, b in sizes]
    bitmaps_df = spark.createDataFrame(
        pa.table(
            {"one": compute_bitmaps(left_texts), "other": compute_bitmaps(right_texts)}
        )
    )
    actual = bitmaps_df.select(
        near_dedup._min_symmetric_difference(bitmaps_df.one, bitmaps_df.other)
    ).collect()
    for (lower_bound,), min_expected, exact_difference in zip(
        actual, (8, 24, 16, 0), (10, 30, 20, 190)
    ):
        assert min_expected <= lower_bound <= exact_difference


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(3, 60, 0.01, 3)]
)
def test_lsh_banding_and_pruning_stay_within_miss_probability(similarity):
    threshold = similarity.percent / 100
    match_prob = threshold + (1 - threshold) / 256
    num_hashes = similarity.batches * minhash.HASHES_PER_BATCH
    miss_prob = (1 - threshold**similarity.band_hashes) ** (
        num_hashes // similarity.band_hashes
    )
    for n in range(minhash.HASHES_PER_BATCH, num_hashes + 1, minhash.HASHES_PER_BATCH):
        pruned_match_counts = range(similarity.min_matches(n))
        miss_prob += sum(
            math.comb(n, m) * match_prob**m * (1 - match_prob) ** (n - m)
            for m in pruned_match_counts
        )
    assert similarity.miss_probability / 20 < miss_prob <= similarity.miss_probability


def test_lsh_retains_pairs_at_threshold_and_prunes_dissimilar_pairs(spark):
    def compute_signatures(start, end):
        texts = [
            " ".join(f"{pair_id}-{n}" for n in range(start, end))
            for pair_id in range(500)
        ]
        return minhash.signatures(
            minhash.shingle_sets(pa.array(texts), 1), similarity.batches
        )

    similarity, (base_col, near_col, far_col) = SimilarityConfig(), map(
        col, ("one", "near", "far")
    )
    table = pa.table(
        {
            "one": compute_signatures(0, 90),
            "near": compute_signatures(10, 100),
            "far": compute_signatures(35, 125),
        }
    )
    shares_bucket = arrays_overlap(
        similarity.buckets(base_col), similarity.buckets(near_col)
    )
    checks = (
        shares_bucket,
        similarity.survives(base_col, near_col),
        similarity.survives(base_col, far_col),
    )
    assert to_multiset(spark.createDataFrame(table).select(*checks)) == {
        (True, True, False): 500
    }


def test_shuffled_chain_and_star_graphs_form_two_components(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(100, 301)),
        (100, 300),
    ]
    result_df = connected_components(
        create_df(spark, "left bigint, right bigint", edges)
    )
    expected = [
        (node, 0 if node < 100 else 100) for node in (*range(1, 40), *range(101, 301))
    ]
    assert to_multiset(result_df) == to_multiset(expected)
