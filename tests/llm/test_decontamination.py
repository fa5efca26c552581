"""Test that q-gram filtering finds exactly the same matches as a full edit-distance alignment."""

import random

import pytest

from rowyard.llm.corpus import read_benchmark, read_documents
from rowyard.llm.decontamination import find_benchmark_leaks, mark_contaminated
from rowyard.llm.kernels import qgrams
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    verify_and_collect_results,
)
from tests.support import to_multiset, create_df

ITEMS_SCHEMA = "item_id bigint, text string"


def min_edit_distance(passage, text):
    costs = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            gap_cost = min(prev_costs[j + 1], costs[-1]) + 1
            costs.append(min(prev_costs[j] + (passage_char != text_char), gap_cost))
    return min(costs)


def apply_random_edits(rng, text, num_edits, alphabet):
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        inserted, num_deleted = rng.choice(
            [("", 1), (rng.choice(alphabet), 0), (rng.choice(alphabet), 1)]
        )
        text = text[:position] + inserted + text[position + num_deleted :]
    return text


@pytest.mark.parametrize("alphabet", ["ab", "abcdé語"])
@pytest.mark.parametrize("hits_at_once", [500, 1 << 19])
def test_qgram_filter_and_banded_alignment_match_full_alignment(
    monkeypatch, alphabet, hits_at_once
):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)

    def random_text(length):
        return "".join(rng.choices(alphabet, k=length))

    passages = [random_text(length) for length in (16, 25, 40, 40)]
    variants = (
        apply_random_edits(rng, rng.choice(passages), rng.randrange(9), alphabet)
        for _ in range(120)
    )
    texts = [
        "",
        *(
            random_text(rng.choice([0, 9])) + variant + random_text(rng.choice([0, 9]))
            for variant in variants
        ),
    ]
    actual = {}
    for text_idx, passage_idx, start, end, edits in qgrams.PassageIndex(
        passages, 4, 0.125
    ).search(texts):
        assert (
            min_edit_distance(passages[passage_idx], texts[text_idx][start:end])
            <= edits
        )
        actual[text_idx, passage_idx] = min(
            edits, actual.get((text_idx, passage_idx), edits)
        )
    assert actual == {
        (text_idx, passage_idx): edits
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := min_edit_distance(passage, text)) <= len(passage) // 8
    }


@pytest.mark.parametrize("alphabet", ["ab", "abcdé語"])
@pytest.mark.parametrize("offsets_per_piece", [7, 256])
def test_sliding_window_search_matches_full_alignment(
    monkeypatch, alphabet, offsets_per_piece
):
    monkeypatch.setattr(qgrams, "_OFFSETS_PER_PIECE", offsets_per_piece)
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", 500)
    rng = random.Random(offsets_per_piece)
    # The benchmark item and the typos in its excerpts are synthetic test data.
    words = ["".join(rng.choices(alphabet, k=rng.randrange(1, 6))) for _ in range(16)]
    item = " ".join(words)
    texts = [
        qgrams.fold(
            apply_random_edits(
                rng, item[start : start + size], rng.randrange(5), alphabet
            )
        )
        for size in (13, 17, 24)
        for start in range(len(item) - size + 1)
    ]
    windows = [
        (" ".join(words[start : start + 4]), 0) for start in range(len(words) - 3)
    ]
    for size in (16, 24):
        windows += [
            (item[start : start + size], size // 8)
            for start in range(len(item) - size + 1)
        ]
    edits_by_text = [[] for _ in texts]
    for text_idx, _, _, _, edits in qgrams.PassageIndex(
        [item], 4, 0.125, (16, 24), 4
    ).search(texts):
        edits_by_text[text_idx].append(edits)
    for text, edits in zip(texts, edits_by_text):
        expected_edits = [
            distance
            for window, max_edits in windows
            if (distance := min_edit_distance(window, text)) <= max_edits
        ]
        assert min(edits, default=None) == min(expected_edits, default=None)
    assert any(edits_by_text) and not all(edits_by_text)


def test_detects_excerpts_at_any_item_offset(spark):
    # The benchmark item and the typos in its excerpts are synthetic test data.
    item = generate_text("item", 130)
    rng = random.Random(0)
    words = item.split()
    excerpts = [" ".join(words[start : start + 13]) for start in range(len(words) - 12)]
    for size, num_edits in ((100, 0), (100, 10), (75, 7)):
        starts = range(len(item) - size + 1)
        excerpts += [
            apply_random_edits(rng, item[start : start + size], num_edits, "xyz")
            for start in starts
        ]
    short_excerpts = [
        " ".join(words[start : start + 9]) for start in range(len(words) - 8)
    ]
    rows = [
        (n, f"{generate_text(n, 5)} {text} {generate_text(-n, 5)}")
        for n, text in enumerate(excerpts + short_excerpts)
    ]
    result_df = mark_contaminated(
        create_documents_df(spark, rows), create_df(spark, ITEMS_SCHEMA, [(1, item)])
    )
    contaminated_ids = {
        row.doc_id
        for row in result_df.filter("contaminated").select("doc_id").collect()
    }
    assert contaminated_ids == set(range(len(excerpts)))


@pytest.mark.parametrize("block_passages", [4, 1_000])
def test_detects_fuzzy_and_partial_matches_among_edge_case_documents(
    spark, block_passages
):
    long_item = generate_text("item", 50)
    short_item = generate_text("short", 9)
    null_id_item = generate_text("nameless", 20)
    items = [
        (1, long_item),
        (1, long_item),
        (2, short_item),
        (None, null_id_item),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    expected_matches = {
        (1, f"😀  {long_item}\n{generate_text(1, 9_000)}"): [1],
        (2, long_item.upper().replace(" ", ",\n ")): [1],
        (3, apply_random_edits(random.Random(0), long_item, 12, "xyz")): [1],
        (4, generate_text(4, 30) + long_item[70:220] + generate_text(5, 30)): [1],
        (None, f"{null_id_item}. {short_item}"): [None, 2],
        (1_004, "one"): [5],
    }
    rows = [
        *expected_matches,
        *expected_matches,
        (4, long_item[:60]),
        (6, " ".join(long_item.split()[::-1])),
        *make_edge_case_documents(),
    ]
    benchmark_df = create_df(spark, ITEMS_SCHEMA, items)
    result_df = mark_contaminated(
        create_documents_df(spark, rows), benchmark_df, block_passages=block_passages
    )
    actual = verify_and_collect_results(result_df, "contaminated", "quotes")
    assert to_multiset(
        (*row[:3], [quote["item_id"] for quote in row[3]]) for row in actual
    ) == to_multiset(
        (*row, row in expected_matches, expected_matches.get(row, [])) for row in rows
    )
    (quote,) = next(row[3] for row in actual if row[0] == 1)
    assert quote == {"item_id": 1, "start": 3, "end": 3 + len(long_item), "edits": 0}


def test_flags_exact_short_item_matches_on_word_boundaries_unless_common(spark):
    # These questions and texts are synthetic test data.
    items = [
        (1, "Who built Quixley?"),
        (None, "谁建了这座桥"),
        (3, "Thank you"),
        (4, "?!"),
    ]
    expected = {
        "😀 WHO built, Quixley": (True, [(1, 2, 20, 0)]),
        "请问谁建了这座桥呢": (True, [(None, 2, 8, 0)]),
        "thank you: who built Quixley": (True, [(1, 11, 28, 0), (3, 0, 9, 0)]),
        "who built Quixleyton": (False, []),
        "anywho built Quixley": (False, []),
        "who built Quixlay": (False, []),
        "?!": (False, []),
        **{
            f"Thank you, {generate_text(n, 5)}": (False, [(3, 0, 9, 0)])
            for n in range(10)
        },
    }
    rows = list(enumerate([*expected, *["😀 WHO built, Quixley"] * 20]))
    result_df = mark_contaminated(
        create_documents_df(spark, rows), create_df(spark, ITEMS_SCHEMA, items)
    )
    actual = verify_and_collect_results(result_df, "contaminated", "quotes")
    assert to_multiset(row[:2] for row in actual) == to_multiset(rows)
    for _, text, contaminated, quotes in actual:
        assert (contaminated, [tuple(quote.values()) for quote in quotes]) == expected[
            text
        ]


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    text = generate_text("item", 50)
    assert (
        mark_contaminated(
            create_documents_df(spark, []), create_df(spark, ITEMS_SCHEMA, [(1, text)])
        ).collect()
        == []
    )
    result_df = mark_contaminated(
        create_documents_df(spark, [(1, text)]), create_df(spark, ITEMS_SCHEMA, [])
    )
    assert verify_and_collect_results(result_df, "contaminated", "quotes") == [
        (1, text, False, [])
    ]


def test_sample_leak_counts_match_substring_search(spark, sample_dir):
    items = [row.text for row in read_benchmark(spark, sample_dir).collect()]
    documents = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    expected = (
        (doc_id, sum(item in text for item in items)) for doc_id, text in documents
    )
    assert to_multiset(
        find_benchmark_leaks(spark, sample_dir).select("doc_id", "n_items")
    ) == to_multiset(expected)
