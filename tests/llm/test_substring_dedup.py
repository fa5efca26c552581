"""Test anchor-and-extend substring deduplication against a brute-force n-gram index."""

import random

import pytest

from rowyard.llm import substring_dedup
from rowyard.llm.substring_dedup import drop_repeated_passages, find_repeats
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    verify_and_collect_results,
    split_words,
)
from tests.support import to_multiset


def brute_force_substring_dedup(rows, width):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(
            split_words(text) if doc_id is not None else []
        ):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        doc_ngrams = enumerate_ngrams(words if doc_id is not None else [])
        starts = [i for i, ngram in doc_ngrams if min_doc_ids[ngram] < doc_id]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        kept_words = (
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, text, len(words), len(removed_positions), " ".join(kept_words)


@pytest.mark.parametrize(
    ("width", "alphabet", "passes"), [(13, "ab", 3), (4, "abcdefgA", 1)]
)
def test_dedup_matches_brute_force_on_highly_repetitive_texts(
    spark, as_on_large_data, monkeypatch, width, alphabet, passes
):
    monkeypatch.setattr(substring_dedup, "_WORDS_PER_REQUEST", 500)
    rng = random.Random(width)
    passage = generate_text("passage", 60)
    texts = [
        rng.choice(" \n").join(rng.choices(alphabet, k=rng.randrange(40)))
        for _ in range(200)
    ]
    texts += [f"{generate_text(offset, offset)} {passage}" for offset in range(9)]
    texts += [
        "z " * 300,
        "z " * width,
        "z " * (width - 1),
        (generate_text("twice", 20) + " ") * 2,
    ]
    rows = [
        *enumerate(texts),
        *((7, text) for text in texts[100:103]),
        *make_edge_case_documents(),
    ]
    deduplicated_df = drop_repeated_passages(
        create_documents_df(spark, rows), width, passes
    )
    results = verify_and_collect_results(
        deduplicated_df, "n_words", "n_removed", "kept_text", also_added=["removed"]
    )
    assert to_multiset(results) == to_multiset(brute_force_substring_dedup(rows, width))


def test_find_repeats_returns_maximal_span_and_its_source(spark):
    passage = generate_text("passage", 55)
    rows = [(1, f"a b c {passage} d"), (2, f"e f g h i j k l m {passage} n o")]
    repeats_df = find_repeats(create_documents_df(spark, rows), passes=1).drop(
        "text_key"
    )
    assert to_multiset(repeats_df) == {(2, 9, 64, 1, 3): 1}


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_repeated_passages(create_documents_df(spark, []), passes=1).collect() == []
    )
