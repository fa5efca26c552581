"""Test PII detection against reference regexes, and disclosure risk against brute-force counts.

All addresses, numbers and names here are synthetic test data.
"""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import pytest

from rowyard.llm.corpus import read_documents
from rowyard.llm.sanitisation import DisclosurePolicy, find_personal_data, sanitise
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    verify_and_collect_results,
)
from tests.support import to_multiset, collect_records

REFERENCE_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(pii_type, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if pii_type == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if pii_type == "ip":
        return max(map(int, value.split("."))) <= 255
    return pii_type == "email" or 8 <= len(digits) <= 15


def find_pii_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, pattern in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(
            pattern, text if re.search("[0-9@]", text or "") else ""
        )
        if is_valid(pii_type, match[0])
    ]


def run_sanitisation(spark, rows, policy=DisclosurePolicy()):
    results = verify_and_collect_results(
        sanitise(create_documents_df(spark, rows), policy), "spans", "sanitised_text"
    )
    assert to_multiset(row[:2] for row in results) == to_multiset(rows)
    return {
        text: ([tuple(span.values()) for span in spans], sanitised_text)
        for _, text, spans, sanitised_text in results
    }


def test_pii_spans_match_reference_patterns_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        *"..@+- (😀\n_a0",
        "25",
        "256",
        "1.2.3",
        "a@b.c",
        "4111 1111",
        "-1111-1111",
        "+1 555",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(900)]
    texts += ["a@b.c_d@e.f", "0001.2.3.00255", "4111111111111111 0", "a@b.cd " * 5_000]
    expected_redactions = {
        "\ufeff😀 a@b.cd\ufeff, 1.2.3.4": "\ufeff😀 [EMAIL]\ufeff, [IP]",
        "call +1.22.33.144 now": "call [IP] now",
        "4111-1111-1111-1111": "[CARD]",
        None: "",
    }
    rows = [
        *enumerate([*texts, *expected_redactions]),
        *make_edge_case_documents(),
        *[(None, texts[-4]), (3, texts[-3])] * 2,
    ]
    results = run_sanitisation(spark, rows, DisclosurePolicy(min_documents=10_000))
    for text, (spans, _) in results.items():
        assert spans == find_pii_spans(text)
    assert {
        text: results[text][1] for text in expected_redactions
    } == expected_redactions
    assert set(REFERENCE_PII_PATTERNS) == {
        span[0] for text in texts[:900] for span in results[text][0]
    }


def test_long_repetitive_input_avoids_stack_overflow_and_quadratic_time(spark):
    size = 300_000
    expected = {
        "7" * size: [],
        "+" + "7 " * size: [],
        "a" * size + "@": [],
        "a@b" + ".c" * size: [("email", 0, 3 + 2 * size)],
    }
    results = run_sanitisation(spark, list(enumerate(expected)))
    assert [results[text][0] for text in expected] == list(expected.values())


def test_quasi_identifiers_are_sanitised_only_when_cooccurring_with_entity(spark):
    sensitive_texts = [
        f"Write to Quixley of Harbourview, no {n}: jq@mail.example" for n in range(4)
    ]
    benign_texts = [f"write to us of harvest, no {n}: mail example" for n in range(200)]
    text_without_entity = "Quixley alone"
    results = run_sanitisation(
        spark, list(enumerate([*sensitive_texts, *benign_texts, text_without_entity]))
    )
    expected_spans = [("email", 39, 54), ("generalised", 20, 31), ("removed", 9, 16)]
    assert results[sensitive_texts[0]] == (
        expected_spans,
        "Write to [REMOVED] of Har*, no 0: [EMAIL]",
    )
    assert all(
        results[text] == ([], text) for text in (*benign_texts, text_without_entity)
    )


@pytest.mark.parametrize("copies, other_holders", [(1, 0), (2, 0), (1, 3), (3, 0)])
def test_single_document_links_entity_to_nearby_terms(spark, copies, other_holders):
    suffix = " of us" * 12 + " zymurgy"
    sensitive_text = "Write to Quixley of Harbourview, no 0: jq@mail.example" + suffix
    benign_texts = [
        f"write to us of harvest, no {n % 10}: mail example" for n in range(200)
    ]
    texts = [
        *[sensitive_text] * copies,
        *["jq@mail.example"] * other_holders,
        *benign_texts,
    ]
    results = run_sanitisation(spark, list(enumerate(texts)))
    expected_suffix = suffix if copies < 3 else suffix.replace("zymurgy", "[REMOVED]")
    assert (
        results[sensitive_text][1]
        == "Write to [REMOVED] of Har*, no 0: [EMAIL]" + expected_suffix
    )
    assert all(results[text] == ([], text) for text in benign_texts)


def test_sanitised_terms_match_brute_force_on_sample(spark, sample_dir):
    texts = dict(read_documents(spark, sample_dir).select("doc_id", "text").collect())
    terms, entities, doc_counts, pair_counts, nearby_pairs = (
        {},
        {},
        Counter(),
        Counter(),
        set(),
    )
    for doc_id, text in texts.items():
        terms[doc_id] = [
            (match[0].lower(), *match.span()) for match in re.finditer(r"[^\W_]+", text)
        ]
        entities[doc_id] = set()
        for pii_type, start, end in find_pii_spans(text):
            value = text[start:end].lower()
            entity = pii_type, (
                re.sub("[^0-9]", "", value) if pii_type in ("card", "phone") else value
            )
            entities[doc_id].add(entity)
            window = range(start - 60, end + 61)
            nearby_pairs |= {
                (entity, term)
                for term, term_start, term_end in terms[doc_id]
                if term_start in window or term_end in window
            }
        distinct_terms = {term for term, _, _ in terms[doc_id]}
        doc_counts.update(distinct_terms | entities[doc_id])
        pair_counts.update(product(entities[doc_id], distinct_terms))

    def is_disclosure_risk(entity, term):
        information_content = math.log(len(texts) / doc_counts[entity])
        pmi = information_content + math.log(
            pair_counts[entity, term] / doc_counts[term]
        )
        return (
            pair_counts[entity, term] >= 3 or (entity, term) in nearby_pairs
        ) and pmi > 0.9 * information_content

    sanitised_spans = {
        (row["doc_id"], int(start), int(end))
        for row in collect_records(find_personal_data(spark, sample_dir))
        for start, end in re.findall(
            r"(?:generalised|removed):(\d+):(\d+)", row["spans"]
        )
    }
    assert sanitised_spans and sanitised_spans == {
        (doc_id, start, end)
        for doc_id in texts
        for term, start, end in terms[doc_id]
        if any(is_disclosure_risk(entity, term) for entity in entities[doc_id])
        and not any(
            pii_start <= start and end <= pii_end
            for _, pii_start, pii_end in find_pii_spans(texts[doc_id])
        )
    }


def test_sanitised_terms_match_brute_force_on_synthetic_data(spark, as_on_large_data):
    def generate_entities_and_terms(rng):
        person_ids = {int(rng.paretovariate(0.7)) % 40 for _ in range(rng.randrange(3))}
        correlated_terms = {
            f"t{person_id}" for person_id in person_ids if rng.random() < 0.8
        }
        return {f"p{person_id}@x.y" for person_id in person_ids}, correlated_terms | {
            f"t{rng.randrange(60)}",
            "all",
        }

    documents = [
        generate_entities_and_terms(random.Random(seed)) for seed in range(400)
    ]
    doc_counts = Counter(
        token for entities, terms in documents for token in entities | terms
    )
    pair_counts = Counter(pair for document in documents for pair in product(*document))

    def is_disclosure_risk(entity, term):
        information_content = math.log(len(documents) / doc_counts[entity])
        pmi = math.log(
            pair_counts[entity, term]
            * len(documents)
            / doc_counts[entity]
            / doc_counts[term]
        )
        # No proximity check is needed: in texts this short, every term is near every entity.
        return pmi > 0.8 * information_content

    texts = [" ".join(sorted(entities | terms)) for entities, terms in documents]
    results = run_sanitisation(
        spark, list(enumerate(texts)), DisclosurePolicy(max_share=0.8)
    )
    sanitised_terms = [
        {
            text[start:end]
            for span_type, start, end in results[text][0]
            if span_type != "email"
        }
        for text in texts
    ]
    assert sanitised_terms == [
        {
            term
            for term in terms
            if any(is_disclosure_risk(entity, term) for entity in entities)
        }
        for entities, terms in documents
    ]
    assert any(sanitised_terms)


def test_empty_input_returns_no_rows(spark):
    assert run_sanitisation(spark, []) == {}


def test_query_pii_spans_match_reference_patterns_on_sample(spark, sample_dir):
    texts = dict(read_documents(spark, sample_dir).select("doc_id", "text").collect())
    results = collect_records(find_personal_data(spark, sample_dir))
    assert sorted(row["doc_id"] for row in results) == sorted(texts)
    for row in results:
        spans = find_pii_spans(texts[row["doc_id"]])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert all(
            row[f"n_{pii_type}"] == serialised_spans.count(pii_type)
            for pii_type in REFERENCE_PII_PATTERNS
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialised_spans.encode()).hexdigest()
        )
        assert row["spans"].startswith(serialised_spans) and bool(row["spans"]) == bool(
            serialised_spans
        )
