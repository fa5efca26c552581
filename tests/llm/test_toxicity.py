"""Test the toxicity classifier's held-out accuracy, gradients and per-language thresholds."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from rowyard.llm import toxicity
from rowyard.llm.corpus import read_labels
from rowyard.llm.kernels import convnet
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    verify_and_collect_results,
)
from tests.support import to_multiset, create_df, collect_records

LABELS_SCHEMA = "doc_id bigint, label int"
# Made-up insults used as test data.
TOXIC_WORDS = ("Grubwit", "SNARLOCK!", "(dröng)", "mudwump")


def generate_labelled_texts(count):
    rng = random.Random(0)
    for doc_id in range(count):
        words = generate_text(doc_id, rng.randrange(5, 120)).split()
        is_toxic = doc_id % 5 == 0
        for _ in range(2 * is_toxic):
            words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
        yield doc_id, " ".join(words), int(is_toxic)


def test_drops_toxic_documents_and_keeps_clean_and_edge_case_documents(spark):
    examples = list(generate_labelled_texts(600))
    long_toxic_text = f"{generate_text('long', 80_000)} grubwit, snarlock"
    clean = [*(row[:2] for row in examples if not row[2]), *make_edge_case_documents()]
    toxic = [
        *(row[:2] for row in examples if row[2]),
        (700, long_toxic_text),
        (None, "Dröng mudwump"),
    ]
    rows = clean + toxic
    labels = [row[::2] for row in examples[:400]]
    labels += [(0, 0), (1, None), (None, 1), (2, 7), (9_999, 1)]
    filtered_df = toxicity.drop_toxic(
        create_documents_df(spark, rows), create_df(spark, LABELS_SCHEMA, labels)
    )
    assert to_multiset(verify_and_collect_results(filtered_df)) == to_multiset(clean)


@pytest.mark.parametrize("labels", [[], [(1_004, 1)]])
def test_returns_constant_low_score_when_a_class_is_missing(spark, labels):
    docs_df = create_documents_df(spark, make_edge_case_documents())
    model = toxicity.train_classifier(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    assert {
        row[2]
        for row in verify_and_collect_results(
            toxicity.score_toxicity(docs_df, model), "score"
        )
    } == {0.01}


def test_empty_input_returns_no_rows(spark):
    assert (
        toxicity.drop_toxic(
            create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [(1, 1)])
        ).collect()
        == []
    )


def test_wide_filters_learn_toxic_phrase_of_individually_benign_words():
    phrases = ["go away", "away go", "go home stay away", "away"]
    texts = [
        f"{generate_text(n, 4)} {phrases[n % 4]} {generate_text(-n, 4)}"
        for n in range(1, 1_201)
    ]
    embedding_indices = convnet.embedding_rows(pa.array(texts))
    labels = np.arange(1, 1_201) % 4 == 0
    model = convnet.ConvNet(0.25)
    model.fit(embedding_indices[:1_000], labels[:1_000].astype(int), steps=600)
    assert (
        np.mean((model.score(embedding_indices[1_000:]) >= 0.3) == labels[1_000:])
        >= 0.95
    )


def test_gradients_match_finite_differences_and_chunking_preserves_scores(monkeypatch):
    encoded_texts = convnet.embedding_rows(
        pa.array([generate_text(n, 3 + 9 * n) for n in range(4)])
    )
    labels = np.array([0, 1, 1, 0])
    model = convnet.ConvNet(0.5)
    model.table = np.random.default_rng(0).normal(size=model.table.shape)
    model.filters = model.filters.astype(float)

    def estimate_gradient(weights, index):
        losses = []
        for delta in (1e-6, -2e-6, 1e-6):
            weights[index] += delta
            losses.append(
                -np.mean(np.log(np.abs(1 - labels - model.score(encoded_texts))))
            )
        return pytest.approx((losses[0] - losses[1]) / 2e-6, abs=1e-6)

    dense_grads, embedding_indices, embedding_grads = model.gradients(
        encoded_texts, labels
    )
    assert dense_grads[0][-1, 2, 1] == estimate_gradient(model.filters, (-1, 2, 1))
    for weights, grad in zip(
        (model.biases, model.outputs, model.intercept), dense_grads[1:]
    ):
        assert grad.flat[0] == estimate_gradient(weights.reshape(-1), 0)
    row_index = embedding_indices[0, 1, 0, 0, 0]
    assert embedding_grads[embedding_indices[0] == row_index][
        :, 1
    ].sum() == estimate_gradient(model.table, (row_index, 1))

    unchunked_scores = model.score(encoded_texts)
    monkeypatch.setattr(convnet, "_WORDS_AT_ONCE", 5)
    assert model.score(encoded_texts) == pytest.approx(unchunked_scores)
    assert [
        model.score([encoded_text])[0] for encoded_text in encoded_texts
    ] == pytest.approx(unchunked_scores)


def test_calibrates_per_language_thresholds_from_labels(spark, as_on_large_data):
    examples = [
        ("high", 0.605, 0),
        ("high", 0.9, 1),
        (None, 0.02, 0),
        (None, 0.125, 1),
    ] * 5
    examples += [("fine", 0.1, 0), ("fine", 0.9, 1), ("unlabelled", 0.3, None)]
    scored_df = create_df(
        spark,
        "doc_id bigint, lang string, score double, label int",
        [(doc_id, *example) for doc_id, example in enumerate(examples)],
    )
    result_df = toxicity.apply_toxicity_thresholds(
        scored_df, toxicity.calibrate_thresholds(scored_df, scored_df)
    )
    expected = {"high": 0.61, None: 0.12, "fine": 0.3, "unlabelled": 0.3}
    assert {
        row["lang"]: row["threshold"] for row in collect_records(result_df)
    } == expected
    assert all(
        row["rejected"] == (row["label"] != 0) for row in collect_records(result_df)
    )


def test_achieves_high_recall_and_specificity_on_held_out_sample(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = dict(read_labels(spark, data_dir, "toxic").collect())
    results = collect_records(toxicity.score_corpus_toxicity(spark, data_dir))
    for row in results:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    confusion_matrix = to_multiset(
        (labels.get(row["doc_id"]), row["predicted"])
        for row in results
        if row["held_out"]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 0] >= 0.98 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )
