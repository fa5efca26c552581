"""Test that each pipeline stage removes the expected content from the previous stage's output."""

import hashlib

import pyarrow.parquet as pq

import corpus_pipeline
from rowyard.llm.corpus import read_documents
from rowyard.llm.execution import materialise
from tests.llm.support import make_edge_case_documents, generate_text
from tests.llm.test_toxicity import generate_labelled_texts
from tests.support import create_arrow_table, to_multiset

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, n_chars bigint, kept string, doc string",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_input_tables(folder, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def to_full_document_rows(rows):
    return [
        (doc_id, text, None, len(text or "") or None, "as", "given")
        for doc_id, text in rows
    ]


def test_each_stage_returns_expected_rows_and_filters_preserve_schema(spark, tmp_path):
    examples = list(generate_labelled_texts(300))
    footer = generate_text("footer", 8)
    benchmark_text = generate_text("item", 40)
    clean = [row[:2] for row in examples if not row[2]] + make_edge_case_documents()[
        :-1
    ]
    clean += [
        (402, f"{generate_text(402, 30)}\n{footer}"),
        (410, generate_text("copied", 100)),
    ]
    without_footer = [(doc_id, generate_text(doc_id, 30)) for doc_id in (400, 401)]
    with_footer = [(doc_id, f"{text}\n{footer}") for doc_id, text in without_footer]
    duplicates = [(411, generate_text("copied", 98)), make_edge_case_documents()[-1]]
    contaminated = [(420, f"{generate_text(420, 30)} {benchmark_text}")]
    toxic = [
        *(row[:2] for row in examples if row[2]),
        (403, f"grubwit mudwump\n{footer}"),
    ]
    data_dir = write_input_tables(
        tmp_path,
        documents=to_full_document_rows(
            clean + with_footer + duplicates + contaminated + toxic
        ),
        labels=[row[::2] for row in examples],
        benchmark=[(1, benchmark_text), (2, None)],
    )

    docs_df = read_documents(spark, data_dir)
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    remaining_by_stage = [
        with_footer + duplicates + contaminated,
        without_footer + duplicates + contaminated,
        without_footer + contaminated,
        without_footer,
    ]
    for (name, stage), remaining in zip(filter_stages, remaining_by_stage, strict=True):
        schema = docs_df.schema
        docs_df = materialise(stage(spark, docs_df, data_dir))
        assert docs_df.schema == schema and to_multiset(docs_df) == to_multiset(
            to_full_document_rows(clean + remaining)
        ), name
    encoded_df = encode(spark, docs_df, data_dir).filter("n_tokens = size(ids)")
    assert to_multiset(encoded_df.select("doc_id", "decoded_sha256")) == to_multiset(
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in clean + without_footer
    )


def test_empty_tables_return_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_tables(tmp_path)).collect() == []
