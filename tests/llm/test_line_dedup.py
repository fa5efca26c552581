"""Tests for line deduplication (against a brute-force reference) and the underlying line index."""

import random
from collections import defaultdict

import pytest

from rowyard.llm.line_dedup import drop_common_lines
from rowyard.llm.line_index import LineIndex
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    verify_and_collect_results,
)
from tests.support import to_multiset, create_df, get_physical_plan


def brute_force_line_dedup(rows, min_documents):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id in (None, canonical_doc_ids.get(normalize(line), doc_id))
        ]
        yield doc_id, text, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.mark.parametrize(("batches", "min_documents"), [(1, 2), (5, 3)])
def test_matches_brute_force_regardless_of_batch_count(
    spark, as_on_large_data, batches, min_documents
):
    rng = random.Random(batches)
    base_lines = [
        "",
        "😀" * 19,
        "😀" * 20,
        "É" * 20,
        "é" * 20,
        *(generate_text(n, 5) for n in range(60)),
    ]

    def random_line():
        line = rng.choice(base_lines)
        return rng.choice(
            [line, line, line.title(), f" \t{line}\r\x0b\x0c", f"\u00a0{line}"]
        )

    rows = [
        (n, "\n".join(random_line() for _ in range(rng.randrange(9))))
        for n in range(-20, 40)
    ]
    rows += [
        *make_edge_case_documents(),
        (50, "\n".join([base_lines[-1]] * 20_000)),
        *((n, base_lines[-1]) for n in (51, 52)),
    ]
    result_df = drop_common_lines(
        create_documents_df(spark, rows), 20, min_documents, batches
    )
    actual = verify_and_collect_results(result_df, "n_lines", "n_dropped", "kept_text")
    assert to_multiset(actual) == to_multiset(
        brute_force_line_dedup(rows, min_documents)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(create_documents_df(spark, [])).collect() == []


def test_index_reopens_compacts_and_joins_without_shuffling_runs(spark, tmp_path):
    def create_batch_df(batch_id):
        lines = [
            (b"in all", batch_id),
            (bytes([batch_id]), batch_id),
            (bytes([batch_id]), -1),
        ]
        return create_df(spark, "line_hash binary, doc_id bigint", lines)

    for batch_id in (0, 1, 2, 1):
        index = LineIndex(spark, str(tmp_path / "it's here"), runs_per_level=2)
        expected_duplicates = [(bytes([batch_id]), -1)] + [(b"in all", batch_id)] * (
            batch_id > 0
        )
        assert to_multiset(
            index.add(batch_id, create_batch_df(batch_id))
        ) == to_multiset(expected_duplicates)
    assert (index.batches, [len(level) for level in index.levels]) == (3, [1, 1])
    with pytest.raises(ValueError):
        index.add(4, create_batch_df(4))

    with index.unseen(create_batch_df(3)) as unseen_df:
        plan = get_physical_plan(unseen_df)
        assert unseen_df.count() == 2
    assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (2, 1)
    assert not [
        table for table in spark.catalog.listTables() if "line_run" in table.name
    ]
