"""Compare queries expressible in SQL against the reference SQL stored alongside their code."""

from importlib.resources import files

import duckdb
import pytest

from rowyard.llm.line_dedup import dedup_corpus_lines
from rowyard.llm.near_dedup import group_near_duplicates
from rowyard.llm.substring_dedup import dedup_corpus_passages
from tests.support import to_multiset

REFERENCE_SQL_FILES = {
    dedup_corpus_lines: "lines_after_dedup.sql",
    group_near_duplicates: "near_duplicate_groups.sql",
    dedup_corpus_passages: "words_after_dedup.sql",
}


@pytest.mark.parametrize("query", REFERENCE_SQL_FILES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    reference_sql = (
        files("rowyard.llm")
        .joinpath(REFERENCE_SQL_FILES[query])
        .read_text(encoding="utf-8")
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(reference_sql).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
