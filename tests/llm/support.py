"""Helpers for small synthetic corpora and the edge-case rows every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

Document = tuple[int | None, str | None]

WORDS = [
    "".join(letters) for letters in product("bdfgklmnprst", "aeiou", "lmnrs", "aeiouéß")
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "_salt a.b bucket count counts doc fingerprint hash ids item kept line n_words node part "
    "position row row_no score shard size spans start text_key value words"
).split()


def generate_text(seed: object, num_words: int) -> str:
    return " ".join(random.Random(str(seed)).choices(WORDS, k=num_words))


def make_edge_case_documents(first_id: int = 1_000) -> list[Document]:
    """Build null, empty, blank and very long texts, duplicate rows, and duplicate, null and extreme IDs."""
    texts = [
        None,
        "",
        None,
        " \t\r\n\x0b\x0c",
        "one",
        "Ünï 😀 \u00a0x\u2028y\0z",
        "x" * 100_000,
    ]
    duplicate_row = (first_id - 1, generate_text("repeated", 60))
    duplicate_id = first_id - 2
    return [
        *enumerate([*texts, generate_text("long", 30_000)], first_id),
        duplicate_row,
        duplicate_row,
        (duplicate_id, generate_text("one", 60)),
        (duplicate_id, generate_text("other", 60)),
        (None, duplicate_row[1]),
        (None, None),
        (-(2**63), generate_text("extreme", 60)),
        (2**63 - 1, generate_text("extreme", 60)),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a DataFrame of doc_id and text, plus a null lang and columns with conflicting names."""
    base_df = create_df(
        spark, "doc_id bigint, text string, lang string", rows
    ).coalesce(2)
    return base_df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def verify_and_collect_results(
    df: DataFrame, *result_cols: str, also_added: Sequence[str] = ()
) -> list[tuple]:
    """Assert that pass-through columns are preserved, then collect doc_id, text and ``result_cols``."""
    rows = df.toArrow().to_pylist()
    passthrough_cols = set(CONFLICTING_COLUMN_NAMES) - {*result_cols, *also_added}
    expected_cols = {
        "doc_id",
        "text",
        "lang",
        *passthrough_cols,
        *result_cols,
        *also_added,
    }
    assert sorted(df.columns) == sorted(expected_cols)
    assert all(row[name] == "extra" for row in rows for name in passthrough_cols)
    return [
        tuple(row[name] for name in ("doc_id", "text", *result_cols)) for row in rows
    ]


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]
