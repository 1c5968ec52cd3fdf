"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crosstally.runtime.workspace import constant_table
from tests.support import collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names that operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = [
    "key",
    "id",
    "root",
    "bucket",
    "words",
    "place",
    "count",
    "_input_0",
    "a.`b`",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a string of synthetic words, deterministic for a given seed."""
    word_ids = random.Random(seed).choices(range(vocab_size), k=num_words)
    return " ".join(
        "".join("bakelimonu"[int(digit)] for digit in f"{n:04}") for n in word_ids
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return constant_table(
        spark, [(n, text, "web") for n, text in enumerate(texts)], DOCUMENT_SCHEMA
    )


def with_clashing_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CLASHING_COLUMNS, *extra_cols))
    )


def make_edge_case_documents(spark: SparkSession, *output_cols: str) -> DataFrame:
    """Build documents with null/duplicate ids, a duplicate row, null/empty text and clashing columns."""
    rows = [
        (1, random_text(1, 80), "a"),
        (1, random_text(1, 80), "a"),
        (1, random_text(2, 80), None),
        (None, random_text(2, 80), "b"),
        (None, None, None),
        (2, "", "a"),
        (3, " \n\t", "b"),
    ]
    return with_clashing_columns(
        constant_table(spark, rows, DOCUMENT_SCHEMA), *output_cols
    )


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list[dict]:
    """Collect rows sorted by id, nulls last, asserting that clashing columns are unchanged."""
    rows = collect_rows(df)
    assert all(
        row[name] == name for row in rows for name in CLASHING_COLUMNS if name in row
    )
    return sorted(rows, key=lambda row: (row[id_col] is None, row[id_col] or 0))


def connected_component_roots(
    num_nodes: int, edges: Sequence[tuple[int, int]]
) -> list[int]:
    roots = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = (
            [low if root == high else root for root in roots] if low != high else roots
        )
    return roots
