"""Test the deduplication reports against DuckDB queries that compare every window or pair."""

import random

import duckdb
import pytest

from crosstally.catalog import load_equivalent_sql
from crosstally.llm import queries
from crosstally.sources.tables import read_table
from tests.llm.corpus import make_documents, random_text
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def patchwork_data(spark, tmp_path_factory):
    """Write documents concatenated from synthetic passages with lengths near the window sizes."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("patchwork")
    passages = [
        random_text(n_words, n_words) for n_words in (1, 2, 39, 40, 41, 49, 50, 51, 120)
    ]
    passages += ["é" * 100, "𝄞" * 51, "x" * 199, "Ab aB " * 40, "É é"]
    texts = [
        rng.choice(["", " ", "\n\t"]).join(rng.choices(passages, k=rng.randrange(6)))
        for _ in range(120)
    ]
    make_documents(spark, [None, " \v", *texts, *passages]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("data", ["medium_data", "patchwork_data"])
@pytest.mark.parametrize(
    "query",
    [queries.repeated_bytes, queries.repeated_passages, queries.near_duplicate_texts],
)
def test_report_matches_equivalent_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as connection:
        connection.register(
            "documents", read_table(spark, data_dir, "documents").toArrow()
        )
        assert_matches_sql(
            query(spark, data_dir), connection, load_equivalent_sql(query)
        )
