"""Compare queries with their DuckDB SQL equivalents on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from crosstally.catalog import QUERIES, load_equivalent_sql
from tests.support import assert_matches_sql, connect_duckdb

STATEMENTS = {
    name: sql for name, query in QUERIES.items() if (sql := load_equivalent_sql(query))
}


@pytest.fixture(scope="module", params=["small_data", "awkward_data", "empty_data"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since small jobs spend most of their time waiting."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    query_names = [
        case["name"] for case in cases if case.get("comparisons") == request.param
    ]

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), connect_duckdb(data_dir), STATEMENTS[name]
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "read_raw_csv",
        "validate_responses",
        "impute_mode_by_group",
        "append_new_exports",
        "merge_corrections",
        "publish_coded_table",
    ],
)
def test_query_matches_sql_without_broadcasts(
    spark, awkward_data, nothing_is_small, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_data),
        connect_duckdb(awkward_data),
        STATEMENTS[name],
    )
