"""Test source mixing against hand-computed targets and systematic sampling guarantees."""

from collections import Counter, defaultdict

import pytest

from crosstally.llm.mixing import plan_mix, repeat_rows
from crosstally.runtime.workspace import constant_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    collect_sorted_by_id,
    make_edge_case_documents,
)


def test_sources_reach_capped_targets_regardless_of_partitioning(spark, settings):
    sizes = {
        "Z": [10] * 10,
        "a": range(200),
        "é": range(300),
        None: [1, 99_999],
        "b": [0],
    }
    rows = [
        ("w " * size, source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    docs_df = constant_table(
        spark, [(n, *row) for n, row in enumerate(rows)], DOCUMENT_SCHEMA
    )
    plan = collect_sorted_by_id(plan_mix(docs_df, (5, 2, 1), total_share=1.1))
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        collect_sorted_by_id(
            plan_mix(docs_df.repartition(5), (5, 2, 1), total_share=1.1)
        )
        == plan
    )

    # Sources Z, a, b, é and null get weights 5, 2, 1, 5 and 2. All but null hit the 2x size cap.
    targets = {
        "Z": 200,
        "a": 40_000 - 200,
        "b": 0,
        "é": 89_700,
        None: 1.1 * 164_850 - 129_700,
    }
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(targets)
    assert all(row["copies"] == 2 for row in plan if row["source"] in ("Z", "a", "é"))


def test_rounding_error_is_under_one_copy_per_document_and_source(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(n, "w " * (n % 50), "abc"[n % 3]) for n in range(900)]
    by_source = defaultdict(list)
    for row in collect_sorted_by_id(
        plan_mix(constant_table(spark, rows, DOCUMENT_SCHEMA), {"a": 4, "b": 1}, 0.6)
    ):
        by_source[row["source"]].append(row)
    for source, rate in {"a": 1.44, "b": 0.36, "c": 0}.items():
        source_rows = by_source[source]
        assert all(abs(row["copies"] - rate) < 1 for row in source_rows)
        assert abs(sum(row["copies"] for row in source_rows) - 300 * rate) < 1
        assert (
            abs(
                sum(row["copies"] * row["size"] for row in source_rows)
                - source_rows[0]["target"]
            )
            < 50
        )


def test_small_documents_offset_rounding_error_of_large_documents(spark):
    sizes = [2000, 900, 400, *range(20, 120)]
    rows = [("w " * size, str(source)) for source in range(30) for size in sizes]
    docs_df = constant_table(
        spark, [(n, *row) for n, row in enumerate(rows)], DOCUMENT_SCHEMA
    )
    plan = collect_sorted_by_id(plan_mix(docs_df, [1], total_share=1.5))
    words_by_source = Counter()
    for row in plan:
        words_by_source[row["source"]] += row["copies"] * row["size"]
    assert all(
        abs(num_words - 1.5 * sum(sizes)) < 120
        for num_words in words_by_source.values()
    )
    assert {row["copies"] for row in plan} == {1, 2}
    assert 38 <= sum(row["copies"] for row in plan if row["size"] == 2000) <= 52


def test_edge_case_rows_are_sampled_like_regular_documents(spark):
    plan_df = plan_mix(
        make_edge_case_documents(spark, "size", "weight"), [1], total_share=2
    )
    result = collect_sorted_by_id(repeat_rows(plan_df))
    assert [row["doc_id"] for row in result] == [1] * 6 + [2, 2, 3, 3] + [None] * 4
    assert {row["source"]: row["source_size"] for row in result} == {
        "a": 160,
        "b": 80,
        None: 80,
    }


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(make_documents(spark, []), [1]).count() == 0


@pytest.mark.parametrize("weights", [[], [1, -1]])
def test_invalid_weights_raise_value_error(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        plan_mix(make_documents(spark, []), weights)
