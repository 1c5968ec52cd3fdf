"""Tests for profiling, summary statistics, pivots and row ordering."""

import random

import pytest

from crosstally.operators import ordering, profiling, reshaping, summaries
from crosstally.plans.profiling.queries import earliest_responses
from crosstally.plans.tabulation.queries import pivot_observed_categories
from crosstally.runtime.workspace import constant_table
from tests.support import assert_rows, connect_duckdb, make_response, rows, table

PAIR_SCHEMA = "key string, answer string"


def test_describe_categorical_ignores_nulls_and_breaks_ties_by_lowest_value(spark):
    df = constant_table(
        spark, [(None, a) for a in ["Yes", "No"] * 2 + [None] * 3], PAIR_SCHEMA
    )
    summary_df = profiling.describe_categorical(df, df.columns)
    assert_rows(summary_df, [("key", 0, 0, None, None), ("answer", 4, 2, "No", 2)])


def test_schema_profile_supports_row_weights(spark):
    df = constant_table(spark, [("x", 3), (None, 2)], "a string, copies bigint")
    assert_rows(
        profiling.schema_profile(df, weight="copies"), [("a", 1, "string", 5, 3, 2)]
    )


def test_single_nonconforming_value_changes_inferred_type(spark):
    timestamp = "2020-08-07 01:29:00"
    cases = [
        (["1", "-2", None], "integer"),
        (["1", "123456789012345678901234567890", ""], "integer"),
        (["1", "2.5", "1e3"], "decimal"),
        ([timestamp, timestamp + ".25", None], "timestamp"),
        ([timestamp, timestamp, "2020-08-07"], "text"),
        ([timestamp, timestamp, "2020-02-30 01:29:00"], "text"),
        ([timestamp, "1", "1"], "text"),
        (["1", "2", "3\n"], "text"),
        (["1", "2.5", "NaN"], "text"),
        (["true", "false", None], "text"),
        ([None, "", None], "text"),
    ]
    schema = ", ".join(f"c{index} string" for index in range(len(cases)))
    df = constant_table(
        spark, zip(*(values for values, _ in cases)), schema
    ).repartition(3)
    types_df = (
        profiling.infer_column_types(df)
        .orderBy("ordinal")
        .select("kind", "filled_count")
    )
    assert rows(types_df) == [
        (dtype, sum(map(bool, values))) for values, dtype in cases
    ]


def test_standard_error_differs_from_sem_by_group_count(spark):
    records = [(group, value) for group in (1, 2, 3, 4) for value in (0, 0, 1, 1, None)]
    df = constant_table(spark, [*records, (5, 1), (None, 1)], "key int, x int")
    stats_df = summaries.group_stats(df, ["key"], ["x"], ["n", "mean", "std", "sem"])
    expected = [(group, 4, 0.5, 0.577350, 0.288675, 0.258199) for group in (1, 2, 3, 4)]
    expected.append((5, 1, 1.0, None, None, None))
    assert_rows(
        summaries.add_sem_by_group_count(stats_df, ["x"]), expected, tolerance=1e-6
    )


def test_pivot_counts_respects_fill_value_and_null_key_options(spark):
    df = constant_table(
        spark, [("a", "No"), ("a", "No"), ("b", "?"), (None, "Yes")], PAIR_SCHEMA
    )
    aliases = {"No": "no", "Yes": "yes"}
    assert_rows(reshaping.pivot_counts(df, ["key"], "answer", aliases), [("a", 2, 0)])
    sparse_df = reshaping.pivot_counts(
        df, ["key"], "answer", aliases, absent=None, keep_null_keys=True
    )
    totals = [
        reshaping.row_total(["no", "yes"], skip_nulls) for skip_nulls in (True, False)
    ]
    assert_rows(
        sparse_df.select("*", *totals),
        [("a", 2, None, 2, None), (None, None, 1, 1, None)],
    )
    percentages_df = reshaping.row_percentages(sparse_df, ["no", "yes"]).filter(
        "key = 'a'"
    )
    assert_rows(
        reshaping.melt(percentages_df, ["key"], "answer", "pct"),
        [("a", "no", 100.0), ("a", "yes", None)],
    )


def test_pivot_observed_resolves_column_name_collisions(spark):
    records = [
        ("a", answer) for answer in ["No", "no", "no", "KEY", "", "St. Ives"]
    ] + [("b", "No")]
    pivot_df = reshaping.pivot_observed(
        constant_table(spark, records, PAIR_SCHEMA), ["key"], "answer", None
    )
    complete_df = reshaping.complete_columns(pivot_df, ["No", "Maybe"])
    assert complete_df.columns == [
        "key",
        "_2",
        "KEY_2",
        "No",
        "St. Ives",
        "no_2",
        "Maybe",
    ]
    assert_rows(
        complete_df, [("a", 1, 1, 1, 1, 2, 0), ("b", None, None, 1, None, None, 0)]
    )


def test_pivot_observed_rejects_too_many_categories(spark, settings):
    settings({"spark.sql.pivotMaxValues": 1})
    df = constant_table(spark, [("a", "No"), ("a", "Yes")], PAIR_SCHEMA)
    with pytest.raises(ValueError, match="over 1 categories"):
        reshaping.pivot_observed(df, ["key"], "answer")


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
def test_pivot_observed_categories_counts_every_pair(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = "SELECT occupation, country FROM coded_responses WHERE occupation || country IS NOT NULL"
    pairs = connect_duckdb(data_dir).sql(sql).fetchall()
    countries = sorted({country for _, country in pairs})
    expected = [
        (occupation, *(pairs.count((occupation, country)) for country in countries))
        for occupation in dict(pairs)
    ]
    assert_rows(pivot_observed_categories(spark, data_dir), expected)


def test_reindex_rows_null_fills_missing_and_drops_unlisted_categories(spark):
    df = constant_table(spark, [("b", "x"), ("z", "y")], PAIR_SCHEMA)
    assert_rows(
        ordering.reindex_rows(df, "key", ["b", "a"]), [(1, "b", "x"), (2, "a", None)]
    )


def test_sorting_by_measure_and_by_category(spark):
    records = [("d", None), ("c", 1.0), ("b", 2.0), ("a", 1.0)]
    df = constant_table(spark, records, "key string, mean double")

    def collect_keys(sorted_df):
        return "".join(key for key, _ in sorted_df.collect())

    assert collect_keys(ordering.sort_by_measure(df, "mean", ["key"])) == "bacd"
    assert collect_keys(ordering.sort_by_category(df, "key", ["c", "b"])) == "cbad"
    assert collect_keys(ordering.sort_by_category(df, "key")) == "abcd"


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(1)
    records = [(rng.choice([0, 0, rng.randrange(50)]), key) for key in range(2000)]
    df = constant_table(spark, records, "score int, key int").repartition(5)
    expected = [
        (row_number, *row) for row_number, row in enumerate(sorted(records), start=1)
    ]
    assert_rows(ordering.number_rows(df, ["score", "key"]), expected)


def test_earliest_responses_sorts_unparseable_timestamps_last(spark):
    timestamps = ["soon", None, "10/1/2023 0:00", *["9/1/2023 0:00"] * 6]
    raw_df = table(
        spark, "responses", [make_response(submitted=ts) for ts in timestamps]
    )
    expected = list(
        enumerate(["9/1/2023 0:00", "10/1/2023 0:00", "soon", None], start=1)
    )
    assert_rows(earliest_responses(raw_df).select("place", "submitted"), expected)
    assert_rows(
        earliest_responses(raw_df, n=2).select("place", "submitted"), expected[:2]
    )
