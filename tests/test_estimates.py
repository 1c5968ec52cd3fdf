"""Test sketches, samples and bootstrap confidence intervals against exact counts."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from crosstally.operators import sampling, sketches
from crosstally.plans.modelling.sampling import bootstrap_history_gap, stratified_sample
from crosstally.plans.profiling import estimates
from crosstally.questionnaire import MISSING_MARKERS, QUESTIONS
from crosstally.sources.tables import read_table
from tests.support import assert_rows, load, raw_responses, collect_rows, rows


def test_distinct_estimates_are_within_five_percent(spark, any_data):
    rows_by_country = defaultdict(list)
    for response in raw_responses(any_data):
        rows_by_country[response["country"]].append(response)
    actual = rows(estimates.approx_distinct_profile(spark, any_data))
    assert {country: n for country, n, *_ in actual} == {
        k: len(v) for k, v in rows_by_country.items()
    }
    for country, _, *estimated_counts in actual:
        distinct_values = [
            {tuple(response.values()) for response in rows_by_country[country]},
            {
                tuple(map(response.get, QUESTIONS))
                for response in rows_by_country[country]
            },
            {response["occupation"] for response in rows_by_country[country]} - {None},
        ]
        assert estimated_counts == pytest.approx(
            list(map(len, distinct_values)), rel=0.05, abs=2
        )


def test_distinct_estimates_ignore_duplicates_and_partitioning(spark):
    values_df = spark.range(1, 150_000, 1, 1).selectExpr(
        "INT(log2(id) * 2) AS key", "id"
    )

    def estimate_distinct(df):
        counts_df = sketches.approx_distinct_counts(df, ["key"], {"ids": col("id")})
        return counts_df.drop("row_count")

    assert_rows(
        estimate_distinct(values_df.union(values_df).repartition(70)),
        rows(estimate_distinct(values_df)),
    )


def test_finds_all_frequent_occupations(spark, any_data):
    exact_counts = Counter(row["occupation"] for row in load(any_data, "responses"))
    exact_counts = {
        name: n
        for name, n in exact_counts.items()
        if name not in (None, *MISSING_MARKERS)
    }
    total = sum(exact_counts.values())
    estimated_counts = dict(
        rows(estimates.approx_frequent_occupations(spark, any_data))
    )
    assert estimated_counts.keys() >= {
        name for name, n in exact_counts.items() if n >= total * 0.001
    }
    for name, n in estimated_counts.items():
        assert exact_counts[name] >= total * 0.0005 >= abs(n - exact_counts[name])


def test_finds_frequent_values_when_long_tail_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN 'in' WHEN id % 202 = 1 THEN 'out' ELSE STRING(id) END AS x"
    values_df = spark.range(0, 200_000, 1, 7).selectExpr(value_expr)
    assert dict(rows(sketches.approx_frequent_values(values_df, "x", 0.01))) == {
        "in": pytest.approx(2000, abs=500)
    }


def test_quantile_rank_error_is_within_one_percent(spark, any_data):
    timestamps_by_country = defaultdict(list)
    for row in load(any_data, "coded_responses"):
        if None not in (row["country"], row["submitted"]):
            timestamps_by_country[row["country"]].append(row["submitted"])
    actual = rows(estimates.approx_submission_quantiles(spark, any_data))
    assert len(actual) == len(timestamps_by_country)
    for country, n, earliest, *quartiles, latest in actual:
        timestamps = timestamps_by_country[country]
        assert (n, earliest, latest) == (
            len(timestamps),
            min(timestamps),
            max(timestamps),
        )
        for probability, value in zip([0.25, 0.5, 0.75], quartiles):
            assert value in timestamps
            assert sum(ts < value for ts in timestamps) <= (probability + 0.01) * n
            assert sum(ts <= value for ts in timestamps) >= (probability - 0.01) * n


def test_stratified_sample_is_representative_five_percent_per_country(spark, any_data):
    population = load(any_data, "coded_responses")
    sample = collect_rows(stratified_sample(spark, any_data))

    def count_by(responses, *columns):
        return Counter(tuple(row[name] for name in columns or row) for row in responses)

    stratum_sizes = count_by(population, "country")
    assert count_by(sample, "country") == {
        key: math.ceil(n / 20) for key, n in stratum_sizes.items()
    }
    assert count_by(sample) <= count_by(population)
    for column in ("season", *QUESTIONS):
        sample_counts = count_by(sample, column)
        for value, n in count_by(population, column).items():
            assert (
                abs(sample_counts[value] - len(sample) * n / len(population))
                <= 2.5 * len(sample) ** 0.5
            )


def test_stratified_sample_depends_only_on_content_and_seed(
    spark, awkward_data, request, monkeypatch
):
    coded_df = read_table(spark, awkward_data, "coded_responses")

    def draw_sample(df, seed):
        return Counter(
            rows(sampling.stratified_sample(df, ["country"], Fraction(1, 3), seed))
        )

    sample = draw_sample(coded_df, 1)
    assert (
        20 < max(sample.values()) < 50
    ), "about a third of the copies of the repeated row"
    assert draw_sample(coded_df, 2) != sample
    request.getfixturevalue("nothing_is_small")
    monkeypatch.setattr(sampling, "BLOCK_ROWS", 3)
    assert draw_sample(coded_df.repartition(5), 1) == sample


def test_bootstrap_intervals_match_normal_approximation(spark, any_data):
    crosstabs = defaultdict(Counter)
    for row in load(any_data, "coded_responses"):
        if row["country"] is not None and {row["family_history"], row["treatment"]} <= {
            0,
            1,
        }:
            crosstabs[row["country"]][row["family_history"], row["treatment"]] += 1
    actual = rows(bootstrap_history_gap(spark, any_data))
    assert len(actual) == sum(
        len({history for history, _ in crosstab}) == 2
        for crosstab in crosstabs.values()
    )
    for country, n_history, n_no_history, gap, ci_lower, ci_upper in actual:
        a, b, c, d = (
            crosstabs[country][cell] for cell in [(1, 1), (1, 0), (0, 1), (0, 0)]
        )
        assert (n_history, n_no_history) == (a + b, c + d)
        assert (
            gap == pytest.approx(a / n_history - c / n_no_history)
            and -1 <= ci_lower <= ci_upper <= 1
        )
        if min(a, b, c, d) >= 10:
            std_error = math.sqrt(a * b / n_history**3 + c * d / n_no_history**3)
            tolerance = 0.3 * std_error + 1 / n_history + 1 / n_no_history
            assert (ci_lower, ci_upper) == pytest.approx(
                (gap - 1.96 * std_error, gap + 1.96 * std_error), abs=tolerance
            )
    assert_rows(bootstrap_history_gap(spark, any_data), actual, tolerance=0)
