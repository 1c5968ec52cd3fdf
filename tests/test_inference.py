import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosstally.operators import independence, pairs, stratification
from crosstally.plans.inference.queries import interaction_fit_by_country
from crosstally.runtime.workspace import constant_table
from tests.support import assert_rows, connect_duckdb, rows


def make_contingency_table(spark, counts):
    cells = [(i, j, n) for i, row in enumerate(counts) for j, n in enumerate(row) if n]
    return constant_table(spark, cells, "i int, j int, n bigint")


@pytest.mark.parametrize(
    ("counts", "correction", "expected"),
    [
        ([[10, 20], [30, 15]], True, (75, 1, 6.752232, 0.009363, 0.327327)),
        ([[10, 20], [30, 15]], False, (75, 1, 8.035714, 0.004586, 0.327327)),
        ([[5, 0], [0, 5]], True, (10, 1, 6.4, 0.011412, 1.0)),
        ([[2, 0, 0], [0, 1, 1]], True, (4, 2, 4.0, math.exp(-2), 1.0)),
        ([[2, 4, 6], [1, 2, 3]], True, (18, 2, 0.0, 1.0, 0.0)),
        ([[3, 4]], True, (7, 0, 0.0, 1.0, None)),
        ([], True, (0, 0, 0.0, 1.0, None)),
    ],
)
def test_chi_square_matches_hand_computed_values(spark, counts, correction, expected):
    result_df = independence.chi_square_test(
        make_contingency_table(spark, counts),
        "i",
        "j",
        range(3),
        weight="n",
        correction=correction,
    )
    assert_rows(result_df, [expected], tolerance=1e-6)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(*[st.integers(0, 40)] * 3), min_size=2, max_size=4))
def test_chi_square_is_invariant_under_transposition(spark, counts):
    cells_df = make_contingency_table(spark, counts)
    expected_df = independence.chi_square_test(cells_df, "i", "j", range(4), weight="n")
    assert_rows(
        independence.chi_square_test(cells_df, "j", "i", range(4), weight="n"),
        rows(expected_df),
    )


def test_correlations_are_bounded_and_null_for_constant_column(spark):
    df = constant_table(
        spark, [(1, 3, 1), (2, 2, 1), (3, 1, 1), (3, 1, 9)], "a int, b int, c int"
    )
    assert_rows(
        pairs.pair_correlations(df, dict.fromkeys("abc", (1, 2, 3))),
        [
            ("a", "b", 4, -1.0, -1.0),
            ("a", "c", 3, None, None),
            ("b", "c", 3, None, None),
        ],
    )


def proportional_fit(observed):
    """Fit all two-way margins by iterative proportional fitting.

    Return the deviance, p-value and odds ratio.
    """
    if not observed.all():
        return None, None, None
    fitted = np.ones_like(observed)
    for axis in [0, 1, 2] * 2000:
        fitted *= observed.sum(axis, keepdims=True) / fitted.sum(axis, keepdims=True)
    deviance = 2 * float((observed * np.log(observed / fitted)).sum())
    (d, c), (b, a) = fitted[0]
    return deviance, math.exp(-deviance / 2), float(a * d / (b * c))


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
def test_interaction_fit_matches_iterative_proportional_fitting(spark, request, data):
    data_dir = request.getfixturevalue(data)
    valid_rows_sql = """
        SELECT country, work_interest - 1, family_history, treatment FROM coded_responses
        WHERE country IS NOT NULL AND work_interest IN (1, 2, 3)
          AND family_history IN (0, 1) AND treatment IN (0, 1)
    """
    tables = {}
    for country, *cell in connect_duckdb(data_dir).sql(valid_rows_sql).fetchall():
        tables.setdefault(country, np.zeros((3, 2, 2)))[tuple(cell)] += 1
    expected = [
        (name, int(counts.sum()), *proportional_fit(counts))
        for name, counts in tables.items()
    ]
    assert_rows(interaction_fit_by_country(spark, data_dir), expected)


@pytest.mark.parametrize(
    "observed",
    [
        [[[300, 1], [2, 200]], [[1, 90], [70, 3]], [[5, 5], [5, 5]]],
        [[[4, 2], [2, 1]], [[8, 4], [4, 2]], [[1, 1], [1, 1]]],
    ],
)
def test_homogeneity_with_opposite_and_equal_odds_ratios(spark, observed):
    observed = np.array(observed, dtype=float)
    records = [cell for cell, n in np.ndenumerate(observed) for _ in range(int(n))]
    df = constant_table(spark, records, "level int, x int, y int")
    result_df = stratification.homogeneity_test(df, "x", "y", "level", range(3))
    assert_rows(result_df, [(len(records), *proportional_fit(observed))])
