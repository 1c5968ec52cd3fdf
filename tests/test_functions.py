import math
from datetime import date, datetime, timedelta
from statistics import mean, stdev

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from crosstally.functions import dates, numbers, recoding, statistics
from crosstally.functions.sql_text import sql_list, sql_literal, sql_name
from crosstally.runtime.workspace import constant_table
from tests.awkward import EDGE_CASE_STRINGS, TIMES
from tests.support import assert_rows, rows


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate the expression on a column ``x`` holding the given values and return the results."""
    df = constant_table(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in rows(df.select(expression))]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(), max_size=20))
def test_string_literals_round_trip(spark, texts):
    texts += EDGE_CASE_STRINGS
    assert spark.range(1).selectExpr(f"array({sql_list(texts)})").first()[0] == texts


def test_non_string_literals_and_identifiers_round_trip(spark):
    values = [None, True, -7, 2**40, 0.1 + 0.2, np.float64(-1e-300), math.inf]
    df = (
        spark.range(1)
        .toDF("a.b` c")
        .selectExpr(sql_name("a.b` c"), *map(sql_literal, values))
    )
    assert list(df.first()) == [0, *values]
    with pytest.raises(TypeError):
        sql_literal(date(2020, 1, 1))


@pytest.mark.parametrize("padding", [0, 20])
def test_recode_matches_exactly_in_short_and_long_mappings(spark, padding):
    mapping = {"Yes": 1} | {f"other {i}": 5 for i in range(padding)}
    values = ["Yes", "yes", " Yes", None]
    assert evaluate_expression(spark, recoding.recode("x", mapping), values) == [
        1,
        None,
        None,
        None,
    ]
    assert evaluate_expression(
        spark, recoding.recode("x", mapping, default=0), values
    ) == [1, 0, 0, 0]


def test_membership_functions_handle_null_and_empty_lists(spark):
    values = ["a", "b", None]
    assert evaluate_expression(spark, recoding.is_one_of("x", []), values) == [
        False,
        False,
        None,
    ]
    assert evaluate_expression(spark, recoding.null_unless_in("x", ["a"]), values) == [
        "a",
        None,
        None,
    ]
    assert evaluate_expression(spark, recoding.null_if_in("x", ["a"]), values) == [
        None,
        "b",
        None,
    ]
    assert evaluate_expression(spark, recoding.null_if_in("x", []), values) == values


def test_try_parse_form_timestamp_returns_null_for_invalid_input(spark):
    expected = [datetime.strptime(text, "%m/%d/%Y %H:%M") for text in TIMES[:7]]
    assert evaluate_expression(
        spark, dates.try_parse_form_timestamp("x"), TIMES
    ) == expected + [None] * len(TIMES[7:])


def test_try_parse_form_timestamp_supports_min_and_max_years(spark):
    actual = evaluate_expression(
        spark,
        dates.try_parse_form_timestamp("x"),
        ["1/1/0001 0:00", "12/31/9999 23:59"],
    )
    assert actual == [datetime(1, 1, 1), datetime(9999, 12, 31, 23, 59)]


def test_parse_timestamp_raises_on_invalid_input(spark):
    parsed = dates.parse_timestamp("x", "yyyy-MM-dd HH:mm")
    actual = evaluate_expression(spark, parsed, ["2023-03-12 02:30", None])
    assert actual == [datetime(2023, 3, 12, 2, 30), None]
    with pytest.raises(PySparkException, match="junk"):
        constant_table(spark, [("junk",)], "x string").select(parsed).collect()


def test_weekdays_and_seasons(spark):
    days = [
        datetime(2023, 1, 1, 23, 59) + timedelta(days=offset) for offset in range(7)
    ]
    actual = evaluate_expression(
        spark, dates.day_name("x"), [*days, None], "timestamp_ntz"
    )
    assert actual == ["Sunday", *dates.WEEKDAYS[:6], None]
    seasons = evaluate_expression(
        spark, dates.season(col("x")), [*range(1, 13), None], "int"
    )
    assert "".join(name[:2] for name in seasons) == "WiWiSpSpSpSuSuSuAuAuAuWiWi"


def test_half_even_and_half_up_rounding_differ_on_ties(spark):
    percentages = [1 / 32 * 100, 23 / 4000 * 100, None]
    x = col("x")
    assert evaluate_expression(
        spark, numbers.round_half_even(x, 2), percentages, "double"
    ) == [3.12, 0.57, None]
    assert evaluate_expression(
        spark, numbers.round_half_up(x, 2), percentages, "double"
    ) == [3.13, 0.58, None]


@pytest.mark.parametrize("decimals", [0, 1, 2, 3, 4])
def test_format_label_matches_python_rounding(spark, decimals):
    values = [
        count / total * 100
        for total in (16, 400, 2000, 4000)
        for count in range(total + 1)
    ]
    values += [5 * 10.0**-power for power in range(1, 8)] + [1234567.25, 1e-30]
    actual = evaluate_expression(
        spark, numbers.format_label(col("x"), decimals), values, "double"
    )
    assert actual == [f"{value:.{decimals}f}" for value in values]


def test_positive_only_label_is_null_for_zero_and_null(spark):
    label = numbers.format_label(col("x"), 1, "share: ", "%", positive_only=True)
    assert evaluate_expression(spark, label, [12.34, 0.0, None], "double") == [
        "share: 12.3%",
        None,
        None,
    ]


def test_chi_square_tail_matches_closed_forms_at_extreme_values(spark):
    points = [0.0, 1e-12, 0.5, 3.84, 50.0, 1300.0]
    closed_forms = {
        1: lambda x: math.erfc(math.sqrt(x / 2)),
        2: lambda x: math.exp(-x / 2),
    }
    for dof, survival_fn in closed_forms.items():
        p_value = statistics.chi_square_tail(col("x"), lit(dof))
        actual = evaluate_expression(
            spark, p_value, [*points, 1400.0, 1e13, None], "double"
        )
        assert actual[:-3] == pytest.approx(
            [survival_fn(x) for x in points], rel=1e-11, abs=0
        )
        assert actual[-3:] == [0.0, 0.0, None]


def test_yates_chi_square(spark):
    tables = [
        (10, 20, 30, 15),
        (5, 5, 5, 6),
        (5, 0, 0, 5),
        (3, 4, 0, 0),
        (10**12, 0, 0, 10**12),
    ]
    cells_df = constant_table(spark, tables, "a bigint, b bigint, c bigint, d bigint")
    result_df = cells_df.select(statistics.yates_chi_square(*map(col, "abcd")))
    assert_rows(
        result_df, [(6.752232,), (0.0,), (6.4,), (0.0,), (2e12,)], tolerance=1e-6
    )


def test_statistics_from_moments_match_sample_statistics(spark):
    codes = [1, 3, 3, 2, 3]
    df = constant_table(spark, [(code,) for code in [*codes, None]], "x int")
    moments_df = df.agg(*statistics.code_moments(col("x")))
    expected = (mean(codes), stdev(codes), stdev(codes) / math.sqrt(5))
    assert_rows(
        moments_df.select(*statistics.statistics_from_moments().values()), [expected]
    )


def test_std_from_moments_is_numerically_stable_for_large_counts(spark):
    n = 10**12
    moments = [(n, 3 * n - 1, 9 * n - 5), (1, 2, 4), (0, 0, 0)]
    moments_df = constant_table(
        spark, moments, "n bigint, code_sum bigint, square_sum bigint"
    )
    actual = rows(moments_df.select(statistics.statistics_from_moments()["std"]))
    assert actual == [(pytest.approx(1e-6, rel=1e-12),), (None,), (None,)]
