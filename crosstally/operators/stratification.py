"""Stratified analysis of binary outcomes, covering confounding and effect modification."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    col,
    count,
    expr,
    forall,
    least,
    lit,
    log1p,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
)

from crosstally.functions.sql_text import Scalar, sql_literal, sql_name
from crosstally.functions.statistics import chi_square_tail
from crosstally.operators.cleaning import drop_null_keys, filter_on_scale
from crosstally.operators.lookups import lookup_join
from crosstally.operators.summaries import aggregate_columns
from crosstally.runtime.workspace import materialize

# Cells a, b, c and d of a 2x2 contingency table, as (exposure, outcome).
_FOURFOLD_CELLS = {"a": (1, 1), "b": (1, 0), "c": (0, 1), "d": (0, 0)}

# Enough iterations to narrow any log odds ratio interval to double precision.
_BISECTION_STEPS = 64


def fourfold_counts(exposure: str, outcome: str, condition: str = "true") -> Column:
    """Aggregate rows matching ``condition`` into the 2x2 cell counts of two binary columns."""
    cells = (
        f"count_if({condition} AND {sql_name(exposure)} = {x} AND {sql_name(outcome)} = {y}) AS {cell}"
        for cell, (x, y) in _FOURFOLD_CELLS.items()
    )
    return expr(f"struct({', '.join(cells)})")


def stratified_odds_ratios(
    df: DataFrame, exposures: Sequence[str], outcome: str, strata: Sequence[str]
) -> DataFrame:
    """Return the crude and stratum-adjusted odds ratios, one row per binary exposure.

    Uses the Mantel-Haenszel (1959) adjustment. A ratio is null if its denominator is zero.
    """
    tables_df = (
        drop_null_keys(df, strata)
        .groupBy(*strata)
        .agg(
            *(
                fourfold_counts(exposure, outcome).alias(exposure)
                for exposure in exposures
            )
        )
    )

    def build_aggregates(exposure: str) -> list[Column]:
        a, b, c, d = (f"{sql_name(exposure)}.{cell}" for cell in _FOURFOLD_CELLS)
        size = f"nullif({a} + {b} + {c} + {d}, 0)"
        crude = f"try_divide(DOUBLE(sum({a})) * sum({d}), DOUBLE(sum({b})) * sum({c}))"
        adjusted = f"try_divide(sum({a} / {size} * {d}), sum({b} / {size} * {c}))"
        return [
            expr(f"coalesce(sum({size}), 0) AS n"),
            expr(f"count({size}) AS strata"),
            expr(f"{crude} AS crude_ratio"),
            expr(f"{adjusted} AS adjusted_ratio"),
        ]

    return aggregate_columns(tables_df, [], exposures, build_aggregates, "exposure")


def standardized_rates(
    df: DataFrame, key: str, outcome: str, strata: Sequence[str]
) -> DataFrame:
    """Compare groups on a binary outcome using indirect standardization.

    ``expected`` is the number of cases a group would have at the overall rates of its strata, and
    ``ratio`` is ``observed / expected``. Nulls in stratum columns are treated as a category.
    """
    counts_df = materialize(
        filter_on_scale(drop_null_keys(df, [key]), {outcome: (0, 1)})
        .groupBy(key, *strata)
        .agg(count(outcome).alias("n"), F.sum(outcome).alias("observed")),
        "strata",
    )
    rates_df = counts_df.groupBy(*strata).agg(expr("sum(observed) / sum(n) AS rate"))
    return (
        lookup_join(counts_df, rates_df, strata, "inner")
        .groupBy(key)
        .agg(
            F.sum("n").alias("n"),
            F.sum("observed").alias("observed"),
            F.sum(col("n") * col("rate")).alias("expected"),
        )
        .withColumn("ratio", try_divide("observed", "expected"))
    )


def homogeneity_test(
    df: DataFrame,
    exposure: str,
    outcome: str,
    modifier: str,
    levels: Sequence[Scalar],
    by: Sequence[str] = (),
) -> DataFrame:
    """Test per group whether two binary columns have the same odds ratio at all modifier levels.

    Fits the log-linear model without a three-way interaction and returns ``n``, ``deviance``,
    ``p_value`` and ``common_odds_ratio``. The last three are null if any cell is empty.

    To preserve each level's marginal totals, its fitted cells must be ``a + s``, ``b - s``,
    ``c - s`` and ``d + s``. An odds ratio determines each level's shift ``s``, and the shifts sum
    to zero at the fitted ratio. Bisection runs within each group's row, avoiding an iterative job.
    """
    scales = {exposure: (0, 1), outcome: (0, 1), modifier: levels}
    counts = [
        fourfold_counts(
            exposure, outcome, f"{sql_name(modifier)} = {sql_literal(level)}"
        )
        for level in levels
    ]
    tables = col("tables").cast(
        "array<struct<a: double, b: double, c: double, d: double>>"
    )
    all_cells_positive = forall(tables, lambda t: least(t.a, t.b, t.c, t.d) > 0)
    grouped_df = (
        filter_on_scale(drop_null_keys(df, by), scales)
        .groupBy(*by)
        .agg(count(lit(1)).alias("n"), array(*counts).alias("tables"))
        .withColumn("tables", when(all_cells_positive, tables))
        .withColumn("common_odds_ratio", _common_odds_ratio(tables))
    )

    def add_deviance(acc: Column, table: Column) -> Column:
        shift = _solve_cell_shift(table, col("common_odds_ratio"))
        signs = {"a": 1, "b": -1, "c": -1, "d": 1}
        terms = (
            table[cell] * log1p(shift * sign / table[cell])
            for cell, sign in signs.items()
        )
        return acc - 2 * sum(terms)

    deviance = F.abs(aggregate(tables, lit(0.0), add_deviance))
    return grouped_df.withColumn("deviance", deviance).select(
        *by,
        "n",
        "deviance",
        chi_square_tail(col("deviance"), lit(len(levels) - 1)).alias("p_value"),
        "common_odds_ratio",
    )


def _common_odds_ratio(tables: Column) -> Column:
    """Find the common odds ratio by bisecting between the tables' minimum and maximum ratios."""
    ratios = transform(tables, lambda table: table.a * table.d / (table.b * table.c))

    def bisect_interval(bounds: Column, _: Column) -> Column:
        low, high = bounds[0], bounds[1]
        mid = sqrt(low * high)
        total_shift = aggregate(
            tables, lit(0.0), lambda acc, table: acc + _solve_cell_shift(table, mid)
        )
        return when(total_shift > 0, array(low, mid)).otherwise(array(mid, high))

    steps = sequence(lit(1), lit(_BISECTION_STEPS))
    return aggregate(
        steps, array(array_min(ratios), array_max(ratios)), bisect_interval
    )[0]


def _solve_cell_shift(table: Column, ratio: Column) -> Column:
    """Return the root of ``(a + s)(d + s) = ratio (b - s)(c - s)`` that keeps cells positive."""
    a, b, c, d = (table[cell] for cell in _FOURFOLD_CELLS)
    linear = a + d + ratio * (b + c)
    constant = a * d - ratio * b * c
    return -2 * constant / (linear + sqrt(linear * linear - 4 * (1 - ratio) * constant))
