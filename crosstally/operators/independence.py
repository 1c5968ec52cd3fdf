"""Tests and measures of association between categorical columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from crosstally.functions.sql_text import Scalar, sql_literal, sql_name
from crosstally.functions.statistics import chi_square_tail
from crosstally.operators.lookups import lookup_join
from crosstally.operators.reshaping import pivot_counts
from crosstally.runtime.workspace import materialize


def contingency_table(
    df: DataFrame,
    row: str,
    column: str,
    categories: Sequence[Scalar],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``observed``, ``expected`` and Pearson ``residual`` for each cell of a two-way table.

    The table covers the ``row`` values and declared ``categories`` present in the data, with 0 for
    unobserved combinations. Only ``column`` is pivoted, so ``row`` may have any cardinality. With
    ``by``, a separate table is computed for each group.
    """
    count_cols = {category: f"_n{index}" for index, category in enumerate(categories)}
    wide_df = pivot_counts(df, [*by, row], column, count_cols, weight=weight)
    totals = struct(*(F.sum(name).alias(name) for name in count_cols.values())).alias(
        "_totals"
    )
    if by:
        wide_df = materialize(wide_df, "contingency-rows")
        wide_df = lookup_join(wide_df, wide_df.groupBy(*by).agg(totals), by, "inner")
    else:
        wide_df = wide_df.withColumn("_totals", wide_df.agg(totals).scalar())

    row_total = " + ".join(count_cols.values())
    grand_total = " + ".join(f"_totals.{name}" for name in count_cols.values())
    cell_exprs = (
        f"struct({sql_literal(category)} AS {sql_name(column)}, {name} AS observed, "
        f"try_divide(DOUBLE({row_total}) * _totals.{name}, {grand_total}) AS expected)"
        for category, name in count_cols.items()
    )
    return (
        wide_df.selectExpr(
            *map(sql_name, [*by, row]), f"inline(array({', '.join(cell_exprs)}))"
        )
        .filter("expected > 0")
        .withColumn("residual", expr("(observed - expected) / sqrt(expected)"))
    )


def chi_square_test(
    df: DataFrame,
    row: str,
    column: str,
    categories: Sequence[Scalar],
    by: Sequence[str] = (),
    weight: str | None = None,
    correction: bool = True,
) -> DataFrame:
    """Run Pearson's chi-square test of independence.

    Returns ``n``, ``dof``, ``chi2``, ``p_value`` and ``cramers_v``. With ``correction``, Yates's
    continuity correction is applied to tables with one degree of freedom. Cramér's V is always
    uncorrected. See :func:`contingency_table` for the other arguments.
    """
    presence_exprs = (
        f"INT(max({sql_name(column)} = {sql_literal(value)}))" for value in categories
    )
    stats_df = (
        contingency_table(df, row, column, categories, by, weight)
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(observed), 0) AS n"),
            expr(f"{' + '.join(presence_exprs)} AS width"),
            expr("count(*) AS cells"),
            expr("sum(residual * residual) AS plain"),
            expr(
                "sum(pow(greatest(abs(observed - expected) - 0.5, 0), 2) / expected) AS yates"
            ),
        )
        .withColumn("height", expr("INT(cells DIV width)"))
        .withColumn("dof", expr("coalesce((height - 1) * (width - 1), 0)"))
    )
    dof = col("dof")
    chi2_2x2 = col("yates" if correction else "plain")
    chi2 = when(dof == 0, 0.0).when(dof == 1, chi2_2x2).otherwise(col("plain"))
    return stats_df.select(
        *by,
        "n",
        "dof",
        chi2.alias("chi2"),
        chi_square_tail(chi2, dof).alias("p_value"),
        expr("sqrt(try_divide(plain, n * (least(height, width) - 1))) AS cramers_v"),
    )
