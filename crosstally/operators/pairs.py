"""Pairwise statistics for all questions at once.

Rows are pre-aggregated into answer patterns, whose cardinality is bounded by the scales regardless
of table size. Only the patterns are exploded into question pairs; later steps use cell counts.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, signum, sqrt, try_divide, when

from crosstally.functions.recoding import value_at
from crosstally.operators.cleaning import nullify_off_scale
from crosstally.operators.independence import chi_square_test
from crosstally.runtime.workspace import constant_table

PAIR = ("question_a", "question_b")

Codes = Mapping[str, Sequence[int]]


def all_codes(codes: Codes) -> list[int]:
    """Return the sorted distinct codes across all scales."""
    return sorted({code for scale in codes.values() for code in scale})


def pair_counts(
    df: DataFrame, codes: Codes, sums: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count rows as ``n`` for each question pair and combination of ``code_a`` and ``code_b``.

    A missing or off-scale answer excludes its row from that question's pairs only (pairwise
    deletion). ``sums`` maps output names to additional expressions to sum per cell.
    """
    questions = list(codes)
    measures = {"n": lit(1), **(sums or {})}
    patterns = (
        nullify_off_scale(df, codes)
        .groupBy(*questions)
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        .select(array(*questions).alias("codes"), *measures)
    )
    pairs = (
        f"struct({a} AS a, {b} AS b)" for a, b in combinations(range(len(questions)), 2)
    )
    return (
        patterns.selectExpr("*", f"inline(array({', '.join(pairs)}))")
        .groupBy("a", "b", expr("codes[a] AS code_a"), expr("codes[b] AS code_b"))
        .agg(*(F.sum(name).alias(name) for name in measures))
        .filter("code_a IS NOT NULL AND code_b IS NOT NULL")
        .select(
            value_at(col("a"), questions).alias("question_a"),
            value_at(col("b"), questions).alias("question_b"),
            "code_a",
            "code_b",
            *measures,
        )
    )


def pair_chi_squares(df: DataFrame, codes: Codes) -> DataFrame:
    """Run a chi-square independence test for every question pair, even those with no responses."""
    tests = chi_square_test(
        pair_counts(df, codes), "code_a", "code_b", all_codes(codes), PAIR, "n"
    )
    return _complete_pairs(tests, codes).fillna(
        {"n": 0, "dof": 0, "chi2": 0.0, "p_value": 1.0}
    )


def pair_correlations(df: DataFrame, codes: Codes) -> DataFrame:
    """Compute ``n``, ``pearson`` and ``spearman`` for every question pair.

    Average ranks are derived from cumulative counts per code, so input rows are never sorted.
    """
    window, n = Window.partitionBy(*PAIR), col("n")
    total = F.sum(n).over(window)
    centred = {}
    for side in "ab":
        code = col(f"code_{side}")
        cumulative = F.sum(n).over(window.orderBy(code))
        ties = F.sum(n).over(
            window.orderBy(code).rangeBetween(Window.currentRow, Window.currentRow)
        )
        centred[f"value_{side}"] = code - F.sum(n * code).over(window) / total
        centred[f"rank_{side}"] = cumulative - (ties + total) / 2

    def compute_correlation(prefix: str) -> Column:
        a, b = col(f"{prefix}_a"), col(f"{prefix}_b")
        corr = try_divide(F.sum(n * a * b), sqrt(F.sum(n * a * a) * F.sum(n * b * b)))
        return when(F.abs(corr) > 1, signum(corr)).otherwise(corr)

    correlations = (
        pair_counts(df, codes)
        .withColumns(centred)
        .groupBy(*PAIR)
        .agg(
            F.sum(n).alias("n"),
            compute_correlation("value").alias("pearson"),
            compute_correlation("rank").alias("spearman"),
        )
    )
    return _complete_pairs(correlations, codes).fillna({"n": 0})


def _complete_pairs(results: DataFrame, codes: Codes) -> DataFrame:
    schema = "question_a string, question_b string"
    pairs = constant_table(results.sparkSession, combinations(codes, 2), schema)
    return pairs.join(results, list(PAIR), "left")
