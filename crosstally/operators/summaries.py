"""Grouped statistics. Each uses one aggregation with map-side partials, so key skew is harmless.

Rows with a null key are dropped. A null measure is excluded from that measure's statistics only.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    sqrt,
    stddev_samp,
    struct,
)

from crosstally.functions.numbers import percentage
from crosstally.functions.recoding import value_at
from crosstally.functions.sql_text import sql_array, sql_literal, sql_name
from crosstally.functions.statistics import Z_95, code_moments, standard_error
from crosstally.operators.cleaning import drop_null_keys

STATISTICS: dict[str, Callable[[Column | str], Column]] = {
    "n": count,
    "sum": F.sum,
    "mean": avg,
    "std": stddev_samp,
    "sem": standard_error,
}


def group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` for each observed combination of keys."""
    return drop_null_keys(df, keys).groupBy(*keys).agg(count(lit(1)).alias("n"))


def group_stats(
    df: DataFrame,
    keys: Sequence[str],
    measures: str | Sequence[str],
    stats: Sequence[str],
) -> DataFrame:
    """Return one row per group with the requested :data:`STATISTICS` for each measure.

    Columns are named ``<measure>_<statistic>``, or just ``<statistic>`` if ``measures`` is a
    string.
    """
    prefixes = (
        {measures: ""} if isinstance(measures, str) else {m: f"{m}_" for m in measures}
    )
    aggregates = [
        STATISTICS[stat](measure).alias(prefix + stat)
        for measure, prefix in prefixes.items()
        for stat in stats
    ]
    return drop_null_keys(df, keys).groupBy(*keys).agg(*aggregates)


def group_means(
    df: DataFrame, keys: Sequence[str], measures: str | Sequence[str]
) -> DataFrame:
    """Return the mean of each measure per group. For a 0/1 measure this is a proportion."""
    return group_stats(df, keys, measures, ["mean"])


def group_sem(
    df: DataFrame, keys: Sequence[str], measures: str | Sequence[str]
) -> DataFrame:
    """Return the mean and its standard error for each measure per group."""
    return group_stats(df, keys, measures, ["mean", "sem"])


def add_confidence_interval(summary_df: DataFrame, z: float = Z_95) -> DataFrame:
    """Add ``margin``, ``ci_low`` and ``ci_high`` to a summary that has ``mean`` and ``sem``."""
    mean, margin = col("mean"), col("sem") * z
    return summary_df.withColumns(
        {"margin": margin, "ci_low": mean - margin, "ci_high": mean + margin}
    )


def add_sem_by_group_count(summary_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add ``<measure>_sem_by_groups``, the standard deviation divided by sqrt(number of *groups*).

    This is not a true standard error; it reproduces the error bars in the study's published charts.
    The input is a small chart summary with one row per answer option.
    """
    sqrt_group_count = sqrt(count(lit(1)).over(Window.partitionBy()))
    return summary_df.withColumns(
        {f"{m}_sem_by_groups": col(f"{m}_std") / sqrt_group_count for m in measures}
    )


def stats_by_measure(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    stats: Sequence[str],
    name: str = "measure",
) -> DataFrame:
    """Return long-format :func:`group_stats`: one row per group and measure with ``group_size``."""

    def build_aggregates(measure: str) -> list[Column]:
        group_size = count(lit(1)).alias("group_size")
        return [group_size, *(STATISTICS[stat](measure).alias(stat) for stat in stats)]

    return aggregate_columns(df, keys, measures, build_aggregates, name)


def moments_by_measure(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], name: str = "measure"
) -> DataFrame:
    """Return additive moments per group and measure, for incremental aggregation."""
    return aggregate_columns(
        df, keys, measures, lambda measure: code_moments(col(measure)), name
    )


def aggregate_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    build_aggregates: Callable[[str], Sequence[Column]],
    name: str,
) -> DataFrame:
    """Apply the same aggregates to several columns, returning one row per group and column.

    Results are exploded after aggregation to avoid multiplying the input rows.
    """
    results = [
        struct(lit(column).alias(name), *build_aggregates(column)) for column in columns
    ]
    grouped_df = (
        drop_null_keys(df, keys).groupBy(*keys).agg(array(*results).alias("_results"))
    )
    return grouped_df.select(*keys, inline("_results"))


def code_frequencies(
    df: DataFrame,
    codes: Mapping[str, Sequence[int]],
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return frequencies per group, ``question`` and valid ``code``, including zero counts.

    ``n`` counts the code, ``base_n`` counts all valid answers to the question, and ``pct`` is ``n``
    as a percentage of ``base_n``. A ``weight`` column of row weights adds ``weighted_pct``. Each
    group needs only one counter per code, so all questions are counted in a single aggregation.
    """

    def build_counts_sql(increment: str) -> str:
        return sql_array(
            sql_array(
                f"sum(IF({sql_name(question)} = {code:d}, {increment}, 0))"
                for code in scale
            )
            for question, scale in codes.items()
        )

    def get_code_total(totals_col: str, level: int | str = "_level") -> Column:
        return expr(f"coalesce(get({totals_col}[_question], {level}), 0)")

    def get_question_total(totals_col: str) -> Column:
        return sum(
            get_code_total(totals_col, level)
            for level in range(max(map(len, codes.values())))
        )

    aggregates = [expr(f"{build_counts_sql('1')} AS _counts")]
    pct_cols = [percentage("n", "base_n").alias("pct")]
    count_cols = {
        "n": get_code_total("_counts"),
        "base_n": get_question_total("_counts"),
    }
    if weight:
        aggregates.append(expr(f"{build_counts_sql(sql_name(weight))} AS _weights"))
        pct_cols.append(percentage("_weight", "_base_weight").alias("weighted_pct"))
        count_cols |= {
            "_weight": get_code_total("_weights"),
            "_base_weight": get_question_total("_weights"),
        }
    scales_sql = sql_array(
        sql_array(map(sql_literal, scale)) for scale in codes.values()
    )
    question = value_at(col("_question"), list(codes)).alias("question")
    return (
        drop_null_keys(df, keys)
        .groupBy(*keys)
        .agg(*aggregates)
        .selectExpr("*", f"posexplode({scales_sql}) AS (_question, _scale)")
        .selectExpr("*", "posexplode(_scale) AS (_level, code)")
        .withColumns(count_cols)
        .select(*keys, question, "code", "n", "base_n", *pct_cols)
    )
