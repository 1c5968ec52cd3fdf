"""Crosstabs: pivoted counts, row totals and percentages, and unpivoting to long format."""

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from crosstally.functions.numbers import percentage
from crosstally.functions.recoding import is_one_of
from crosstally.functions.sql_text import Scalar, sql_literal, sql_name
from crosstally.operators.cleaning import drop_null_keys
from crosstally.operators.lookups import collect_if_small
from crosstally.operators.summaries import group_sizes
from crosstally.runtime.workspace import materialize


def pivot_counts(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    aliases: Mapping[Scalar, str],
    absent: int | None = 0,
    keep_null_keys: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Pivot row counts per group over a fixed set of categories, in a single aggregation.

    ``aliases`` maps each category of ``column`` to its output column, so the schema never depends
    on the data. Rows in other categories are dropped. Empty cells are filled with ``absent``: 0 or
    ``None``. ``weight`` optionally names a column of frequency weights.
    """
    row_weight = sql_name(weight) if weight else "1"
    count_exprs = [
        expr(
            f"coalesce(sum(IF({sql_name(column)} = {sql_literal(category)}, {row_weight}, NULL)), "
            f"{sql_literal(absent)}) AS {sql_name(name)}"
        )
        for category, name in aliases.items()
    ]
    filtered = df if keep_null_keys else drop_null_keys(df, keys)
    return filtered.filter(is_one_of(column, aliases)).groupBy(*keys).agg(*count_exprs)


def pivot_observed(
    df: DataFrame, keys: Sequence[str], column: str, absent: int | None = 0
) -> DataFrame:
    """Pivot row counts per group into one column per observed category, in sorted order.

    Spark column names are case-insensitive, so colliding category names get a numeric suffix.
    Raises ``ValueError`` if there are more categories than ``spark.sql.pivotMaxValues``.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    counts = materialize(group_sizes(df, [*keys, column]), "pivot-cells")
    category_rows = collect_if_small(counts.select(column).distinct(), limit)
    if category_rows is None:
        raise ValueError(
            f"{column} has over {limit} categories; use group_sizes for a long table"
        )
    categories = sorted(row[0] for row in category_rows)
    temp_names = [f"_cell_{index}" for index in range(len(categories))]
    wide_df = (
        counts.groupBy(*keys)
        .pivot(column, categories)
        .sum("n")
        .toDF(*keys, *temp_names)
    )
    filled = wide_df if absent is None else wide_df.fillna(absent, temp_names)
    return filled.toDF(*_make_unique_names([*keys, *map(str, categories)]))


def complete_columns(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Add a column of zeros for each expected category missing from a pivoted DataFrame."""
    zero = lit(0).cast("bigint")
    return df.select(
        "*", *(zero.alias(name) for name in expected if name not in df.columns)
    )


def row_total(columns: Sequence[str], skip_nulls: bool = True) -> Column:
    """Sum across columns. Nulls count as 0 if ``skip_nulls`` is set, and propagate otherwise."""
    template = "coalesce({}, 0)" if skip_nulls else "{}"
    return expr(" + ".join(template.format(sql_name(name)) for name in columns))


def row_percentages(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert each count to a percentage of its row total, preserving nulls."""
    total = row_total(columns)
    return df.withColumns({name: percentage(sql_name(name), total) for name in columns})


def share_table(
    df: DataFrame,
    key: str,
    column: str,
    aliases: Mapping[Scalar, str],
    absent: int | None = 0,
) -> DataFrame:
    """Return each group's percentage distribution over the given categories."""
    return row_percentages(
        pivot_counts(df, [key], column, aliases, absent), list(aliases.values())
    )


def melt(
    df: DataFrame, keys: Sequence[str], var_name: str, value_name: str
) -> DataFrame:
    """Unpivot all non-key columns into ``var_name`` and ``value_name``, preserving nulls."""
    value_columns = [sql_name(column) for column in df.columns if column not in keys]
    return df.unpivot(list(map(sql_name, keys)), value_columns, var_name, value_name)


def _make_unique_names(names: Sequence[str]) -> list[str]:
    used: dict[str, str] = {}
    for name in names:
        candidates = (
            name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1)
        )
        unique_name = next(
            alias for alias in candidates if alias and alias.lower() not in used
        )
        used[unique_name.lower()] = unique_name
    return list(used.values())
