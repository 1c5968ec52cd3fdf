"""Smoothed target encoding for categorical columns of any cardinality."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, pmod, transform

from crosstally.functions.sql_text import sql_literal, sql_name
from crosstally.operators.duplicates import row_hash
from crosstally.operators.lookups import long_tail_join
from crosstally.runtime.workspace import materialize

_NUM_FOLDS = 10
# Smoothing strength: pseudo-observations at the overall rate added to every category.
_PRIOR_CASES = 20


@dataclass(frozen=True)
class CategoryRates:
    """Smoothed label ``rates`` per ``column_name`` and ``category``, treating null as a category.

    Each array holds one out-of-fold rate per fold, followed by the rate over all training rows.
    """

    table: DataFrame
    columns: Sequence[str]
    overall: float

    def attach(self, df: DataFrame, training: bool = False) -> DataFrame:
        """Add ``NAME_rate`` for each column, using the overall rate for unseen categories.

        With ``training``, rows get their out-of-fold rate to prevent target leakage.
        """
        df = df.withColumn("_fold", _assign_fold(df) if training else lit(_NUM_FOLDS))
        for name in self.columns:
            rates_df = self.table.filter(col("column_name") == name).select(
                "category", "rates"
            )
            keyed_df = df.withColumn("_category", col(sql_name(name)).cast("string"))
            joined_df = long_tail_join(
                keyed_df, rates_df.toDF("_category", "_rates"), ["_category"]
            )
            rate = coalesce(get("_rates", col("_fold")), lit(self.overall))
            df = joined_df.withColumn(f"{name}_rate", rate).drop("_category", "_rates")
        return df.drop("_fold")


def fit_rates(
    training: DataFrame, columns: Sequence[str], label: Column
) -> CategoryRates:
    """Fit smoothed rates of a 0/1 label for every category of the columns, in one pass."""
    stack_args = ", ".join(
        f"{sql_literal(name)}, STRING({sql_name(name)})" for name in columns
    )
    unpivoted_df = training.select(
        expr(f"stack({len(columns)}, {stack_args}) AS (column_name, category)"),
        _assign_fold(training).alias("fold"),
        label.cast("boolean").alias("hit"),
    )
    out_of_fold_exprs = (
        f"struct(count_if(fold != {fold}) AS n, count_if(fold != {fold} AND hit) AS hits)"
        for fold in range(_NUM_FOLDS + 1)
    )
    fold_counts = expr(f"array({', '.join(out_of_fold_exprs)}) AS tallies")
    counts_df = materialize(
        unpivoted_df.groupBy("column_name", "category").agg(fold_counts),
        "category-counts",
    )

    totals = col("tallies")[_NUM_FOLDS]
    first_column_df = counts_df.filter(col("column_name") == columns[0])
    overall = (
        first_column_df.agg((F.sum(totals.hits) + 1) / (F.sum(totals.n) + 2)).first()[0]
        or 0.5
    )
    rates = transform(
        "tallies",
        lambda counts: (counts.hits + _PRIOR_CASES * overall)
        / (counts.n + _PRIOR_CASES),
    )
    return CategoryRates(
        counts_df.withColumn("rates", rates).drop("tallies"), list(columns), overall
    )


def _assign_fold(df: DataFrame) -> Column:
    return pmod(row_hash(df.columns), lit(_NUM_FOLDS)).cast("int")
