"""Approximate aggregates from fixed-size sketches, for exploring tables too large to shuffle.

The larger sketches are merged in two stages, so that no task receives one from every partition.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from crosstally.operators.cleaning import drop_null_keys
from crosstally.operators.lookups import lookup_join
from crosstally.runtime.workspace import materialize

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_REGISTER_BITS = 14

_MERGE_GROUPS = 64


def approx_distinct_counts(
    df: DataFrame, keys: Sequence[str], exprs: Mapping[str, Column]
) -> DataFrame:
    """Return the exact ``row_count`` and each expression's approximate distinct count per group.

    Expressions must be strings or integers. Null values are ignored; null keys form a group.
    """
    inputs = df.select(
        *keys, _merge_group_id(), *(exprs[name].alias(name) for name in exprs)
    )
    partial = inputs.groupBy(*keys, "_merge_group").agg(
        count(lit(1)).alias("row_count"),
        *(hll_sketch_agg(name, _REGISTER_BITS).alias(name) for name in exprs),
    )
    merged = partial.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in exprs),
    )
    # An unmerged sketch's estimate depends on update order. Union it with itself to estimate from
    # the registers alone, which makes the result independent of the partitioning.
    return merged.withColumns(
        {name: hll_sketch_estimate(hll_union(name, name)) for name in exprs}
    )


def approx_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find all values in at least ``min_share`` of the non-null rows, and none below half that.

    The error in ``estimated_count`` is at most ``min_share / 4`` times the non-null row count.
    """
    error = min_share / 4
    # A frequent-items sketch that tracks k values has an error below 3.5 / k of the row count.
    k = math.ceil(3.5 / error)
    merged = (
        drop_null_keys(df, [column])
        .select(col(column).alias("item"), _merge_group_id())
        .groupBy("_merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(item, {k}) AS sketch"), expr("count(*) AS n")
        )
        # Group by a constant so that empty input yields no rows instead of merging zero sketches.
        .groupBy(lit(True))
        .agg(expr(f"approx_top_k_combine(sketch, {k}) AS sketch"), expr("sum(n) AS n"))
    )
    return (
        merged.selectExpr("n", f"inline(approx_top_k_estimate(sketch, {k}))")
        .filter(col("count") >= col("n") * (min_share - error))
        .select(col("item").alias(column), col("count").alias("estimated_count"))
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.002,
) -> DataFrame:
    """Return the exact ``n``, minimum and maximum, and the named approximate quantiles per group.

    The sketch uses doubles, which cannot represent every timestamp or large integer exactly. A
    second pass therefore snaps each estimate to the nearest observed value in its group.
    """
    non_null = drop_null_keys(df, [*keys, column]).select(*keys, column)
    value = col(column)
    sketch = percentile_approx(column, list(quantiles.values()), round(1 / rank_error))
    estimates = materialize(
        non_null.groupBy(*keys).agg(sketch.alias("_estimates")), "estimates"
    )

    def find_nearest(estimate: Column) -> Column:
        lower = F.max(when(value <= estimate, value))
        upper = F.min(when(value > estimate, value))
        is_upper_closer = upper - first(estimate) < first(estimate) - lower
        return coalesce(when(is_upper_closer, upper), lower, upper)

    return (
        lookup_join(non_null, estimates, keys)
        .groupBy(*keys)
        .agg(
            count(column).alias("n"),
            F.min(column).alias(f"first_{column}"),
            *(
                find_nearest(col("_estimates")[i]).alias(name)
                for i, name in enumerate(quantiles)
            ),
            F.max(column).alias(f"last_{column}"),
        )
    )


def _merge_group_id() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("_merge_group")
