"""Internal consistency reliability for a set of questions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, sqrt, try_divide

from crosstally.functions.sql_text import sql_name
from crosstally.operators.cleaning import filter_on_scale
from crosstally.operators.ordering import reindex_rows


def item_reliability(df: DataFrame, codes: Mapping[str, Sequence[int]]) -> DataFrame:
    """Compute Cronbach's alpha (Cronbach, 1951) and item statistics from complete cases.

    Each ``question`` gets its item-rest correlation, the alpha if that item is deleted, and the
    ``alpha`` of the whole scale.
    """
    items = list(map(sql_name, codes))
    num_items = len(codes)

    def scaled_var(score: str) -> Column:
        """Build an aggregate for the population variance times n squared, using exact sums."""
        n, total, sum_squares = (
            expr(f"CAST(sum(count * {term}) AS DECIMAL(18, 0))")
            for term in ("1", score, f"{score} * {score}")
        )
        return (n * sum_squares - total * total).cast("double").alias(score)

    def compute_alpha(k: int, var_sum: Column, score_var: Column) -> Column:
        return try_divide((1 - try_divide(var_sum, score_var)) * k, lit(k - 1))

    variances = (
        filter_on_scale(df, codes)
        .groupBy(*items)
        .count()
        .withColumn("total", expr(" + ".join(items)))
        .unpivot(["count", "total"], items, "question", "own")
        .withColumn("rest", expr("total - own"))
        .groupBy("question")
        .agg(
            F.sum("count").alias("n"),
            scaled_var("own"),
            scaled_var("rest"),
            scaled_var("total"),
        )
    )
    item_var, rest_var, total_var = map(col, ["own", "rest", "total"])
    item_var_sum = F.sum(item_var).over(Window.partitionBy())
    return reindex_rows(variances, "question", list(codes)).select(
        "question",
        coalesce("n", lit(0)).alias("n"),
        try_divide(
            total_var - item_var - rest_var, 2 * sqrt(item_var * rest_var)
        ).alias("rest_correlation"),
        compute_alpha(num_items - 1, item_var_sum - item_var, rest_var).alias(
            "alpha_without"
        ),
        compute_alpha(num_items, item_var_sum, total_var).alias("alpha"),
    )
