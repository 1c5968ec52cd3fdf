"""k-anonymity by progressively masking quasi-identifier columns."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from crosstally.functions.sql_text import sql_name
from crosstally.operators.lookups import lookup_join
from crosstally.runtime.workspace import materialize


def mask_rare_profiles(
    df: DataFrame,
    profile_cols: Sequence[str],
    levels: Sequence[Collection[str]],
    k: int,
) -> DataFrame:
    """Mask each row at the first ``mask_level`` where ``k`` or more pending rows share its profile.

    Each level lists the profile columns to set to null. Rows that qualify at no level are dropped.
    Levels are assigned from aggregated profile counts, so the input rows are joined only once.
    """
    pending_df = df.groupBy(*map(sql_name, profile_cols)).agg(count("*").alias("_rows"))
    safe_dfs = []
    for level, masked_cols in enumerate(levels):
        visible_cols = [name for name in profile_cols if name not in masked_cols]
        pending_df = materialize(
            pending_df.withColumn("mask_level", lit(level)), "profiles"
        )
        grouped = pending_df.groupBy("mask_level", *map(sql_name, visible_cols))
        safe_flags_df = grouped.agg((F.sum("_rows") >= k).alias("_is_safe"))
        flagged_df = lookup_join(
            pending_df, safe_flags_df, ["mask_level", *visible_cols]
        )
        safe_dfs.append(flagged_df.filter("_is_safe").drop("_is_safe", "_rows"))
        pending_df = flagged_df.filter("NOT _is_safe").drop("_is_safe")

    def mask_column(name: str) -> Column:
        visible_levels = [
            level for level, masked_cols in enumerate(levels) if name not in masked_cols
        ]
        return when(col("mask_level").isin(visible_levels), col(sql_name(name)))

    mask_levels_df = materialize(reduce(DataFrame.unionByName, safe_dfs), "mask-levels")
    joined_df = lookup_join(df, mask_levels_df, profile_cols, "inner")
    return joined_df.withColumns({name: mask_column(name) for name in profile_cols})


def require_anonymity(df: DataFrame, profile_cols: Sequence[str], k: int) -> None:
    """Raise ``ValueError`` if a profile has fewer than ``k`` rows."""
    rare_count = (
        df.groupBy(*map(sql_name, profile_cols))
        .count()
        .filter(col("count") < k)
        .count()
    )
    if rare_count:
        raise ValueError(f"{rare_count} profiles occur fewer than {k} times")
