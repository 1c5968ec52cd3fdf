"""Mode imputation for missing values. Ties go to the lowest value."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, when

from crosstally.functions.sql_text import sql_name
from crosstally.operators.cleaning import drop_null_keys
from crosstally.operators.lookups import lookup_join
from crosstally.operators.profiling import column_modes, mode_from_counts
from crosstally.runtime.workspace import materialize


def impute_mode(
    df: DataFrame, columns: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Fill each column's nulls with its mode. An all-null column stays null.

    The modes are computed in a scalar subquery, which reuses any shuffle that ``df`` ends in. With
    ``count_as``, a column of that name counts the imputed values in each row.
    """
    cols_by_type = defaultdict(list)
    for name in columns:
        cols_by_type[df.schema[name].dataType].append(name)

    subqueries, imputed_cols, count_exprs = {}, {}, []
    for index, names in enumerate(cols_by_type.values()):
        modes_col, null_count = f"_modes_{index}", " + ".join(
            f"INT({sql_name(n)} IS NULL)" for n in names
        )
        struct_expr = f"struct(*, {null_count} AS _unfillable)"
        subqueries[modes_col] = column_modes(df, names).selectExpr(struct_expr).scalar()
        imputed_cols |= {
            n: expr(f"coalesce({sql_name(n)}, {modes_col}.{sql_name(n)})")
            for n in names
        }
        count_exprs.append(f"{null_count} - {modes_col}._unfillable")
    if count_as:
        imputed_cols[count_as] = expr(" + ".join(count_exprs))
    return df.withColumns(subqueries).withColumns(imputed_cols).drop(*subqueries)


def impute_mode_by_group(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Fill a column's nulls with the group mode, falling back to the overall mode.

    ``filled_from`` records which was used: ``group``, ``overall`` or null. Rows with a null key
    have no group. The join is limited to rows and groups with missing values. The input is read
    several times, so materialize it first if it is expensive to compute.
    """
    value = col(sql_name(column))
    group_modes_df = (
        drop_null_keys(df, keys)
        .groupBy(*keys, value)
        .count()
        .groupBy(*keys)
        .agg(
            mode_from_counts(column, "count").alias("_group"),
            F.max(value.isNull()).alias("_has_gap"),
        )
        .filter("_has_gap AND _group IS NOT NULL")
        .drop("_has_gap")
    )
    fill_source = when(isnotnull("_group"), "group").when(
        isnotnull("_overall"), "overall"
    )
    imputed_df = (
        lookup_join(
            df.filter(value.isNull()), materialize(group_modes_df, "group-modes"), keys
        )
        .withColumn("_overall", column_modes(df, [column]).scalar())
        .withColumns(
            {column: coalesce("_group", "_overall"), "filled_from": fill_source}
        )
        .drop("_group", "_overall")
    )
    return df.filter(value.isNotNull()).unionByName(
        imputed_df, allowMissingColumns=True
    )
