"""Column validation, missing value handling and row filters."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from crosstally.functions.recoding import is_one_of, null_unless_in, null_if_in
from crosstally.functions.sql_text import Scalar, sql_name


def require_columns(
    df: DataFrame, columns: Sequence[str], source: str = "The table"
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` listing all missing columns."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in columns if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"{source} lacks required columns: {', '.join(missing_cols)}")
    return df


def select_columns(
    df: DataFrame, columns: Sequence[str], source: str = "The table"
) -> DataFrame:
    """Select the given columns in order, after validating that they all exist."""
    return require_columns(df, columns, source).selectExpr(*map(sql_name, columns))


def nullify_missing_markers(
    df: DataFrame, markers: Collection[str], columns: Collection[str] | None = None
) -> DataFrame:
    """Replace missing value markers with null, in all string columns by default."""
    string_cols = (
        [name for name, dtype in df.dtypes if dtype == "string"] if markers else []
    )
    target_cols = [name for name in string_cols if columns is None or name in columns]
    return (
        df.withColumns({name: null_if_in(name, markers) for name in target_cols})
        if target_cols
        else df
    )


def nullify_off_scale(
    df: DataFrame, scales: Mapping[str, Collection[Scalar]]
) -> DataFrame:
    """Replace values that are not on their column's scale with null."""
    return df.withColumns(
        {name: null_unless_in(name, values) for name, values in scales.items()}
    )


def filter_on_scale(
    df: DataFrame, scales: Mapping[str, Collection[Scalar]]
) -> DataFrame:
    """Keep rows where every given column has a value on its scale."""
    predicates = [is_one_of(name, values) for name, values in scales.items()]
    return df.filter(reduce(and_, predicates, lit(True)))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any grouping key, so they are excluded from denominators."""
    return df.filter(
        " AND ".join(f"{sql_name(key)} IS NOT NULL" for key in keys) or "true"
    )
