"""Conversion between answers, codes and labels using mappings or lookup tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, when

from crosstally.functions.recoding import count_true, is_one_of, recode
from crosstally.functions.sql_text import Scalar, sql_name
from crosstally.operators.lookups import lookup_join, collect_if_small

Mappings = Mapping[str, Mapping[Scalar, Scalar]]

# Lookup tables up to this size are inlined as expressions. Larger ones are joined per column.
INLINE_ENTRIES = 500


def encode_ordinal(df: DataFrame, scales: Mappings) -> DataFrame:
    """Encode each column using its own scale. Unmapped values become null."""
    return df.withColumns({name: recode(name, scale) for name, scale in scales.items()})


def encode_shared_scale(
    df: DataFrame, columns: Sequence[str], scale: Mapping[Scalar, Scalar]
) -> DataFrame:
    """Encode several columns using the same scale."""
    return encode_ordinal(df, dict.fromkeys(columns, scale))


def encode_binary(
    df: DataFrame, columns: Sequence[str], one: str = "Yes", zero: str = "No"
) -> DataFrame:
    """Encode two-valued columns as 1 and 0."""
    return encode_shared_scale(df, columns, {zero: 0, one: 1})


def decode_labels(df: DataFrame, labels: Mappings) -> DataFrame:
    """Map each column's codes to labels. Unmapped codes become null."""
    return encode_ordinal(df, labels)


def relabel_groups(
    summary_df: DataFrame, key: str, labels: Mapping[Scalar, str]
) -> DataFrame:
    """Replace a summary's grouping key values with labels, dropping groups without a label."""
    return decode_labels(summary_df.filter(is_one_of(key, labels)), {key: labels})


def replace_values(
    df: DataFrame, column: str, mapping: Mapping[Scalar, Scalar]
) -> DataFrame:
    """Replace a column's mapped values, preserving unmapped values and the data type."""
    replacement = recode(column, mapping).cast(df.schema[column].dataType)
    is_mapped = is_one_of(column, mapping)
    return df.withColumn(
        column, when(is_mapped, replacement).otherwise(col(sql_name(column)))
    )


def translate_by_table(
    df: DataFrame,
    mapping_df: DataFrame,
    columns: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Recode columns using a lookup table of (column name, old value, new value).

    Unmapped values become null. With ``count_as``, a column of that name counts them in each row.
    """
    source_df, pairs = _lookup_replacements(df, mapping_df, columns)
    changes = {name: new for name, (_, new) in pairs.items()}
    if count_as:
        unmapped_flags = [isnotnull(old) & isnull(new) for old, new in pairs.values()]
        changes[count_as] = count_true(unmapped_flags)
    return _apply_changes(source_df, df.columns, changes)


def replace_by_table(
    df: DataFrame,
    mapping_df: DataFrame,
    columns: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Replace values using a lookup table of (column name, old value, new value), without chaining.

    Unmapped values are kept. With ``count_as``, a column of that name counts each row's changes.
    """
    source_df, pairs = _lookup_replacements(df, mapping_df, columns)
    changes = {name: coalesce(new, old) for name, (old, new) in pairs.items()}
    if count_as:
        changes[count_as] = count_true([new != old for old, new in pairs.values()])
    return _apply_changes(source_df, df.columns, changes)


def _lookup_replacements(
    df: DataFrame, mapping_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, tuple[Column, Column]]]:
    """Return a DataFrame and each column's (old, new) expressions to evaluate against it.

    If a value has multiple mappings, the lowest replacement is used.
    """
    entries_df = mapping_df.toDF("column_name", "old", "new").filter(
        is_one_of("column_name", columns)
    )
    entries_df = entries_df.dropna()
    inline_rows = collect_if_small(entries_df, INLINE_ENTRIES)
    pairs = {}
    for index, name in enumerate(columns):
        if inline_rows is None:
            lookup_df = (
                entries_df.filter(col("column_name") == name)
                .groupBy("old")
                .agg(F.min("new"))
            )
            df = lookup_join(df, lookup_df.toDF(name, f"_new_{index}"), [name])
            new = col(f"_new_{index}")
        else:
            mapping = {
                old: new
                for column, old, new in sorted(inline_rows, reverse=True)
                if column == name
            }
            new = recode(name, mapping).cast(entries_df.schema["new"].dataType)
        pairs[name] = expr(sql_name(name)), new
    return df, pairs


def _apply_changes(
    source: DataFrame, kept: Sequence[str], changes: Mapping[str, Column]
) -> DataFrame:
    temp_cols = [name for name in source.columns if name not in kept]
    return source.withColumns(dict(changes)).drop(*temp_cols)
