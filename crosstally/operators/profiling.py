"""Data profiling: row counts, missing values, categories, time ranges and type inference."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_if,
    expr,
    get,
    inline,
    isnull,
    lit,
    octet_length,
    when,
)

from crosstally.functions.numbers import percentage
from crosstally.functions.recoding import (
    count_true,
    concat_matching_names,
    position_in,
    value_at,
)
from crosstally.functions.sql_text import sql_array, sql_literal, sql_name
from crosstally.operators.ordering import reindex_rows

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?\z"

_INFERRED_TYPES = ("integer", "decimal", "timestamp", "text")


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the table's ``row_count``."""
    return df.selectExpr("count(*) AS row_count")


def schema_profile(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return one row per column with its ordinal, data type, and total, non-null and null counts.

    ``weight`` optionally names a column of frequency weights.
    """
    row_weight = sql_name(weight) if weight else "1"
    columns = [(name, dtype) for name, dtype in df.dtypes if name != weight]
    profiles = (
        f"struct({sql_literal(name)} AS column_name, {ordinal} AS ordinal, "
        f"{sql_literal(dtype)} AS data_type, coalesce(sum({row_weight}), 0) AS row_count, "
        f"coalesce(sum(IF({sql_name(name)} IS NULL, 0, {row_weight})), 0) AS filled_count)"
        for ordinal, (name, dtype) in enumerate(columns, start=1)
    )
    return (
        df.selectExpr(f"array({', '.join(profiles)}) AS profiles")
        .select(inline("profiles"))
        .withColumn("null_count", expr("row_count - filled_count"))
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its ``null_count``."""
    return schema_profile(df).select("column_name", "null_count")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows as ``n`` per ``column_name`` and ``category``, including nulls, in one scan.

    Categories keep their type if all columns share it, and are cast to string otherwise.
    """
    values = list(map(sql_name, columns))
    if len({df.schema[name].dataType for name in columns}) > 1:
        values = [f"STRING({value})" for value in values]
    return (
        df.selectExpr(f"posexplode(array({', '.join(values)})) AS (position, category)")
        .groupBy("position", "category")
        .agg(F.count(lit(1)).alias("n"))
        .select(
            value_at(col("position"), columns).alias("column_name"), "category", "n"
        )
    )


def distinct_values(
    df: DataFrame, columns: Sequence[str], scales: Mapping[str, Collection[str]]
) -> DataFrame:
    """Return :func:`value_counts` with an ``on_scale`` flag, null if there is no scale or value."""
    answers = sql_array(sql_array(map(sql_literal, scale)) for scale in scales.values())
    scale = get(expr(answers), position_in("column_name", list(scales)))
    counts = value_counts(df, columns)
    return counts.withColumn("on_scale", array_contains(scale, col("category")))


def mode_from_counts(value: str, count: str) -> Column:
    """Build an aggregate for the non-null mode of value counts, breaking ties by lowest value.

    Spark's ``mode`` would hold all distinct values in one buffer; this keeps only the top value.
    """
    value, count = sql_name(value), sql_name(count)
    return expr(
        f"min_by({value}, IF({value} IS NULL, NULL, struct(-{count}, {value})))"
    )


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with each column's mode, or null for a column with no values."""
    value_exprs = {
        f"value_{index}": expr(f"IF(column_name = {sql_literal(name)}, category, NULL)")
        for index, name in enumerate(columns)
    }
    counts = value_counts(df, columns).withColumns(value_exprs)
    return counts.agg(*(mode_from_counts(value, "n") for value in value_exprs)).toDF(
        *columns
    )


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its non-null and distinct counts, mode and mode frequency."""
    non_null_count = expr("IF(category IS NULL, NULL, n)")
    summary = (
        value_counts(df, columns)
        .groupBy("column_name")
        .agg(
            F.sum(non_null_count).alias("filled_count"),
            F.count(non_null_count).alias("distinct_count"),
            mode_from_counts("category", "n").alias("top_value"),
            F.max(non_null_count).alias("top_count"),
        )
    )
    reindexed = reindex_rows(summary, "column_name", columns).drop("place")
    return reindexed.fillna(0, ["filled_count", "distinct_count"])


def time_range(
    df: DataFrame, column: str, timestamp: Column | None = None
) -> DataFrame:
    """Return one row with the min and max timestamp and the valid, null and unparseable counts.

    For a string column, ``timestamp`` is the expression that parses it.
    """
    timestamp = col(sql_name(column)) if timestamp is None else timestamp
    return df.withColumn("_time", timestamp).agg(
        *time_range_aggregates(column, col("_time"))
    )


def time_range_aggregates(column: str, timestamp: Column) -> list[Column]:
    """Build the :func:`time_range` aggregates, so they can share a pass with other aggregates."""
    is_missing = isnull(sql_name(column))
    return [
        F.min(timestamp).alias(f"first_{column}"),
        F.max(timestamp).alias(f"last_{column}"),
        F.count(timestamp).alias("readable_count"),
        count_if(is_missing).alias("missing_count"),
        count_if(~is_missing & timestamp.isNull()).alias("unreadable_count"),
    ]


def missing_patterns(df: DataFrame) -> DataFrame:
    """Return the row count and percentage for each observed combination of null columns."""
    null_flags = {name: f"gap_{index}" for index, name in enumerate(df.columns)}
    patterns = (
        df.selectExpr(
            *(
                f"{sql_name(name)} IS NULL AS {flag}"
                for name, flag in null_flags.items()
            )
        )
        .groupBy(*null_flags.values())
        .agg(F.count(lit(1)).alias("n"))
    )
    is_missing = {name: expr(flag) for name, flag in null_flags.items()}
    return patterns.select(
        concat_matching_names(is_missing).alias("missing_columns"),
        count_true(list(is_missing.values())).alias("missing_count"),
        "n",
        percentage("n", patterns.agg(F.sum("n")).scalar()).alias("pct"),
    )


def breakoff_funnel(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows that reach, skip and end at each column, given in questionnaire order.

    A row reaches a column if that column or any later one is non-null.
    """
    names = list(map(sql_name, columns))
    cases = [
        f"WHEN {name} IS NOT NULL THEN {step}"
        for step, name in enumerate(names, start=1)
    ]
    step_exprs = [
        f"struct({step} AS ordinal, {sql_literal(column)} AS question, "
        f"count_if(_last >= {step}) AS reached, "
        f"count_if(_last > {step} AND {name} IS NULL) AS skipped, "
        f"count_if(_last = {step}) AS ended)"
        for step, (column, name) in enumerate(zip(columns, names), start=1)
    ]
    return (
        df.selectExpr(*names, f"CASE {' '.join(reversed(cases))} END AS _last")
        .selectExpr(f"{sql_array(step_exprs)} AS steps")
        .select(inline("steps"))
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type of each string column as ``kind``, and count its non-empty values.

    The types are integer, decimal, timestamp and text. A column with no values defaults to text.
    """
    value = col("value")
    is_digit = (octet_length(value) == 1) & value.between("0", "9")
    is_timestamp = (
        value.rlike(_TIMESTAMP_PATTERN) & value.try_cast("timestamp_ntz").isNotNull()
    )
    value_type = (
        when(value.isNull() | (value == ""), None)
        .when(is_digit | value.rlike(_INTEGER_PATTERN), "integer")
        .when(is_timestamp, "timestamp")
        .when(value.rlike(_NUMBER_PATTERN), "decimal")
        .otherwise("text")
    )
    columns_sql = ", ".join(map(sql_name, df.columns))
    type_counts = (
        df.selectExpr(f"posexplode(array({columns_sql})) AS (position, value)")
        .select("position", value_type.alias("kind"))
        .groupBy("position")
        .agg(
            F.count("kind").alias("filled_count"),
            *(
                expr(f"count_if(kind = '{kind}') AS {kind}_count")
                for kind in _INFERRED_TYPES
            ),
        )
    )
    column_types = type_counts.select(
        value_at(col("position"), df.columns).alias("column_name"),
        expr("""CASE filled_count
                 WHEN text_count THEN 'text'
                 WHEN integer_count THEN 'integer'
                 WHEN integer_count + decimal_count THEN 'decimal'
                 WHEN timestamp_count THEN 'timestamp'
                 ELSE 'text'
               END AS kind"""),
        "filled_count",
    )
    return (
        reindex_rows(column_types, "column_name", df.columns)
        .fillna({"kind": "text", "filled_count": 0})
        .selectExpr("column_name", "place AS ordinal", "kind", "filled_count")
    )
