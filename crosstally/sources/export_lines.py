"""Validate and parse CSV exports stored as rows of ``file_id``, ``line_no`` and ``line_text``.

Each file has its own header and column order. Lines are split independently and matched to their
header with a lookup join, so even a single very large file is distributed across the cluster.
"""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    get,
    lit,
    nullif,
    regexp_replace,
    size,
    transform,
    when,
)

from crosstally.functions.sql_text import sql_list, sql_name
from crosstally.operators.cleaning import nullify_missing_markers
from crosstally.operators.lookups import lookup_join
from crosstally.runtime.workspace import materialize
from crosstally.sources.csv_records import split_fields


class ParsedExports(NamedTuple):
    """Valid rows parsed from usable files, and rejected lines with their rejection reason."""

    rows: DataFrame
    rejected: DataFrame


def check_exports(lines: DataFrame, required_columns: Collection[str]) -> DataFrame:
    """Return one row per file with its header errors and the number of lines it would reject.

    Lines are first aggregated by file and field count, so raw lines are never shuffled or joined.
    """
    line_counts = lines.groupBy(
        "file_id", array_size(split_fields(col("line_text"))).alias("line_width")
    ).agg(count_if(_is_data_line()).alias("lines"))
    no_header_defaults = {
        "missing_columns": ",".join(required_columns),
        "repeated_columns": "",
        "extra_columns": 0,
        "usable": False,
    }
    is_valid = col("usable") & (col("line_width") <= col("width"))
    return (
        line_counts.join(_parse_headers(lines, required_columns), "file_id", "left")
        .fillna(no_header_defaults)
        .groupBy("file_id", *no_header_defaults)
        .agg(
            F.sum("lines").alias("data_lines"),
            F.sum(when(is_valid, 0).otherwise(col("lines"))).alias("rejected_lines"),
        )
    )


def parse_exports(
    lines: DataFrame, headers: Mapping[str, str], missing: Collection[str] = ()
) -> ParsedExports:
    """Parse the columns in ``headers``, a map of output column to header name, from every file.

    A file is usable if its header contains each name exactly once. Short lines are padded with
    nulls. Lines with malformed quoting or too many fields are rejected, as is every line of an
    unusable file. Empty lines are skipped.
    """
    headers_df = _parse_headers(lines, headers.values()).select(
        "file_id", "width", "positions", _header_error().alias("header_fault")
    )
    content_lines = lines.filter(_is_data_line() | (col("line_no") == 1))
    fields = col("fields")
    rejection_reason = (
        when(col("width").isNull(), "unusable file: no header")
        .when(col("header_fault").isNotNull(), col("header_fault"))
        .when(col("line_no") == 1, None)
        .when(fields.isNull(), "broken quoting")
        .when(array_size(fields) > col("width"), "more fields than the header")
    )
    # Wrap the split in a generator so it is evaluated once per line, not once per filter.
    validated_df = (
        lookup_join(content_lines, materialize(headers_df, "headers"), ["file_id"])
        .withColumn("fields", explode(array(split_fields(col("line_text")))))
        .withColumn("reason", rejection_reason)
    )
    column_exprs = [
        f"wanted[{index}] AS {sql_name(name)}" for index, name in enumerate(headers)
    ]
    valid_df = (
        validated_df.filter("reason IS NULL AND line_no > 1")
        .withColumn(
            "wanted", transform("positions", lambda position: get(fields, position))
        )
        .selectExpr("file_id", "line_no", *column_exprs)
    )
    rejected_df = validated_df.filter("reason IS NOT NULL").select(
        *lines.columns, "reason"
    )
    return ParsedExports(nullify_missing_markers(valid_df, missing), rejected_df)


def _parse_headers(lines: DataFrame, required_columns: Collection[str]) -> DataFrame:
    """Return the required column positions and header errors for each file with a first line."""
    first_line = nullif(regexp_replace("line_text", r"\A\uFEFF", ""), lit(""))
    names = col("names")
    required = expr(f"array({sql_list(required_columns)})")

    def count_occurrences(name: Column) -> Column:
        return size(F.filter(names, lambda header_name: header_name == name))

    return (
        lines.filter(col("line_no") == 1)
        .select("file_id", coalesce(split_fields(first_line), array()).alias("names"))
        .select(
            "file_id",
            size(names).alias("width"),
            transform(
                required, lambda name: array_position(names, name).cast("int") - 1
            ).alias("positions"),
            array_join(array_except(required, names), ",").alias("missing_columns"),
            array_join(
                F.filter(required, lambda name: count_occurrences(name) > 1), ","
            ).alias("repeated_columns"),
            size(F.filter(names, lambda name: ~array_contains(required, name))).alias(
                "extra_columns"
            ),
        )
        .withColumn("usable", expr("missing_columns = '' AND repeated_columns = ''"))
    )


def _header_error() -> Column:
    errors = [
        concat(lit(f"header {verb} "), nullif(col(column), lit("")))
        for verb, column in [
            ("lacks", "missing_columns"),
            ("repeats", "repeated_columns"),
        ]
    ]
    return when(
        ~col("usable"), concat(lit("unusable file: "), concat_ws("; ", *errors))
    )


def _is_data_line() -> Column:
    return expr("line_no > 1 AND line_text != ''")
