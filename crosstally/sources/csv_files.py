"""Lossless reading and writing of RFC 4180 CSV files with a header row.

Values may contain line breaks, so Spark's CSV reader cannot split a file across tasks. It is used
for the library's own outputs, where file sizes are bounded. External exports may be malformed, so
each record is validated. Exports made of many small files are split into records without a shuffle.
Larger files are read line by line, so that multiple tasks can process each file in parallel.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    broadcast,
    col,
    explode,
    expr,
    format_string,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from crosstally.functions.sql_text import sql_name
from crosstally.operators.cleaning import nullify_missing_markers
from crosstally.runtime.filesystem import is_file
from crosstally.runtime.workspace import constant_table, materialize
from crosstally.sources.csv_records import (
    assemble_records,
    ends_in_open_quote,
    record_error,
    split_fields,
    split_records,
)
from crosstally.sources.outputs import safe_overwrite_writer

ROWS_PER_FILE = 1_000_000
# Maximum size of a file that a task may load into memory as a single value.
WHOLE_FILE_BYTES = 16 * 1024 * 1024

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Materialized lines compress very well, so cap the rows per file to limit the rows per task.
_LINE_WRITE_OPTIONS = {"compression": "zstd", "maxRecordsPerFile": 250_000}
_LINE_TEXT = (
    "IF(endswith(value, char(13)), left(value, length(value) - 1), value) AS line_text"
)


def write_csv(
    df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE, gzip: bool = False
) -> None:
    """Write a DataFrame as a directory of CSV files with headers, overwriting previous output.

    Nulls are written as empty fields. Timestamps include fractional seconds only when nonzero.
    """
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    csv_df = df.withColumns(
        {name: col(sql_name(name)).cast("string") for name in timestamp_columns}
    )
    writer = safe_overwrite_writer(csv_df, path, r"csv\.gz" if gzip else "csv")
    writer = writer.options(
        maxRecordsPerFile=rows_per_file, compression="gzip" if gzip else "none"
    )
    writer.options(**_DIALECT).csv(path, emptyValue="", lineSep="\n")


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved table with every column as a string, preserving the exact header names."""
    schema = StructType(
        [StructField(name, StringType()) for name in _read_header(spark, path)]
    )
    return _reader(spark).schema(schema).csv(path, mode="FAILFAST")


def read_export_csv(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str],
    missing: Collection[str] = (),
) -> DataFrame:
    """Read raw string columns from an export by header name, regardless of column order.

    ``headers`` maps each output column to its header name. Other columns are ignored, and a missing
    or duplicate required column raises ``ValueError``. Empty values and values in ``missing``
    become null, and short records are padded with nulls. Malformed quoting, a record with more
    fields than the header, or a mismatched header fails the job with an error that identifies the
    file and the line or record.
    """
    header = _read_header(spark, path)
    if missing_columns := [name for name in headers.values() if name not in header]:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing_columns)}")
    if duplicate_columns := [
        name for name in headers.values() if header.count(name) > 1
    ]:
        raise ValueError(
            f"{path} repeats required columns: {', '.join(duplicate_columns)}"
        )

    if not is_file(spark, path) and _has_small_even_files(spark, path):
        records = _read_records_by_file(spark, path)
        unit = "record"
    else:
        records = _read_records_by_line(spark, path)
        unit = "line"
    header_mismatch = col("is_header") & (col("fields") != lit(header))
    error = record_error(array_size("fields"), len(header))
    error = when(header_mismatch, "a header unlike that of the other files").otherwise(
        error
    )
    message = format_string(
        f"Malformed CSV: %s in {unit} %s of %s", error, "number", "file"
    )
    is_data_row = when(error.isNull(), ~col("is_header")).otherwise(
        raise_error(message)
    )
    column_exprs = (
        f"nullif(get(fields, {header.index(name)}), '') AS {sql_name(column)}"
        for column, name in headers.items()
    )
    # Wrap the split in a generator so it is evaluated once per record, not once per column.
    fields = explode(array(split_fields(col("line_text"))))
    parsed_df = (
        records.withColumn("fields", fields)
        .filter(is_data_row)
        .selectExpr(*column_exprs)
    )
    return nullify_missing_markers(parsed_df, missing)


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    missing: Collection[str] = (),
) -> DataFrame:
    """Read a saved table with an explicit schema. A type mismatch fails the job."""
    return nullify_missing_markers(
        _reader(spark).schema(schema).csv(path, mode="FAILFAST"), missing
    )


def read_inferred_csv(
    spark: SparkSession, path: str, text_columns: Collection[str] = ()
) -> DataFrame:
    """Read CSV with schema inference, which costs an extra scan.

    ``text_columns`` are always read as strings, so that ``007`` and ``7`` remain distinct.
    """
    inferred_schema = _reader(spark).csv(path, inferSchema=True).schema
    schema = StructType(
        [
            (
                StructField(field.name, StringType())
                if field.name in text_columns
                else field
            )
            for field in inferred_schema
        ]
    )
    return _reader(spark).schema(schema).csv(path, mode="FAILFAST")


def _reader(spark: SparkSession) -> DataFrameReader:
    """Return a CSV reader that rejects files with mismatched headers."""
    return spark.read.options(**_DIALECT, multiLine=True, enforceSchema=False)


def _read_header(spark: SparkSession, path: str) -> list[str]:
    return [name or "" for name in _reader(spark).csv(path, header=False).first() or ()]


def _has_small_even_files(spark: SparkSession, path: str) -> bool:
    """Check that every file fits in task memory and is at most twice the average bytes per core.

    Files without a ``.csv`` extension may be compressed, so their size is unreliable.
    """
    files = spark.read.format("binaryFile").load(path)
    all_uncompressed, max_bytes, total_bytes = files.selectExpr(
        "bool_and(endswith(lower(path), '.csv'))", "max(length)", "sum(length)"
    ).first()
    num_cores = max(spark.sparkContext.defaultParallelism, 4)
    return bool(all_uncompressed) and max_bytes <= min(
        WHOLE_FILE_BYTES, 2 * total_bytes / num_cores
    )


def _read_records_by_file(spark: SparkSession, path: str) -> DataFrame:
    """Read whole files into records with ``file``, ``number``, ``line_text`` and ``is_header``.

    This takes a single scan, with no materialization, join or shuffle.
    """
    files = spark.read.text(path, wholetext=True).select(
        col("_metadata.file_path").alias("file"),
        split_records(col("value")).alias("records"),
    )
    first_nonempty = "get(array_remove(array_remove(records, ''), char(13)), 0)"
    # With a non-outer explode, Spark infers a filter on the array that would split each file again.
    return (
        files.withColumn("header", expr(f"array_position(records, {first_nonempty})"))
        .selectExpr("file", "header", "posexplode_outer(records) AS (before, value)")
        .selectExpr(
            "file",
            "before + 1 AS number",
            _LINE_TEXT,
            "before + 1 = header AS is_header",
        )
        .filter("line_text != ''")
    )


def _read_records_by_line(spark: SparkSession, path: str) -> DataFrame:
    """Read records like :func:`_read_records_by_file`, but from files of any size.

    ``number`` is the record's first line number. Lines get sequential IDs within each input split
    and are materialized. One row of statistics per split is then collected to convert the IDs to
    line numbers, which is no more than Spark already holds on the driver to plan the scan.
    """
    raw_lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS id",
        _LINE_TEXT,
        "IF(endswith(value, char(13)), char(13), '') || char(10) AS ending",
    )
    materialized_lines = materialize(raw_lines, "lines", **_LINE_WRITE_OPTIONS)
    split_stats = materialized_lines.groupBy("file_id", "split").agg(
        F.min("id"),
        F.count("id"),
        expr("min(IF(line_text = '', NULL, id))"),
        bool_or(ends_in_open_quote(col("line_text"))),
    )
    offsets = []
    line_counts = {}
    header_lines = {}
    has_multiline = False
    for file, split, first_id, count, first_nonempty_id, has_open_quote in sorted(
        split_stats.collect()
    ):
        offsets.append((file, split, line_counts.get(file, 0) + 1 - first_id))
        line_counts[file] = line_counts.get(file, 0) + count
        has_multiline |= has_open_quote
        if first_nonempty_id is not None:
            header_lines.setdefault(file, first_nonempty_id + offsets[-1][2])

    offsets_df = constant_table(
        spark, offsets, "file_id string, split long, shift long"
    )
    lines = materialized_lines.join(broadcast(offsets_df), ["file_id", "split"])
    lines = lines.selectExpr("file_id", "id + shift AS line_no", "line_text", "ending")
    records = (
        assemble_records(lines) if has_multiline else lines.filter("line_text != ''")
    )
    return _with_header_line(records, header_lines).selectExpr(
        "file_id AS file",
        "line_no AS number",
        "line_text",
        "line_no = header_line AS is_header",
    )


def _with_header_line(records: DataFrame, header_lines: Mapping[str, int]) -> DataFrame:
    """Add each file's ``header_line``. A join is needed only if a file starts with empty lines."""
    if set(header_lines.values()) == {1}:
        return records.withColumn("header_line", lit(1))
    schema = "file_id string, header_line long"
    header_lines_df = constant_table(records.sparkSession, header_lines.items(), schema)
    return records.join(broadcast(header_lines_df), "file_id")
