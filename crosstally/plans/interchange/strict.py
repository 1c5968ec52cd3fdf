"""Strict CSV loading that accepts or rejects whole files and supports multiline quoted values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    expr,
    lit,
    min_by,
    regexp_replace,
    when,
)

from crosstally.operators.lookups import lookup_join
from crosstally.runtime.workspace import materialize
from crosstally.sources.csv_records import assemble_records, record_error, split_fields
from crosstally.sources.outputs import run_folder, save_table
from crosstally.sources.tables import read_table


def validate_records(lines_df: DataFrame) -> DataFrame:
    """Parse lines into CSV records with ``fields``, ``fault`` and ``is_header`` columns.

    If a file's header is malformed, its remaining records are skipped.
    """
    first_lines_df = lines_df.groupBy("file_id").agg(
        F.min("line_no").alias("beginning")
    )
    text_without_bom = when(
        expr("line_no = beginning"), regexp_replace("line_text", r"\A\uFEFF", "")
    )
    lines_df = lookup_join(
        lines_df, materialize(first_lines_df, "beginnings"), ["file_id"]
    ).withColumns(
        {"line_text": text_without_bom.otherwise(col("line_text")), "ending": lit("\n")}
    )
    records_df = assemble_records(lines_df).withColumn(
        "fields", split_fields(col("line_text"))
    )
    records_df = records_df.withColumn("found_fields", array_size("fields")).drop(
        "line_text"
    )
    records_df = materialize(records_df, "records")
    headers_df = records_df.groupBy("file_id").agg(
        F.min("line_no").alias("header_line"),
        min_by("found_fields", "line_no").alias("expected_fields"),
    )
    return (
        lookup_join(records_df, materialize(headers_df, "headers"), ["file_id"])
        .withColumn("is_header", expr("line_no = header_line"))
        .filter("is_header OR expected_fields IS NOT NULL")
        .withColumn("fault", record_error(col("found_fields"), col("expected_fields")))
    )


def refuse_malformed_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return export records that have invalid quoting or more fields than their header.

    Writes an error message per rejected file to ``refusals`` and all other files to ``records``.
    """
    run_dir = run_folder(spark, output_dir)
    validated_df = validate_records(read_table(spark, data_dir, "export_lines"))
    errors_df = validated_df.filter("fault IS NOT NULL").selectExpr(
        "file_id",
        "line_no",
        "fault",
        "IF(found_fields IS NULL, NULL, expected_fields) AS expected_fields",
        "found_fields",
    )
    message_sql = (
        "'File ' || file_id || ' refused: ' || min_by(fault, line_no) || ' in line '"
    )
    rejections_df = errors_df.groupBy("file_id").agg(
        expr(f"{message_sql} || min(line_no) AS message")
    )
    rejections_df = save_table(rejections_df, f"{run_dir}/refusals")
    accepted_df = lookup_join(validated_df, rejections_df, ["file_id"]).filter(
        "message IS NULL"
    )
    save_table(
        accepted_df.select("file_id", "line_no", "is_header", "fields"),
        f"{run_dir}/records",
    )
    return errors_df
