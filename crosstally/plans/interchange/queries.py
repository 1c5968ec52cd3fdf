"""Queries that validate and load raw exports, and export and reload the encoded table."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators.profiling import infer_column_types
from crosstally.plans.interchange.files import (
    ensure_csv_path,
    export_table,
    read_encoded,
)
from crosstally.questionnaire import CSV_HEADERS, MISSING_MARKERS
from crosstally.sources.csv_files import read_text_csv
from crosstally.sources.export_lines import check_exports, parse_exports
from crosstally.sources.outputs import run_folder, save_table
from crosstally.sources.tables import read_table


def read_raw_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse valid export lines into raw responses, with their source file and line number.

    Rejected lines, including all lines of invalid files, are quarantined with a rejection reason.
    """
    lines_df = read_table(spark, data_dir, "export_lines")
    parsed = parse_exports(lines_df, CSV_HEADERS, MISSING_MARKERS)
    save_table(parsed.rejected, f"{run_folder(spark, output_dir)}/quarantine")
    return parsed.rows


def check_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's header errors and the number of lines that would be rejected."""
    return check_exports(
        read_table(spark, data_dir, "export_lines"), CSV_HEADERS.values()
    )


def coded_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the encoded table as CSV and read it back with its schema, as a consumer would."""
    return read_encoded(
        spark, export_table(spark, data_dir, "coded_responses", output_dir)
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of the encoded CSV, as a consumer without the schema would."""
    return infer_column_types(
        read_text_csv(spark, ensure_csv_path(spark, data_dir, "coded_responses"))
    )
