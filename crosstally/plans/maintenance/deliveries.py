"""Incrementally ingest CSV exports into the archive of distinct responses."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators.duplicates import deduplicate_keep_first, anti_join_rows
from crosstally.plans.preparation.stages import read_distinct_responses
from crosstally.questionnaire import (
    CSV_HEADERS,
    MISSING_MARKERS,
    RAW_COLUMNS,
    RAW_SCHEMA,
    SCALES,
)
from crosstally.runtime.session import wide_codegen_scope
from crosstally.runtime.workspace import materialize, create_scratch_folder
from crosstally.sources.export_lines import parse_exports
from crosstally.sources.stored_tables import StoredTable, range_partition_expr
from crosstally.sources.tables import read_table

# Month partition key, parsed from a timestamp such as 8/7/2023 1:29. Duplicate rows share a
# partition, and a delivery touches only a few partitions.
_MONTH = """12 * try_cast(left(substring_index(submitted, '/', -1), 4) AS BIGINT)
    + try_cast(substring_index(submitted, '/', 1) AS TINYINT)"""


def response_archive(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of distinct responses. CSV rows keep their first source file and line."""
    schema = f"file_id bigint, line_no bigint, {RAW_SCHEMA}"
    return StoredTable(
        spark, f"{output_dir}/responses", schema, _MONTH, dictionaries=SCALES
    )


def rejected_lines_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the quarantine table for malformed lines and all lines of invalid files.

    Each line is stored once, with its rejection reason.
    """
    schema = "file_id bigint, line_no bigint, line_text string, reason string"
    return StoredTable(
        spark,
        f"{output_dir}/quarantine",
        schema,
        partition=range_partition_expr("file_id"),
    )


def ingest_delivery(
    lines_df: DataFrame, output_dir: str, batch_label: str
) -> DataFrame:
    """Append and return the responses in a delivery that are not yet in the archive.

    Rerunning with the same label is a no-op and returns the same rows. Ingesting the same files
    under a new label adds nothing to the archive or the quarantine. Only the month partitions that
    the delivery touches are read.
    """
    archive = response_archive(lines_df.sparkSession, output_dir)
    if not archive.has(batch_label):
        valid_df, rejected_df = parse_exports(lines_df, CSV_HEADERS)
        quarantine = rejected_lines_table(lines_df.sparkSession, output_dir)
        quarantined_df = quarantine.read(near=lines_df)
        quarantine.append(
            anti_join_rows(rejected_df, quarantined_df, quarantined_df.columns),
            batch_label,
        )
        distinct_df = deduplicate_keep_first(
            valid_df, ["file_id", "line_no"], SCALES, MISSING_MARKERS
        )
        batch_df = materialize(distinct_df, "delivery")
        with wide_codegen_scope(lines_df.sparkSession):
            new_df = anti_join_rows(
                batch_df, archive.read(near=batch_df), RAW_COLUMNS, SCALES
            )
            archive.append(new_df, batch_label)
    return archive.read_batch(batch_label)


def append_new_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append and return new exported responses, seeding the archive with the current wave once."""
    output_dir = output_dir or create_scratch_folder(spark, "archive")
    archive = response_archive(spark, output_dir)
    if not archive.has("current-wave"):
        with wide_codegen_scope(spark):
            archive.append(read_distinct_responses(spark, data_dir), "current-wave")
    lines_df = read_table(spark, data_dir, "export_lines")
    return ingest_delivery(lines_df, output_dir, archive.next_label("delivery"))
