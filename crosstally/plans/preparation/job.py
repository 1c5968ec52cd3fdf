"""Preparation job: read a raw CSV export and write the encoded table and a cleaning report."""

import logging
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
)

from crosstally.operators.duplicates import count_duplicates_by_hash
from crosstally.operators.packing import PackedRows
from crosstally.operators.profiling import column_modes, time_range_aggregates
from crosstally.plans.interchange.files import ensure_csv_path, read_export
from crosstally.plans.preparation import stages
from crosstally.questionnaire import RAW_COLUMNS
from crosstally.runtime.session import run_concurrently
from crosstally.runtime.workspace import create_scratch_folder, short_lived
from crosstally.sources.csv_files import write_csv
from crosstally.sources.outputs import save_report

logger = logging.getLogger(__name__)

ENCODED_FOLDER = "encoded"
CLEANING_REPORT = "cleaning_report.json"


def load_export(
    spark: SparkSession, path: str, time_format: str | None = None
) -> PackedRows:
    """Deduplicate an export and materialize it as packed rows with ``copies`` and ``time``.

    The entire export is validated here, so a job can fail before overwriting any existing output.
    """
    with short_lived(read_export, spark, path) as raw_df:
        return stages.deduplicate(raw_df).stored(
            time=stages.parse_submission_time(time_format)
        )


def save_prepared(packed_rows: PackedRows, output_dir: str) -> DataFrame:
    """Impute and encode a loaded export, save it as CSV with its report, and return it."""
    spark = packed_rows.groups.sparkSession
    deduped_df = packed_rows.unpack()
    (mode,) = column_modes(deduped_df, [stages.IMPUTED_QUESTION]).first()
    imputed_col = coalesce(stages.IMPUTED_QUESTION, lit(mode))
    imputed_df = packed_rows.unpack(stages.UNIMPUTED_SCALES).withColumn(
        stages.IMPUTED_QUESTION, imputed_col
    )
    encoded_df = stages.encode(imputed_df, col("time"))
    _, metrics, remaining_duplicates = run_concurrently(
        spark,
        [
            lambda: write_csv(encoded_df, f"{output_dir}/{ENCODED_FOLDER}"),
            lambda: _compute_cleaning_metrics(deduped_df, imputed_col),
            lambda: count_duplicates_by_hash(deduped_df.select(*RAW_COLUMNS)),
        ],
    )
    metrics["repeated_rows"]["after_deduplication"] = remaining_duplicates
    save_report(spark, f"{output_dir}/{CLEANING_REPORT}", metrics)
    if (
        metrics["rows"]["after_deduplication"]
        and not metrics["period"]["readable_count"]
    ):
        logger.warning(
            "No time is readable, so every row counts as Winter. Try --time-format."
        )
    return encoded_df


def preprocess_export(
    spark: SparkSession,
    export_path: str,
    output_dir: str,
    time_format: str | None = None,
) -> DataFrame:
    """Clean and encode a CSV export with a header row, save it as CSV, and return the result."""
    return save_prepared(load_export(spark, export_path, time_format), output_dir)


def preprocess_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate, impute and encode the current wave from its CSV export."""
    output_dir = output_dir or create_scratch_folder(spark, "preparation")
    return preprocess_export(
        spark, ensure_csv_path(spark, data_dir, "responses"), output_dir
    )


def _compute_cleaning_metrics(
    deduped_df: DataFrame, imputed_col: Column
) -> dict[str, Any]:
    """Compute row, duplicate and pre/post-imputation null counts and the time range in one pass."""
    raw_count, distinct_count, null_counts, remaining_nulls, period = deduped_df.agg(
        expr("coalesce(sum(copies), 0)"),
        count("*"),
        struct(*(count_if(isnull(name)).alias(name) for name in RAW_COLUMNS)),
        count_if(imputed_col.isNull()),
        struct(*time_range_aggregates("submitted", col("time"))),
    ).first()
    null_counts_after = null_counts.asDict() | {
        stages.IMPUTED_QUESTION: remaining_nulls
    }
    return {
        "rows": {
            "before_deduplication": raw_count,
            "after_deduplication": distinct_count,
        },
        "repeated_rows": {"before_deduplication": raw_count - distinct_count},
        "nulls": {
            "before_imputation": null_counts.asDict(),
            "after_imputation": null_counts_after,
        },
        "period": period.asDict(),
    }
