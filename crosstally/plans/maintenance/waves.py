"""Incremental statistics and partitioned storage for survey waves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from crosstally.functions.statistics import statistics_from_moments
from crosstally.operators.cleaning import nullify_off_scale
from crosstally.operators.duplicates import content_digest
from crosstally.operators.summaries import moments_by_measure
from crosstally.plans.preparation.stages import deduplicate
from crosstally.questionnaire import CODED_SCHEMA, OUTCOMES, SCALES, get_valid_codes
from crosstally.runtime.workspace import create_scratch_folder
from crosstally.sources.monthly_folders import (
    PARTITION_COLUMNS,
    read_by_month,
    write_by_month,
)
from crosstally.sources.stored_tables import TotalsTable
from crosstally.sources.tables import read_table

_SUMMARY_SCHEMA = (
    "country string, outcome string, n bigint, code_sum bigint, square_sum bigint"
)


def wave_summary_table(spark: SparkSession, path: str) -> TotalsTable:
    """Return the table of moments for the five outcomes by country, across all merged waves."""
    return TotalsTable(spark, path, _SUMMARY_SCHEMA, ["country", "outcome"])


def merge_wave(summary: TotalsTable, raw_df: DataFrame) -> None:
    """Merge a wave of raw responses into the summary, unless it has already been merged.

    A wave is identified by a content hash of its distinct rows, ignoring row order and duplicates.
    """
    distinct_rows = deduplicate(raw_df).stored()
    batch_label = f"wave-{content_digest(distinct_rows.unpack().drop('copies'))}"
    summary.add(_compute_moments(distinct_rows.unpack(SCALES)), batch_label)


def summary_statistics(summary: TotalsTable) -> DataFrame:
    """Return the exact count, mean, standard deviation and standard error over all merged waves."""
    return (
        summary.read()
        .withColumns(statistics_from_moments())
        .drop("code_sum", "square_sum")
    )


def refresh_wave_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the current wave into the stored summary and return the statistics by country.

    The earlier wave is read only to initialize the summary. Later runs merge their input if new.
    """
    summary = wave_summary_table(
        spark, output_dir or create_scratch_folder(spark, "wave-summary")
    )
    if not summary.has("earlier"):
        summary.add(
            _compute_moments(read_table(spark, data_dir, "coded_responses")), "earlier"
        )
    merge_wave(summary, read_table(spark, data_dir, "responses"))
    return summary_statistics(summary)


def publish_coded_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the encoded table by month and return each partition's row count and time range."""
    output_dir = output_dir or create_scratch_folder(spark, "by-month")
    write_by_month(
        read_table(spark, data_dir, "coded_responses"), output_dir, "submitted"
    )
    return (
        read_by_month(spark, output_dir, CODED_SCHEMA)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count(lit(1)).alias("row_count"),
            F.min("submitted").alias("first_submitted"),
            F.max("submitted").alias("last_submitted"),
        )
    )


def _compute_moments(coded_df: DataFrame) -> DataFrame:
    valid_df = nullify_off_scale(coded_df, get_valid_codes(*OUTCOMES))
    return moments_by_measure(valid_df, ["country"], OUTCOMES, name="outcome")
