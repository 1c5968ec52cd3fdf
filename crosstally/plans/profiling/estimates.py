"""Approximate profiles for very large tables. Each uses one scan and shuffles only sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crosstally.operators.cleaning import nullify_missing_markers
from crosstally.operators.duplicates import row_hash
from crosstally.operators.sketches import (
    approx_distinct_counts,
    approx_frequent_values,
    approx_quantiles,
)
from crosstally.questionnaire import MISSING_MARKERS, QUESTIONS
from crosstally.sources.tables import read_table

# Minimum share of responses for an occupation to be charted as a separate bar.
MIN_CHART_SHARE = 0.001


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct rows, answer patterns and occupations per country."""
    responses_df = nullify_missing_markers(
        read_table(spark, data_dir, "responses"), MISSING_MARKERS
    )
    hashed_df = responses_df.withColumn("pattern", row_hash(QUESTIONS))
    value_exprs = {
        "distinct_rows": row_hash(["pattern", "submitted", "occupation"]),
        "distinct_patterns": col("pattern"),
        "distinct_occupations": col("occupation"),
    }
    return approx_distinct_counts(hashed_df, ["country"], value_exprs)


def approx_frequent_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find occupations frequent enough to chart, without counting the free-text long tail."""
    occupations_df = read_table(spark, data_dir, "responses").select("occupation")
    cleaned_df = nullify_missing_markers(occupations_df, MISSING_MARKERS)
    return approx_frequent_values(cleaned_df, "occupation", MIN_CHART_SHARE)


def approx_submission_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact min and max and approximate quartiles of submission time per country."""
    encoded_df = read_table(spark, data_dir, "coded_responses")
    return approx_quantiles(
        encoded_df, ["country"], "submitted", {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    )
