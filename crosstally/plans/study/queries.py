"""Standalone queries for each of the study's analyses.

The first nine read and clean the current survey wave. The last five analyze the encoded table as
delivered to downstream consumers, so they read its saved CSV. To run an analysis on any other
encoded table, call its function in :mod:`crosstally.plans.study.analyses`.
"""

from pyspark.sql import DataFrame, SparkSession

from crosstally.plans.interchange.files import ensure_csv_path, read_encoded
from crosstally.plans.preparation.stages import read_encoded_responses
from crosstally.plans.study import analyses
from crosstally.sources.csv_files import read_inferred_csv


def treatment_by_interest_and_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank current-wave treatment rates by work interest and family history, highest first."""
    return analyses.treatment_by_interest_and_history(
        read_encoded_responses(spark, data_dir)
    )


def outcomes_by_family_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means of three outcomes by family history for the current wave."""
    return analyses.outcomes_by_family_history(read_encoded_responses(spark, data_dir))


def treatment_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the treatment rate by gender for the current wave, with a chi-square test."""
    return analyses.treatment_by_gender(read_encoded_responses(spark, data_dir))


def outcomes_by_days_indoors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize five outcomes by days indoors for the current wave, with standard errors."""
    return analyses.outcomes_by_days_indoors(read_encoded_responses(spark, data_dir))


def history_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate mental health history answers by country for the current wave."""
    return analyses.history_by_country(read_encoded_responses(spark, data_dir))


def treatment_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the treatment distribution by season for the current wave."""
    return analyses.treatment_by_season(read_encoded_responses(spark, data_dir))


def days_indoors_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days indoors by season for the current wave."""
    return analyses.days_indoors_by_season(read_encoded_responses(spark, data_dir))


def gender_share_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gender distribution by occupation for the current wave."""
    return analyses.gender_share_by_occupation(read_encoded_responses(spark, data_dir))


def work_interest_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the work interest distribution by occupation for the current wave."""
    return analyses.work_interest_by_occupation(read_encoded_responses(spark, data_dir))


def treatment_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the treatment distribution by country from the encoded CSV."""
    return analyses.treatment_by_country(_read_saved_table(spark, data_dir))


def stress_by_self_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growing stress distribution by self-employment status from the encoded CSV."""
    return analyses.stress_by_self_employment(_read_saved_table(spark, data_dir))


def social_weakness_by_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the social weakness distribution by mood swing level from the encoded CSV."""
    return analyses.social_weakness_by_mood(_read_saved_table(spark, data_dir))


def treatment_by_coping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the treatment distribution by coping struggles from the encoded CSV."""
    return analyses.treatment_by_coping(_read_saved_table(spark, data_dir))


def gender_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gender counts by occupation from the encoded CSV, using schema inference."""
    path = ensure_csv_path(spark, data_dir, "coded_responses")
    return analyses.gender_by_occupation(read_inferred_csv(spark, path, ["occupation"]))


def _read_saved_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_encoded(spark, ensure_csv_path(spark, data_dir, "coded_responses"))
