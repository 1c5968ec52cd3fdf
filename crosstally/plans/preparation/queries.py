"""Standalone cleaning steps that each run over the full table."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators import imputation
from crosstally.operators.cleaning import (
    drop_null_keys,
    filter_on_scale,
    nullify_missing_markers,
    select_columns,
)
from crosstally.operators.encoding import replace_by_table, translate_by_table
from crosstally.plans.preparation.stages import (
    IMPUTED_QUESTION,
    deduplicate,
    read_distinct_responses,
)
from crosstally.questionnaire import CODES, MISSING_MARKERS, QUESTIONS, RAW_COLUMNS
from crosstally.sources.tables import read_table

_GROUPING_KEYS = ("country", "occupation")


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw responses, each with its occurrence count."""
    return deduplicate(read_table(spark, data_dir, "responses")).unpack()


def impute_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing answers in the deduplicated responses with each question's mode."""
    deduped_df = read_distinct_responses(spark, data_dir)
    return imputation.impute_mode(deduped_df, QUESTIONS, count_as="cells_filled")


def impute_mode_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute self-employment with the country/occupation mode, falling back to the global mode."""
    deduped_df = deduplicate(read_table(spark, data_dir, "responses")).stored().unpack()
    imputed_df = imputation.impute_mode_by_group(
        deduped_df, IMPUTED_QUESTION, _GROUPING_KEYS
    )
    return imputed_df.drop("copies")


def encode_with_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all responses using the codebook table, so form changes need no code changes.

    ``unmapped`` counts the answers in each row that are not in the codebook.
    """
    responses_df = nullify_missing_markers(
        read_table(spark, data_dir, "responses"), MISSING_MARKERS
    )
    codebook_df = read_table(spark, data_dir, "codebook").select(
        "question", "answer", "code"
    )
    return translate_by_table(responses_df, codebook_df, QUESTIONS, count_as="unmapped")


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the codes in the encoded table with the codebook's display labels."""
    labels_df = read_table(spark, data_dir, "codebook").select(
        "question", "code", "display_label"
    )
    return translate_by_table(
        read_table(spark, data_dir, "coded_responses"), labels_df, QUESTIONS
    )


def replace_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the spelling fixes to all raw responses, leaving other values unchanged."""
    responses_df = read_table(spark, data_dir, "responses")
    fixes_df = read_table(spark, data_dir, "spelling_fixes")
    return replace_by_table(
        responses_df,
        fixes_df.select("column_name", "old_text", "new_text"),
        RAW_COLUMNS,
        count_as="cells_changed",
    )


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encoded rows with non-null keys and valid answers, so analyses share a denominator."""
    encoded_df = read_table(spark, data_dir, "coded_responses")
    answers_df = select_columns(encoded_df, [*_GROUPING_KEYS, *QUESTIONS])
    return filter_on_scale(drop_null_keys(answers_df, _GROUPING_KEYS), CODES)
