"""Stages of the cleaning pipeline: deduplicate, impute, encode.

Order matters: rows are deduplicated on their raw text, the mode is computed after deduplication,
and duplicates introduced by imputation or encoding are kept.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from crosstally.functions.dates import (
    day_name,
    month_of,
    parse_timestamp,
    try_parse_form_timestamp,
    season,
)
from crosstally.functions.recoding import recode
from crosstally.operators.cleaning import select_columns
from crosstally.operators.duplicates import group_duplicates
from crosstally.operators.encoding import encode_ordinal
from crosstally.operators.imputation import impute_mode
from crosstally.operators.packing import PackedRows
from crosstally.questionnaire import CODED_COLUMNS, MISSING_MARKERS, RAW_COLUMNS, SCALES
from crosstally.sources.tables import read_table

# The only question whose missing values the study imputes.
IMPUTED_QUESTION = "self_employed"
UNIMPUTED_SCALES = {
    name: scale for name, scale in SCALES.items() if name != IMPUTED_QUESTION
}


def preprocess(raw_df: DataFrame, time_format: str | None = None) -> DataFrame:
    """Build the full pipeline as one lazy plan, with one scan and one shuffle of the responses."""
    return impute_and_encode(deduplicate(raw_df), parse_submission_time(time_format))


def deduplicate(raw_df: DataFrame) -> PackedRows:
    """Convert missing markers to null and deduplicate rows, counting occurrences in ``copies``."""
    return group_duplicates(
        select_columns(raw_df, RAW_COLUMNS), SCALES, MISSING_MARKERS
    )


def impute(deduped_df: DataFrame) -> DataFrame:
    """Impute missing self-employment values with the mode of the raw text."""
    return impute_mode(deduped_df, [IMPUTED_QUESTION])


def encode(
    responses: DataFrame, time: Column | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode the remaining string answers, parse the timestamp, and add its weekday and season.

    Columns outside the encoded schema are dropped unless listed in ``keep``.
    """
    string_cols = [
        name for name, dtype in responses.dtypes if name in SCALES and dtype == "string"
    ]
    return (
        encode_ordinal(responses, {name: SCALES[name] for name in string_cols})
        .withColumn("submitted", parse_submission_time() if time is None else time)
        .withColumns(
            {"day_name": day_name("submitted"), "season": season(month_of("submitted"))}
        )
        .transform(select_columns, [*keep, *CODED_COLUMNS])
    )


def impute_and_encode(packed_rows: PackedRows, time: Column) -> DataFrame:
    """Impute and encode rows. Only the imputed question needs its text; others unpack as codes."""
    return encode(impute(packed_rows.unpack(UNIMPUTED_SCALES)), time)


def parse_submission_time(time_format: str | None = None) -> Column:
    """Parse the ``submitted`` column as a timestamp.

    By default, values that do not match the survey form's format become null. If ``time_format``
    is given, values that do not match it fail the job.
    """
    if time_format:
        return parse_timestamp("submitted", time_format)
    return try_parse_form_timestamp("submitted")


def is_yes(question: str) -> Column:
    """Convert a Yes/No answer to a boolean, or null for any other value."""
    return recode(question, {"No": False, "Yes": True})


def read_distinct_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the current wave, keeping the answers as strings."""
    return deduplicate(read_table(spark, data_dir, "responses")).unpack().drop("copies")


def read_encoded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, deduplicate and encode the current wave, without imputation."""
    return encode(deduplicate(read_table(spark, data_dir, "responses")).unpack(SCALES))
