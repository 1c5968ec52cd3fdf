"""Anonymize the encoded responses for public release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from crosstally.operators.anonymity import mask_rare_profiles, require_anonymity
from crosstally.operators.cleaning import nullify_off_scale
from crosstally.operators.lookups import lookup_join
from crosstally.questionnaire import CODES, QUESTIONS
from crosstally.runtime.workspace import create_scratch_folder
from crosstally.sources.csv_files import write_csv
from crosstally.sources.tables import read_table

MIN_GROUP_SIZE = 5
QUASI_IDENTIFIERS = ("year_number", "gender", "world_region", "country", "occupation")
SUPPRESSED_COLUMNS_BY_LEVEL = (
    (),
    ("occupation",),
    ("occupation", "country"),
    QUASI_IDENTIFIERS,
)


def release_public_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the encoded responses, masking quasi-identifiers for k-anonymity (k=5)."""
    coded_df = nullify_off_scale(read_table(spark, data_dir, "coded_responses"), CODES)
    regions_df = read_table(spark, data_dir, "countries").select(
        "country", "world_region"
    )
    enriched_df = lookup_join(coded_df, regions_df, ["country"]).withColumn(
        "year_number", year("submitted")
    )
    masked_df = mask_rare_profiles(
        enriched_df, QUASI_IDENTIFIERS, SUPPRESSED_COLUMNS_BY_LEVEL, MIN_GROUP_SIZE
    )
    answer_cols = [
        question for question in QUESTIONS if question not in QUASI_IDENTIFIERS
    ]
    public_df = masked_df.select("mask_level", *QUASI_IDENTIFIERS, *answer_cols)
    require_anonymity(public_df, QUASI_IDENTIFIERS, MIN_GROUP_SIZE)
    write_csv(public_df, output_dir or create_scratch_folder(spark, "public-table"))
    return public_df
