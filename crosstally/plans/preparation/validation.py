"""Quarantine raw responses with invalid values that downstream steps would silently drop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when

from crosstally.functions.dates import try_parse_form_timestamp
from crosstally.functions.recoding import is_one_of, concat_matching_names
from crosstally.operators.cleaning import nullify_missing_markers
from crosstally.operators.lookups import lookup_join
from crosstally.operators.profiling import row_count
from crosstally.questionnaire import MISSING_MARKERS, RAW_COLUMNS, SCALES
from crosstally.runtime.session import wide_codegen_scope
from crosstally.sources.outputs import run_folder, save_report, save_table
from crosstally.sources.tables import read_table


def find_faults(raw_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Add ``faults``, listing columns with an unparseable time, unknown country or invalid answer.

    Missing values always pass validation.
    """
    known_countries_df = countries_df.select("country", lit(True).alias("on_map"))
    checks = {
        "submitted": isnotnull("submitted")
        & try_parse_form_timestamp("submitted").isNull(),
        "country": isnotnull("country") & isnull("on_map"),
        **{question: ~is_one_of(question, scale) for question, scale in SCALES.items()},
    }
    invalid_columns = concat_matching_names(
        {name: checks[name] for name in RAW_COLUMNS if name in checks}
    )
    return (
        lookup_join(
            nullify_missing_markers(raw_df, MISSING_MARKERS),
            known_countries_df,
            ["country"],
        )
        .select(*RAW_COLUMNS, invalid_columns.alias("faults"))
        .withColumn("fault_count", expr("IF(faults = '', 0, size(split(faults, ',')))"))
    )


def quarantine_invalid(
    raw_df: DataFrame, countries_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write responses to accepted and quarantined partitions, and return the quarantined rows.

    Both are written in one pass, with no sort. Fails if the output and input row counts differ.
    """
    status = when(col("fault_count") > 0, "quarantined").otherwise("accepted")
    validated_df = find_faults(raw_df, countries_df).withColumn("verdict", status)
    with wide_codegen_scope(raw_df.sparkSession):
        written_df = save_table(validated_df, f"{output_dir}/responses", "verdict")

    counts = {"accepted": 0, "quarantined": 0} | dict(
        written_df.groupBy("verdict").count().collect()
    )
    (input_count,) = row_count(raw_df).first()
    if sum(counts.values()) != input_count:
        raise RuntimeError(f"Read {input_count} responses but wrote {counts}")
    save_report(
        raw_df.sparkSession,
        f"{output_dir}/validation.json",
        {"input": input_count, **counts},
    )
    return written_df.filter("verdict = 'quarantined'").drop("verdict")


def validate_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the current wave and return quarantined rows, each listing its invalid columns."""
    return quarantine_invalid(
        read_table(spark, data_dir, "responses"),
        read_table(spark, data_dir, "countries"),
        run_folder(spark, output_dir),
    )
