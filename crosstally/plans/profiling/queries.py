"""Exact profiling queries. Unless otherwise noted, they use the deduplicated current wave."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from crosstally.functions.dates import (
    day_name,
    month_of,
    try_parse_form_timestamp,
    season,
)
from crosstally.functions.numbers import percentage
from crosstally.functions.recoding import value_at
from crosstally.operators import profiling
from crosstally.operators.duplicates import count_duplicates_by_hash, duplicate_count
from crosstally.operators.ordering import preview
from crosstally.plans.interchange.files import ensure_csv_path, read_export
from crosstally.plans.preparation import stages
from crosstally.plans.preparation.stages import read_distinct_responses, is_yes
from crosstally.questionnaire import CODED_COLUMNS, QUESTIONS, RAW_COLUMNS, SCALES
from crosstally.runtime.workspace import materialize
from crosstally.sources.tables import read_table


def profile_stages(raw_df: DataFrame) -> DataFrame:
    """Count rows, duplicates and per-column nulls at the raw, distinct and imputed stages."""
    counted_df = stages.deduplicate(raw_df).stored().unpack()
    deduped_df = counted_df.drop("copies")
    question = stages.IMPUTED_QUESTION
    mode = lit(profiling.column_modes(deduped_df, [question]).first()[0])
    imputed_col = coalesce(question, mode)
    # Imputation can only create duplicates among rows whose resulting value is the mode.
    mode_rows_df = deduped_df.filter(imputed_col == mode).drop(question)
    remaining_duplicates = lit(count_duplicates_by_hash(deduped_df)).cast("long")

    def build_stage_profile(
        stage: str, weight_sql: str, overrides: dict[str, Column]
    ) -> Column:
        def count_where(condition: Column) -> Column:
            return coalesce(F.sum(when(condition, expr(weight_sql))), lit(0))

        non_null_counts = [
            count_where(isnotnull(overrides.get(name, name))) for name in RAW_COLUMNS
        ]
        return struct(
            lit(stage).alias("stage"),
            count_where(lit(True)).alias("row_count"),
            array(*non_null_counts).alias("filled_counts"),
        )

    stage_profiles = array(
        build_stage_profile("raw", "copies", {}),
        build_stage_profile("distinct", "1", {}),
        build_stage_profile("imputed", "1", {question: imputed_col}),
    )
    num_duplicates = (
        when(col("stage") == "raw", col("row_count") - col("different"))
        .when(col("stage") == "distinct", remaining_duplicates)
        .otherwise(
            remaining_duplicates + duplicate_count(mode_rows_df, SCALES).scalar()
        )
    )
    return (
        counted_df.agg(stage_profiles.alias("stages"), count("*").alias("different"))
        .select("different", inline("stages"))
        .select("*", posexplode("filled_counts").alias("position", "filled_count"))
        .select(
            "stage",
            value_at(col("position"), RAW_COLUMNS).alias("column_name"),
            expr("position + 1 AS ordinal"),
            "row_count",
            num_duplicates.alias("surplus_rows"),
            "filled_count",
            expr("row_count - filled_count AS null_count"),
        )
    )


def earliest_responses(raw_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` distinct responses, ordered by timestamp and then by raw values.

    The ``n``-th distinct timestamp is an upper bound that needs only a single-column scan.
    Filtering on it first avoids deduplicating the whole table.
    """
    timestamp = try_parse_form_timestamp("submitted")
    timestamps_df = raw_df.select(timestamp.alias("time")).distinct()
    earliest_df = timestamps_df.orderBy(asc_nulls_last("time")).limit(n)
    cutoff = earliest_df.agg(when(count("time") == n, F.max("time"))).scalar()
    candidates_df = raw_df.filter(cutoff.isNull() | (timestamp <= cutoff))
    sort_keys = [timestamp.asc_nulls_last(), *map(asc_nulls_last, RAW_COLUMNS)]
    return preview(
        stages.deduplicate(candidates_df).unpack().drop("copies"), sort_keys, n
    )


def profile_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the current wave's CSV export before and after each cleaning stage."""
    return profile_stages(
        read_export(spark, ensure_csv_path(spark, data_dir, "responses"))
    )


def profile_coded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encoded column's position, type and null count, including duplicate rows."""
    return profiling.schema_profile(read_table(spark, data_dir, "coded_responses"))


def preview_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest responses, regardless of storage order."""
    return earliest_responses(read_table(spark, data_dir, "responses"))


def preview_coded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest encoded rows, including duplicates, to inspect the encoding."""
    encoded_df = read_table(spark, data_dir, "coded_responses").select(*CODED_COLUMNS)
    return preview(encoded_df, [asc_nulls_last(name) for name in CODED_COLUMNS])


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's non-null count, distinct count, mode and mode frequency."""
    return profiling.describe_categorical(
        read_distinct_responses(spark, data_dir), RAW_COLUMNS
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each categorical column, flagging answers that cannot be encoded."""
    columns = [name for name in RAW_COLUMNS if name != "submitted"]
    return profiling.distinct_values(
        read_distinct_responses(spark, data_dir), columns, SCALES
    )


def collection_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submission time range and the counts of missing and unparseable timestamps."""
    deduped_df = read_distinct_responses(spark, data_dir)
    return profiling.time_range(
        deduped_df, "submitted", try_parse_form_timestamp("submitted")
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing-value patterns, to distinguish abandoned forms from skipped questions."""
    return profiling.missing_patterns(read_distinct_responses(spark, data_dir))


def breakoff_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the respondents who drop off at each question, and those who skip it and continue."""
    return profiling.breakoff_funnel(
        read_distinct_responses(spark, data_dir), QUESTIONS
    )


def disclosure_risk(
    spark: SparkSession, data_dir: str, smallest_cell: int = 5
) -> DataFrame:
    """Count respondents per country at risk of re-identification by gender and occupation.

    A respondent is exposed if fewer than ``smallest_cell`` people share all three values, and
    unique if nobody else does. Check this before publishing health answers by occupation.
    """
    cell_counts_df = (
        read_distinct_responses(spark, data_dir)
        .groupBy("country", "gender", "occupation")
        .count()
    )
    cell_size = col("count")
    return (
        cell_counts_df.groupBy("country")
        .agg(
            F.sum(cell_size).alias("n"),
            count_if(cell_size == 1).alias("unique_count"),
            F.sum(when(cell_size < smallest_cell, cell_size).otherwise(0)).alias(
                "exposed_count"
            ),
        )
        .withColumn("exposed_pct", percentage("exposed_count", "n"))
    )


def responses_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses per day of the collection period, including days with no responses."""
    date = try_parse_form_timestamp("submitted").cast("date").alias("submitted_date")
    daily_counts_df = materialize(
        read_distinct_responses(spark, data_dir).groupBy(date).count(), "daily-counts"
    )
    date_spine_df = daily_counts_df.selectExpr(
        "explode(sequence(min(submitted_date), max(submitted_date))) AS submitted_date"
    )
    return date_spine_df.join(daily_counts_df, "submitted_date", "left").select(
        "submitted_date",
        day_name("submitted_date").alias("day_name"),
        month_of("submitted_date").alias("month_number"),
        season(month_of("submitted_date")).alias("season"),
        coalesce("count", lit(0)).alias("n"),
    )


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's reported rates before and after deduplication and imputation."""
    counted_df = stages.deduplicate(read_table(spark, data_dir, "responses")).unpack()
    cell_counts_df = materialize(
        counted_df.groupBy("country", "self_employed", "treatment").agg(
            F.sum("copies").alias("raw"), count("copies").alias("kept")
        ),
        "answer-cells",
    )
    value_counts_df = cell_counts_df.groupBy("self_employed").agg(
        F.sum("kept").alias("n")
    )
    mode = value_counts_df.agg(
        profiling.mode_from_counts("self_employed", "n")
    ).scalar()

    def compute_yes_pct(question: str, count_col: str) -> Column:
        answered_yes = is_yes(question)
        row_count = col(count_col)
        return percentage(
            F.sum(answered_yes.cast("int") * row_count),
            F.sum(when(answered_yes.isNotNull(), row_count)),
        )

    return (
        cell_counts_df.withColumn("filled", coalesce("self_employed", mode))
        .groupBy("country")
        .agg(
            F.sum("raw").alias("raw_rows"),
            F.sum("kept").alias("distinct_rows"),
            expr("sum(IF(self_employed <=> filled, 0, kept)) AS imputed_rows"),
            compute_yes_pct("treatment", "raw").alias("treated_raw_pct"),
            compute_yes_pct("treatment", "kept").alias("treated_distinct_pct"),
            compute_yes_pct("self_employed", "kept").alias("self_employed_before_pct"),
            compute_yes_pct("filled", "kept").alias("self_employed_after_pct"),
        )
    )
