"""Count and rate queries. All encoded table rows are used, but off-scale codes are ignored."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    expr,
    max_by,
    min_by,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
)

from crosstally.functions.dates import WEEKDAYS, month_index
from crosstally.functions.numbers import format_label, percentage
from crosstally.functions.recoding import value_at
from crosstally.operators.cleaning import (
    drop_null_keys,
    filter_on_scale,
    nullify_missing_markers,
    nullify_off_scale,
)
from crosstally.operators.duplicates import drop_duplicate_rows
from crosstally.operators.ordering import descending_order, number_rows
from crosstally.operators.reshaping import (
    melt,
    pivot_counts,
    pivot_observed,
    row_total,
    share_table,
)
from crosstally.operators.summaries import (
    code_frequencies,
    add_confidence_interval,
    stats_by_measure,
)
from crosstally.questionnaire import (
    ANSWERS,
    CODES,
    MESSAGE_PRECEDENCE,
    MISSING_MARKERS,
    OUTCOMES,
    QUESTIONS,
    SCALES,
    answer_columns,
    get_valid_codes,
)
from crosstally.sources.tables import read_table

BREAKDOWNS = ("country", "occupation", "season", "day_name")


def weekday_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by country and weekday, with zero-filled cells and row totals."""
    weekday_cols = {day: day.lower() for day in WEEKDAYS}
    counts_df = pivot_counts(
        _read_coded_responses(spark, data_dir), ["country"], "day_name", weekday_cols
    )
    return counts_df.withColumn("total", row_total(list(weekday_cols.values())))


def pivot_observed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by occupation, with one zero-filled column per observed country."""
    return pivot_observed(
        _read_coded_responses(spark, data_dir), ["occupation"], "country"
    )


def melt_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the feed to one row per message and question, dropping withdrawals and duplicates."""
    keys = ["message_id", "response_id"]
    submissions_df = read_table(spark, data_dir, "response_feed").filter(
        "NOT withdrawn"
    )
    deduplicated_df = drop_duplicate_rows(
        submissions_df.select(*keys, *QUESTIONS), SCALES, MISSING_MARKERS
    )
    return melt(deduplicated_df, keys, "question", "answer")


def answer_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes from one answer to another per question, to help identify unclear questions.

    Compares the first and latest versions of each response. Withdrawn responses are excluded.
    """
    feed_df = nullify_missing_markers(
        read_table(spark, data_dir, "response_feed"), MISSING_MARKERS
    )
    answers = array(*QUESTIONS)
    precedence = struct(*MESSAGE_PRECEDENCE)
    is_submission = ~col("withdrawn")
    return (
        feed_df.groupBy("response_id")
        .agg(
            min_by(answers, when(is_submission, precedence)).alias("first"),
            max_by(when(is_submission, answers), precedence).alias("final"),
        )
        .filter("first != final")
        .selectExpr("final", "posexplode(first) AS (place, first_answer)")
        .withColumn("final_answer", expr("final[place]"))
        .filter("first_answer IS DISTINCT FROM final_answer")
        .withColumn("question", value_at(col("place"), QUESTIONS))
        .groupBy("question", "first_answer", "final_answer")
        .agg(count("question").alias("n"))
    )


def history_map_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize mental health history per map country. Countries without answers get nulls."""
    count_cols = answer_columns("mental_health_history", "_count")
    counts_df = pivot_counts(
        _read_coded_responses(spark, data_dir),
        ["country"],
        "mental_health_history",
        count_cols,
    )
    sort_cols = [asc_nulls_last("world_region"), "country"]
    return (
        number_rows(read_table(spark, data_dir, "countries"), sort_cols)
        .join(
            counts_df.withColumn("total", row_total(list(count_cols.values()))),
            "country",
            "left",
        )
        .select(
            col("place").cast("int"),
            "country",
            "world_region",
            "total",
            "yes_count",
            percentage("yes_count", "total").alias("yes_pct"),
        )
    )


def chart_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each segment of the stacked work interest chart. Empty segments get no label."""
    question = "work_interest"
    shares_df = share_table(
        _read_coded_responses(spark, data_dir),
        "occupation",
        question,
        ANSWERS[question],
    )
    label = format_label(col("pct"), decimals=1, suffix="%", positive_only=True)
    return melt(shares_df, ["occupation"], question, "pct").withColumn(
        "pct_label", label
    )


def group_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics and 95% confidence intervals per outcome, country and occupation."""
    valid_df = nullify_off_scale(
        _read_coded_responses(spark, data_dir), get_valid_codes(*OUTCOMES)
    )
    stats_df = stats_by_measure(
        valid_df,
        ["country", "occupation"],
        OUTCOMES,
        ["n", "mean", "std", "sem"],
        name="outcome",
    )
    return add_confidence_interval(stats_df).drop("margin")


def rank_occupations_by_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all occupations, including write-ins, by descending treatment rate."""
    counts_df = _treatment_counts(_read_coded_responses(spark, data_dir), "occupation")
    rates_df = counts_df.withColumn("mean", try_divide("treated", "n"))
    return number_rows(rates_df, descending_order("mean", ["occupation"]))


def banner_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate every question by country, occupation, season and weekday."""
    unpivoted_df = _read_coded_responses(spark, data_dir).unpivot(
        list(QUESTIONS), list(BREAKDOWNS), "breakdown", "group_label"
    )
    return code_frequencies(unpivoted_df, CODES, ["breakdown", "group_label"]).filter(
        "n > 0"
    )


def treatment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute treatment rates with all subtotals by geography, gender and season.

    Responses are pre-aggregated at the finest grain before being joined to the country table and
    expanded into twelve grouping sets. A null key marks a subtotal over that dimension.
    """
    valid_df = filter_on_scale(
        _read_coded_responses(spark, data_dir), get_valid_codes("gender", "treatment")
    )
    regions_df = drop_null_keys(
        read_table(spark, data_dir, "countries"), ["world_region"]
    )
    geo_levels = [[], ["world_region"], ["world_region", "country"]]
    grouping_sets = [
        [*geography, *gender, *season]
        for geography, gender, season in product(
            geo_levels, [[], ["gender"]], [[], ["season"]]
        )
    ]
    return (
        _treatment_counts(valid_df, "country", "gender", "season")
        .join(regions_df, "country")
        .groupingSets(grouping_sets, "world_region", "country", "gender", "season")
        .agg(F.sum("n").alias("n"), F.sum("treated").alias("treated"))
        .filter("n > 0")
        .withColumn("yes_pct", percentage("treated", "n"))
    )


def monthly_treatment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly, three-month rolling and prior-year treatment rates by country.

    Window frames range over calendar months rather than rows, so months without data still count
    toward the frame.
    """
    valid_df = filter_on_scale(
        _read_coded_responses(spark, data_dir), get_valid_codes("treatment")
    )
    with_month_df = valid_df.withColumn(
        "month_start", trunc(to_date("submitted"), "month")
    )
    country_window = Window.partitionBy("country").orderBy("month_index")

    def rate_between(start_offset: int, end_offset: int) -> Column:
        frame = country_window.rangeBetween(start_offset, end_offset)
        return percentage(F.sum("treated").over(frame), F.sum("n").over(frame))

    return (
        _treatment_counts(with_month_df, "country", "month_start")
        .withColumn("month_index", month_index("month_start"))
        .withColumns(
            {
                "yes_pct": percentage("treated", "n"),
                "rolling_pct": rate_between(-2, 0),
                "prior_year_pct": rate_between(-12, -12),
            }
        )
        .drop("month_index")
    )


def _read_coded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "coded_responses")


def _treatment_counts(coded: DataFrame, *keys: str) -> DataFrame:
    """Count valid treatment answers (``n``) and "Yes" answers (``treated``) per group."""
    return (
        drop_null_keys(coded, keys)
        .groupBy(*keys)
        .agg(
            expr("count_if(treatment IN (0, 1)) AS n"),
            expr("count_if(treatment = 1) AS treated"),
        )
    )
