"""The study's fourteen analyses. Each transforms the encoded table into the data for one chart.

Each analysis is independent and consists of a single aggregation followed by group-level
calculations. Handling of missing values and empty cells is part of each published definition,
so the differences between analyses are intentional.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lit, row_number

from crosstally.functions.dates import SEASONS
from crosstally.functions.numbers import percentage, round_half_even, round_half_up
from crosstally.functions.recoding import interaction_label, recode
from crosstally.functions.statistics import chi_square_tail, yates_chi_square
from crosstally.operators.cleaning import nullify_off_scale, require_columns
from crosstally.operators.encoding import relabel_groups
from crosstally.operators.ordering import (
    descending_order,
    reindex_rows,
    sort_by_category,
    sort_by_measure,
)
from crosstally.operators.reshaping import melt, pivot_counts, row_total, share_table
from crosstally.operators.summaries import (
    group_means,
    group_sem,
    group_stats,
    add_confidence_interval,
    add_sem_by_group_count,
)
from crosstally.questionnaire import (
    ANSWERS,
    OUTCOMES,
    SCALES,
    answer_columns,
    get_valid_codes,
)

# Chart labels for the work_interest and family_history codes.
INTEREST_LABELS = {1: "No Interest", 2: "Maybe Interest", 3: "Interest"}
HISTORY_LABELS = {0: "No Family History", 1: "Family History"}

# Heat map column names by days_indoors code, ordered from least to most time indoors.
INDOORS_COLUMNS = {
    5: "go_out_pct",
    1: "days_1_14_pct",
    2: "days_15_30_pct",
    3: "days_31_60_pct",
    4: "over_2_months_pct",
}

# The stacked charts show a three-point scale in alphabetical order.
STACKED_COLUMNS = {2: "maybe_pct", 1: "no_pct", 3: "yes_pct"}

TREATMENT_COLUMNS = answer_columns("treatment", "_pct")


def treatment_by_interest_and_history(coded: DataFrame) -> DataFrame:
    """Compute the treatment rate and 95% margin of error by work interest and family history.

    Rows are sorted by descending rate. Unknown work interest defaults to "Interest", and unknown
    family history to "No Family History".
    """
    interaction = interaction_label(
        recode("work_interest", INTEREST_LABELS, default=INTEREST_LABELS[3]),
        recode("family_history", HISTORY_LABELS, default=HISTORY_LABELS[0]),
    )
    labelled_df = nullify_off_scale(coded, get_valid_codes("treatment")).withColumn(
        "interaction", interaction
    )
    # An unpartitioned window is safe here because there are at most six groups.
    rank_window = Window.orderBy(*descending_order("mean", ["interaction"]))
    rates_df = add_confidence_interval(
        group_sem(labelled_df, ["interaction"], "treatment")
    ).select(
        row_number().over(rank_window).alias("place"),
        "interaction",
        "mean",
        "sem",
        "margin",
    )
    return sort_by_measure(rates_df, "mean", ["interaction"])


def outcomes_by_family_history(coded: DataFrame) -> DataFrame:
    """Compute the means of coping struggles, mood swings and treatment by family history."""
    measures = ["coping_struggles", "mood_swings", "treatment"]
    means_df = group_means(
        nullify_off_scale(coded, get_valid_codes(*measures)),
        ["family_history"],
        measures,
    )
    return relabel_groups(means_df, "family_history", HISTORY_LABELS)


def treatment_by_gender(coded: DataFrame) -> DataFrame:
    """Compute the treatment rate by gender, with a Yates-corrected chi-square test."""
    valid_df = nullify_off_scale(coded, get_valid_codes("treatment"))
    stats_df = group_stats(
        valid_df, ["gender"], "treatment", ["mean", "n", "std", "sem", "sum"]
    )
    # An unpartitioned window is safe here because there is only one row per gender.
    global_window = Window.partitionBy()

    def cell_count(gender: str, count_expr: str) -> Column:
        return expr(f"sum(IF(gender = '{gender}', coalesce({count_expr}, 0), 0))").over(
            global_window
        )

    contingency_cells = {
        "a": cell_count("Female", "n - sum"),
        "b": cell_count("Female", "sum"),
        "c": cell_count("Male", "n - sum"),
        "d": cell_count("Male", "sum"),
    }
    return (
        relabel_groups(stats_df, "gender", ANSWERS["gender"])
        .withColumns(contingency_cells)
        .withColumn("chi2", yates_chi_square(*map(col, contingency_cells)))
        .withColumn("p_value", chi_square_tail(col("chi2"), lit(1)))
        .drop("sum", *contingency_cells)
    )


def outcomes_by_days_indoors(coded: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and two SEM variants of each outcome by days indoors."""
    valid_df = nullify_off_scale(coded, get_valid_codes(*OUTCOMES))
    stats_df = group_stats(valid_df, ["days_indoors"], OUTCOMES, ["mean", "std", "sem"])
    labelled_df = relabel_groups(stats_df, "days_indoors", ANSWERS["days_indoors"])
    suffixes = ("mean", "std", "sem", "sem_by_groups")
    result_df = add_sem_by_group_count(labelled_df, OUTCOMES).select(
        "days_indoors",
        *(f"{outcome}_{suffix}" for outcome in OUTCOMES for suffix in suffixes),
    )
    return sort_by_category(result_df, "days_indoors", list(SCALES["days_indoors"]))


def history_by_country(coded: DataFrame) -> DataFrame:
    """Compute counts and rounded percentages of mental health history answers by country."""
    question = "mental_health_history"
    count_cols = answer_columns(question, "_count")
    pct_cols = answer_columns(question, "_pct")
    return (
        pivot_counts(coded, ["country"], question, count_cols)
        .withColumn("total", row_total(list(count_cols.values())))
        .withColumns(
            {
                pct_cols[code]: round_half_even(
                    percentage(count_cols[code], "total"), 2
                )
                for code in count_cols
            }
        )
    )


def treatment_by_season(coded: DataFrame) -> DataFrame:
    """Compute the treatment distribution by season. Seasons without answers get null values."""
    shares_df = share_table(coded, "season", "treatment", TREATMENT_COLUMNS)
    return reindex_rows(shares_df, "season", SEASONS)


def days_indoors_by_season(coded: DataFrame) -> DataFrame:
    """Compute the distribution of days indoors for each of the four seasons."""
    shares_df = share_table(coded, "season", "days_indoors", INDOORS_COLUMNS)
    return reindex_rows(shares_df, "season", SEASONS)


def gender_share_by_occupation(coded: DataFrame) -> DataFrame:
    """Compute the distribution of known genders by occupation. Empty cells are null."""
    return share_table(
        coded, "occupation", "gender", answer_columns("gender", "_pct"), absent=None
    )


def work_interest_by_occupation(coded: DataFrame) -> DataFrame:
    """Compute the work interest distribution by occupation. Empty cells are null."""
    return share_table(
        coded, "occupation", "work_interest", STACKED_COLUMNS, absent=None
    )


def treatment_by_country(coded: DataFrame) -> DataFrame:
    """Compute the treatment distribution by country."""
    return share_table(coded, "country", "treatment", TREATMENT_COLUMNS)


def stress_by_self_employment(coded: DataFrame) -> DataFrame:
    """Compute the growing stress distribution by self-employment status. Empty cells are null."""
    shares_df = share_table(
        coded, "self_employed", "growing_stress", STACKED_COLUMNS, absent=None
    )
    return relabel_groups(shares_df, "self_employed", ANSWERS["self_employed"])


def social_weakness_by_mood(coded: DataFrame) -> DataFrame:
    """Compute the social weakness distribution by mood swing level, in long format."""
    shares_df = share_table(
        coded, "mood_swings", "social_weakness", ANSWERS["social_weakness"]
    )
    labelled_df = relabel_groups(shares_df, "mood_swings", ANSWERS["mood_swings"])
    return melt(labelled_df, ["mood_swings"], "social_weakness", "pct")


def treatment_by_coping(coded: DataFrame) -> DataFrame:
    """Compute the treatment distribution for respondents with and without coping struggles."""
    shares_df = share_table(coded, "coping_struggles", "treatment", TREATMENT_COLUMNS)
    return relabel_groups(shares_df, "coping_struggles", ANSWERS["coping_struggles"])


def gender_by_occupation(coded: DataFrame) -> DataFrame:
    """Compute female and male counts, totals and rounded percentages by occupation.

    Unlike :func:`gender_share_by_occupation`, this includes every row: unknown gender defaults to
    male, and null occupations form their own group. The total and percentages are null if an
    occupation has no rows for one of the genders.
    """
    require_columns(coded, ["occupation", "gender"], source="The encoded table")
    labelled_df = coded.withColumn(
        "gender", recode("gender", {0: "female"}, default="male")
    )
    count_cols = {"female": "female", "male": "male"}
    return (
        pivot_counts(
            labelled_df,
            ["occupation"],
            "gender",
            count_cols,
            absent=None,
            keep_null_keys=True,
        )
        .withColumn("total", row_total(list(count_cols), skip_nulls=False))
        .withColumns(
            {
                f"{name}_pct": round_half_up(percentage(name, "total"), 2)
                for name in count_cols
            }
        )
    )
