"""Statistical tests. Each reduces the responses to cell counts in its first aggregation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    expr,
    least,
    lit,
    row_number,
    size,
)

from crosstally.functions.statistics import (
    chi_square_tail,
    statistics_from_moments,
    two_proportion_z,
    yates_chi_square,
)
from crosstally.operators import independence
from crosstally.operators.association import find_frequent_conditions
from crosstally.operators.cleaning import (
    drop_null_keys,
    filter_on_scale,
    nullify_off_scale,
)
from crosstally.operators.encoding import replace_values
from crosstally.operators.ordering import descending_order
from crosstally.operators.pairs import (
    PAIR,
    all_codes,
    pair_chi_squares,
    pair_correlations,
    pair_counts,
)
from crosstally.operators.reliability import item_reliability
from crosstally.operators.stratification import (
    fourfold_counts,
    homogeneity_test,
    standardized_rates,
    stratified_odds_ratios,
)
from crosstally.operators.summaries import code_frequencies, add_confidence_interval
from crosstally.plans.preparation.stages import preprocess
from crosstally.questionnaire import CODES, QUESTIONS, SCALES, SYMPTOMS, get_valid_codes
from crosstally.sources.tables import read_table

# Binary questions whose association with treatment may be confounded by country and occupation.
EXPOSURES = ("gender", "self_employed", "family_history", "coping_struggles")

_GO_OUT_DAILY_CODE = SCALES["days_indoors"]["Go out Every day"]
_ORDINAL_CODES = CODES | {"days_indoors": range(_GO_OUT_DAILY_CODE)}


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed counts, expected counts and residuals for occupation by time indoors."""
    return independence.contingency_table(
        _read_coded_responses(spark, data_dir),
        "occupation",
        "days_indoors",
        CODES["days_indoors"],
    )


def chi_square_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chi-square test of independence and Cramér's V for each question pair."""
    return pair_chi_squares(_read_coded_responses(spark, data_dir), CODES)


def breakdown_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each question for association with country, season and weekday, with effect sizes.

    Occupation is excluded because its long tail of free-text values is too sparse for this test.
    """
    unpivoted_df = _read_coded_responses(spark, data_dir).unpivot(
        list(QUESTIONS), ["country", "season", "day_name"], "breakdown", "group_label"
    )
    counts_df = code_frequencies(
        unpivoted_df, CODES, ["breakdown", "group_label"]
    ).filter("n > 0")
    return independence.chi_square_test(
        counts_df,
        "group_label",
        "code",
        all_codes(CODES),
        by=["breakdown", "question"],
        weight="n",
    )


def scale_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the internal consistency of the symptom questions for use as a summed score."""
    items = {question: _ORDINAL_CODES[question] for question in SYMPTOMS}
    return item_reliability(
        _recode_days_indoors(_read_coded_responses(spark, data_dir)), items
    )


def answer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear and rank correlations for each question pair."""
    return pair_correlations(
        _recode_days_indoors(_read_coded_responses(spark, data_dir)), _ORDINAL_CODES
    )


def treatment_answer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for seeking treatment from answer sets with at least 1% support."""
    valid_df = filter_on_scale(
        _read_coded_responses(spark, data_dir), get_valid_codes("treatment")
    )
    total_count, treated_count = valid_df.selectExpr(
        "count(*)", "count_if(treatment = 1)"
    ).first()
    questions = [question for question in CODES if question != "treatment"]
    is_treated = col("treatment") == 1
    min_support_count = -(-total_count // 100)
    itemsets_df = find_frequent_conditions(
        valid_df, get_valid_codes(*questions), is_treated, min_support_count
    )
    answers = array_compact(
        array(*(concat(lit(f"{name}="), name) for name in questions))
    )
    return itemsets_df.select(
        array_join(answers, ",").alias("answers"),
        size(answers).alias("answer_count"),
        "n",
        col("hits").alias("treated"),
        expr("hits / n AS confidence"),
        expr(
            f"try_divide(hits / n, try_divide({treated_count}, {total_count})) AS lift"
        ),
    )


def interaction_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each question pair's answer combinations by treatment rate, with 95% error margins."""
    valid_df = filter_on_scale(
        _read_coded_responses(spark, data_dir), get_valid_codes("treatment")
    )
    predictor_codes = get_valid_codes(
        *(question for question in QUESTIONS if question != "treatment")
    )
    counts_df = pair_counts(valid_df, predictor_codes, {"code_sum": col("treatment")})
    # For 0/1 codes, the sum of squares equals the sum.
    moments_df = counts_df.withColumn("square_sum", col("code_sum"))
    rank_window = Window.partitionBy(*PAIR).orderBy(
        *descending_order("mean", ["code_a", "code_b"])
    )
    return (
        add_confidence_interval(moments_df.withColumns(statistics_from_moments()))
        .select(*PAIR, "code_a", "code_b", "n", "mean", "sem", "margin")
        .withColumn("place", row_number().over(rank_window))
    )


def gender_test_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test gender and treatment for independence per country, with a Bonferroni correction."""
    valid_df = filter_on_scale(
        _read_coded_responses(spark, data_dir), get_valid_codes("gender", "treatment")
    )
    tests_df = (
        drop_null_keys(valid_df, ["country"])
        .groupBy("country")
        .agg(fourfold_counts("gender", "treatment").alias("cells"))
        .select("country", "cells.*")
        .select(
            "country",
            expr("c + d AS female_n"),
            expr("a + b AS male_n"),
            expr("try_divide(c, c + d) AS female_mean"),
            expr("try_divide(a, a + b) AS male_mean"),
            yates_chi_square(*map(col, "abcd")).alias("chi2"),
        )
    )
    test_count = tests_df.selectExpr("count_if(female_n + male_n > 0)").scalar()
    return tests_df.withColumn(
        "p_value", chi_square_tail(col("chi2"), lit(1))
    ).withColumn("p_adjusted", least(col("p_value") * test_count, lit(1.0)))


def adjusted_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute treatment odds ratios, both crude and adjusted for country and occupation."""
    return stratified_odds_ratios(
        _read_coded_responses(spark, data_dir),
        EXPOSURES,
        "treatment",
        strata=["country", "occupation"],
    )


def standardized_treatment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's treatment count with the count expected from its respondent mix."""
    valid_df = nullify_off_scale(
        _read_coded_responses(spark, data_dir), get_valid_codes(*EXPOSURES)
    )
    return standardized_rates(valid_df, "country", "treatment", strata=EXPOSURES)


def interaction_fit_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test per country whether work interest modifies the family history-treatment association."""
    return homogeneity_test(
        _read_coded_responses(spark, data_dir),
        exposure="family_history",
        outcome="treatment",
        modifier="work_interest",
        levels=CODES["work_interest"],
        by=["country"],
    )


def wave_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare answer percentages between the earlier and cleaned current waves using z-scores."""

    def compute_frequencies(wave: str, coded_df: DataFrame) -> DataFrame:
        renames = {"n": f"{wave}_n", "base_n": f"{wave}_base", "pct": f"{wave}_pct"}
        return code_frequencies(coded_df, CODES).withColumnsRenamed(renames)

    earlier_df = compute_frequencies("earlier", _read_coded_responses(spark, data_dir))
    current_df = compute_frequencies(
        "current", preprocess(read_table(spark, data_dir, "responses"))
    )
    count_cols = map(col, ["earlier_n", "earlier_base", "current_n", "current_base"])
    return earlier_df.join(current_df, ["question", "code"]).select(
        "question",
        "code",
        "earlier_n",
        "current_n",
        "earlier_pct",
        "current_pct",
        two_proportion_z(*count_cols).alias("z_score"),
    )


def _read_coded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "coded_responses")


def _recode_days_indoors(coded_df: DataFrame) -> DataFrame:
    """Recode going out daily to 0, as it has the highest code but means the least time indoors."""
    return replace_values(coded_df, "days_indoors", {0: None, _GO_OUT_DAILY_CODE: 0})
