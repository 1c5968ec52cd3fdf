"""Models that predict one answer from the others, evaluated on held-out responses."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    dayofmonth,
    isnull,
    lit,
    row_number,
    when,
)

from crosstally.functions.dates import try_parse_form_timestamp
from crosstally.functions.recoding import is_one_of, null_unless_in
from crosstally.models.classifier import (
    Classifier,
    FeatureSpec,
    fit_classifier,
    mean_squared_errors,
)
from crosstally.models.importance import permutation_importance
from crosstally.operators.cleaning import nullify_off_scale
from crosstally.operators.lookups import lookup_join
from crosstally.operators.ordering import descending_order
from crosstally.operators.profiling import column_modes
from crosstally.plans.preparation.stages import IMPUTED_QUESTION, deduplicate, is_yes
from crosstally.questionnaire import CODES, QUESTIONS, RAW_COLUMNS, SCALES
from crosstally.runtime.workspace import materialize
from crosstally.sources.outputs import run_folder, save_report, save_table
from crosstally.sources.tables import read_table_balanced, read_table

_CONTEXT = ("country", "occupation")


def is_held_out(timestamp: Column | str) -> Column:
    """Return whether a response is in the test set: submitted on day 5, 10, ... of a month."""
    return coalesce(dayofmonth(timestamp) % 5 == 0, lit(False))


def features_excluding(target: str, scales: Mapping[str, Collection]) -> FeatureSpec:
    """Build a feature spec from country, occupation and every question except ``target``."""
    return FeatureSpec(
        {name: list(scales[name]) for name in scales if name != target}, _CONTEXT
    )


def predict_treatment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and reload a treatment classifier, then return the scored test set.

    The report compares the model's error with a baseline that predicts the training set's
    treatment rate for each combination of family history and care options.
    """
    run_dir = run_folder(spark, output_dir)
    train_df, test_df = _treatment_train_test_split(spark, data_dir)
    features = features_excluding("treatment", CODES)
    label = col("treatment")
    fit_classifier(train_df, features, label).save(f"{run_dir}/model")
    model = Classifier.load(spark, f"{run_dir}/model")
    scored_df = save_table(model.with_probability(test_df), f"{run_dir}/held_out")

    group_key = _support_group().alias("support")
    rates_df = materialize(
        train_df.groupBy(group_key).agg(avg(label).alias("rate")), "baseline"
    )
    predictions = {
        "model_error": col("probability"),
        "baseline_error": coalesce("rate", train_df.agg(avg(label)).scalar()),
    }
    comparison_df = lookup_join(scored_df.select("*", group_key), rates_df, ["support"])
    errors = mean_squared_errors(comparison_df, label, predictions)
    save_report(spark, f"{run_dir}/errors.json", errors | model.fit)
    return scored_df


def impute_self_employed_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict self-employment for responses where it is missing and for the test set.

    All deduplicated responses are saved, with missing values filled and flagged as ``imputed``.
    The report compares the model's test error with that of mode imputation.
    """
    run_dir = run_folder(spark, output_dir)
    label = is_yes(IMPUTED_QUESTION)
    is_missing = isnull(IMPUTED_QUESTION)
    raw_df = read_table(spark, data_dir, "responses")
    deduped_df = (
        deduplicate(raw_df)
        .stored(held_out=is_held_out(try_parse_form_timestamp("submitted")))
        .unpack()
    )
    train_df = deduped_df.filter(label.isNotNull()).filter("NOT held_out")
    model = fit_classifier(
        train_df, features_excluding(IMPUTED_QUESTION, SCALES), label
    )

    to_score_df = deduped_df.filter(
        is_missing | label.isNotNull() & col("held_out")
    ).select(*RAW_COLUMNS)
    predicted = when(col("probability") > 0.5, "Yes").otherwise("No")
    scored_df = save_table(
        model.with_probability(to_score_df).withColumn("predicted", predicted),
        f"{run_dir}/predictions",
    )
    observed_df = deduped_df.filter(~is_missing).selectExpr(
        *RAW_COLUMNS, "false AS imputed"
    )
    imputed_df = scored_df.filter(is_missing).withColumns(
        {IMPUTED_QUESTION: predicted, "imputed": lit(True)}
    )
    save_table(
        observed_df.union(imputed_df.select(*observed_df.columns)),
        f"{run_dir}/filled_responses",
    )

    mode = (
        column_modes(train_df, [IMPUTED_QUESTION]).select(label.cast("double")).scalar()
    )
    predictions = {"model_error": col("probability"), "mode_error": mode}
    errors = mean_squared_errors(scored_df.filter(~is_missing), label, predictions)
    save_report(spark, f"{run_dir}/errors.json", errors | model.fit)
    return scored_df


def treatment_factor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank questions, country and occupation by importance in a random forest for treatment.

    Importance is the increase in test error when a feature is permuted, so it includes interactions.
    """
    questions = [question for question in QUESTIONS if question != "treatment"]
    train_df, test_df = (
        nullify_off_scale(df, CODES)
        for df in _treatment_train_test_split(spark, data_dir)
    )
    importance_window = Window.orderBy(*descending_order("error_increase", ["factor"]))
    return permutation_importance(
        train_df, test_df, questions, _CONTEXT, "treatment"
    ).select(row_number().over(importance_window).alias("place"), "*")


def _treatment_train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the responses with a valid treatment label into training and test sets."""
    has_label = is_one_of("treatment", CODES["treatment"])
    is_test = is_held_out("submitted")
    return (
        read_table(spark, data_dir, "coded_responses").filter(has_label & ~is_test),
        read_table_balanced(spark, data_dir, "coded_responses").filter(
            has_label & is_test
        ),
    )


def _support_group() -> Column:
    """Build a grouping key from family history and care options, with ``?`` for unknown values."""
    answers = [
        null_unless_in(name, CODES[name]) for name in ("family_history", "care_options")
    ]
    return array_join(array(*answers).cast("array<string>"), "/", "?")
