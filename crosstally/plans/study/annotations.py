"""Formatted data labels for the study's charts."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from crosstally.functions.numbers import format_label
from crosstally.plans.preparation import stages
from crosstally.plans.study import analyses
from crosstally.plans.study.job import unpivot_results
from crosstally.runtime.workspace import materialize
from crosstally.sources.tables import read_table


class Annotation(NamedTuple):
    """The metrics to annotate on a chart, matched by name suffix, and their label format."""

    metrics: str
    decimals: int
    prefix: str = ""
    suffix: str = ""


_PERCENTAGES = Annotation("_pct", 1, suffix="%")
ANNOTATIONS = {
    analyses.treatment_by_gender: Annotation("p_value", 4, prefix="p-value: "),
    analyses.outcomes_by_days_indoors: Annotation("_mean", 2),
    analyses.treatment_by_season: _PERCENTAGES,
    analyses.days_indoors_by_season: Annotation("_pct", 2),
    analyses.gender_share_by_occupation: _PERCENTAGES,
    analyses.stress_by_self_employment: _PERCENTAGES,
}


def chart_annotations(coded: DataFrame) -> DataFrame:
    """Return annotated metrics with their ``label``. The p-value has one row, with a null group."""
    metrics_df = unpivot_results(
        {analysis.__name__: analysis(coded) for analysis in ANNOTATIONS}
    )
    is_annotated, label = lit(False), lit(None)
    for analysis, (metric_suffix, *format_args) in ANNOTATIONS.items():
        is_match = (col("analysis") == analysis.__name__) & col("metric").endswith(
            metric_suffix
        )
        is_annotated |= is_match
        label = when(is_match, format_label(col("amount"), *format_args)).otherwise(
            label
        )
    group_label = when(col("metric") != "p_value", col("group_label"))
    return (
        metrics_df.filter(is_annotated)
        .withColumns({"group_label": group_label, "label": label})
        .distinct()
    )


def annotate_study_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the p-value, mean and percentage labels for the study's six annotated charts."""
    coded = stages.preprocess(read_table(spark, data_dir, "responses"))
    return chart_annotations(materialize(coded.drop("submitted", "country"), "encoded"))
