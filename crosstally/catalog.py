"""Registry of built-in queries and the DuckDB reference SQL used to validate them."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from crosstally.plans.inference import queries as inference
from crosstally.plans.interchange import queries as interchange
from crosstally.plans.interchange import release, strict
from crosstally.plans.maintenance import corrections, deliveries, pooling, waves
from crosstally.plans.modelling import prediction, sampling, structure
from crosstally.plans.preparation import job as preparation_job
from crosstally.plans.preparation import queries as preparation
from crosstally.plans.preparation import spelling, validation
from crosstally.plans.profiling import estimates, time_formats
from crosstally.plans.profiling import queries as profiling
from crosstally.plans.study import annotations as chart_annotations
from crosstally.plans.study import job as study_job
from crosstally.plans.study import queries as study
from crosstally.plans.tabulation import queries as tabulation
from crosstally.streaming import (
    daily_treatment,
    encoding,
    live_split,
    quality,
    sliding_stress,
)

QueryFunction = Callable[..., DataFrame]

QUERIES: dict[str, QueryFunction] = {
    query.__name__: query
    for query in (
        preparation_job.preprocess_responses,
        preparation.drop_duplicate_rows,
        preparation.impute_modes,
        preparation.encode_with_codebook,
        preparation.decode_labels,
        preparation.replace_values,
        preparation.complete_cases,
        validation.validate_responses,
        spelling.suggest_spelling_fixes,
        preparation.impute_mode_by_group,
        interchange.read_raw_csv,
        interchange.check_export_columns,
        strict.refuse_malformed_csv,
        interchange.coded_csv_round_trip,
        interchange.infer_csv_schema,
        release.release_public_table,
        profiling.profile_responses,
        profiling.profile_coded_table,
        profiling.describe_columns,
        profiling.distinct_values,
        profiling.collection_period,
        time_formats.detect_time_formats,
        profiling.preview_responses,
        profiling.preview_coded_table,
        profiling.responses_by_day,
        profiling.missing_patterns,
        profiling.breakoff_funnel,
        profiling.cleaning_impact,
        profiling.disclosure_risk,
        estimates.approx_distinct_profile,
        estimates.approx_frequent_occupations,
        estimates.approx_submission_quantiles,
        study_job.study_report,
        study.treatment_by_interest_and_history,
        study.outcomes_by_family_history,
        study.treatment_by_gender,
        study.outcomes_by_days_indoors,
        study.history_by_country,
        study.treatment_by_season,
        study.days_indoors_by_season,
        study.gender_share_by_occupation,
        study.work_interest_by_occupation,
        study.treatment_by_country,
        study.stress_by_self_employment,
        study.social_weakness_by_mood,
        study.treatment_by_coping,
        study.gender_by_occupation,
        chart_annotations.annotate_study_charts,
        tabulation.weekday_crosstab,
        tabulation.pivot_observed_categories,
        tabulation.melt_answers,
        tabulation.answer_revisions,
        tabulation.history_map_table,
        tabulation.chart_labels,
        tabulation.group_statistics,
        tabulation.rank_occupations_by_treatment,
        tabulation.banner_tables,
        tabulation.treatment_cube,
        tabulation.monthly_treatment_trend,
        inference.contingency_table,
        inference.chi_square_all_pairs,
        inference.breakdown_tests,
        inference.gender_test_by_country,
        inference.interaction_scan,
        inference.treatment_answer_rules,
        inference.answer_correlations,
        inference.scale_reliability,
        inference.adjusted_odds_ratios,
        inference.standardized_treatment_rates,
        inference.wave_comparison,
        inference.interaction_fit_by_country,
        deliveries.append_new_exports,
        corrections.merge_corrections,
        waves.refresh_wave_statistics,
        waves.publish_coded_table,
        pooling.pool_waves,
        encoding.stream_preprocess,
        live_split.stream_treatment_by_country,
        daily_treatment.stream_daily_treatment,
        sliding_stress.stream_sliding_outcomes,
        quality.stream_quality_monitor,
        sampling.stratified_sample,
        sampling.bootstrap_history_gap,
        sampling.raking_weights,
        sampling.weighted_answer_shares,
        structure.answer_segments,
        structure.latent_answer_classes,
        structure.treatment_odds_model,
        prediction.predict_treatment,
        prediction.impute_self_employed_model,
        prediction.treatment_factor_ranking,
    )
}


def get_query_description(query: QueryFunction) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def load_equivalent_sql(query: QueryFunction) -> str | None:
    """Load the equivalent DuckDB SQL from the query's package, or return None if there is none.

    The SQL reads the data directory's tables as views and may use views from ``shared_views.sql``.
    """
    package = query.__module__.rpartition(".")[0]
    sql_file = files(package) / f"{query.__name__}.sql" if package else None
    if not sql_file or not sql_file.is_file():
        return None
    views_sql = (files("crosstally.plans") / "shared_views.sql").read_text("utf-8")
    return f"{views_sql}\nSELECT * FROM (\n{sql_file.read_text('utf-8')})"
