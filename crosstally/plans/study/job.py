"""End-to-end study pipeline, from the raw export to the encoded table and fourteen results."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators.reshaping import melt
from crosstally.plans.interchange.files import ensure_csv_path, read_encoded
from crosstally.plans.preparation.job import ENCODED_FOLDER, load_export, save_prepared
from crosstally.plans.study import analyses
from crosstally.runtime.filesystem import write_text
from crosstally.runtime.session import run_concurrently
from crosstally.runtime.workspace import materialize, create_scratch_folder
from crosstally.sources.outputs import replace_table

RESULTS_FOLDER = "results"
STATUS_FILE = "STATUS"


class Analysis(NamedTuple):
    """A result table definition: the function that computes it and its key columns."""

    compute: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]

    @property
    def name(self) -> str:
        return self.compute.__name__


PREPARED_TABLE_ANALYSES = (
    Analysis(analyses.treatment_by_interest_and_history, ["interaction"]),
    Analysis(analyses.outcomes_by_family_history, ["family_history"]),
    Analysis(analyses.treatment_by_gender, ["gender"]),
    Analysis(analyses.outcomes_by_days_indoors, ["days_indoors"]),
    Analysis(analyses.history_by_country, ["country"]),
    Analysis(analyses.treatment_by_season, ["season"]),
    Analysis(analyses.days_indoors_by_season, ["season"]),
    Analysis(analyses.gender_share_by_occupation, ["occupation"]),
    Analysis(analyses.work_interest_by_occupation, ["occupation"]),
)
SAVED_TABLE_ANALYSES = (
    Analysis(analyses.treatment_by_country, ["country"]),
    Analysis(analyses.stress_by_self_employment, ["self_employed"]),
    Analysis(analyses.social_weakness_by_mood, ["mood_swings", "social_weakness"]),
    Analysis(analyses.treatment_by_coping, ["coping_struggles"]),
    Analysis(analyses.gender_by_occupation, ["occupation"]),
)

# Columns required by SAVED_TABLE_ANALYSES.
_RELOADED_COLUMNS = (
    "gender",
    "country",
    "occupation",
    "self_employed",
    "treatment",
    "growing_stress",
    "mood_swings",
    "coping_struggles",
    "social_weakness",
)


def run_study(
    spark: SparkSession,
    export_path: str,
    output_dir: str,
    time_format: str | None = None,
) -> dict[str, DataFrame]:
    """Run the study on a raw CSV export and return its saved result tables by name.

    Writes the encoded CSV, the cleaning report and one Parquet table per analysis to
    ``output_dir``. The last five analyses share a single parse of the saved CSV, which verifies
    that it can be reloaded. All outputs are overwritten, so an interrupted run is safe to retry.
    The status file is set to ``complete`` only when all outputs come from the same run, and is
    left unchanged if the export cannot be read.
    """
    deduplicated_df = load_export(spark, export_path, time_format)
    write_text(spark, f"{output_dir}/{STATUS_FILE}", "running\n")
    prepared_df = save_prepared(deduplicated_df, output_dir)

    def compute_and_save(analysis: Analysis, coded: DataFrame) -> tuple[str, DataFrame]:
        path = f"{output_dir}/{RESULTS_FOLDER}/{analysis.name}"
        return analysis.name, replace_table(analysis.compute(coded), path)

    saved_df = read_encoded(spark, f"{output_dir}/{ENCODED_FOLDER}")
    reloaded_df = materialize(saved_df.select(*_RELOADED_COLUMNS), "reloaded-responses")
    results = run_concurrently(
        spark,
        [
            partial(compute_and_save, analysis, prepared_df)
            for analysis in PREPARED_TABLE_ANALYSES
        ]
        + [
            partial(compute_and_save, analysis, reloaded_df)
            for analysis in SAVED_TABLE_ANALYSES
        ],
    )
    write_text(spark, f"{output_dir}/{STATUS_FILE}", "complete\n")
    return dict(results)


def unpivot_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot and union results into one row per ``analysis``, ``group_label`` and ``metric``."""

    def unpivot_analysis(analysis: Analysis) -> DataFrame:
        result_df = results[analysis.name]
        label_expr = " || ' / ' || ".join(analysis.keys)
        wide_df = result_df.selectExpr(
            f"'{analysis.name}' AS analysis",
            f"{label_expr} AS group_label",
            *(
                f"DOUBLE({name}) AS {name}"
                for name in result_df.columns
                if name not in analysis.keys
            ),
        )
        return melt(wide_df, ["analysis", "group_label"], "metric", "amount")

    selected_analyses = [
        entry
        for entry in PREPARED_TABLE_ANALYSES + SAVED_TABLE_ANALYSES
        if entry.name in results
    ]
    return reduce(DataFrame.unionByName, map(unpivot_analysis, selected_analyses))


def study_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the study on the current wave's CSV export and return all metrics in long format."""
    output_dir = output_dir or create_scratch_folder(spark, "study")
    return unpivot_results(
        run_study(spark, ensure_csv_path(spark, data_dir, "responses"), output_dir)
    )
