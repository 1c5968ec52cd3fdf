"""Descriptive models of the encoded table: segments, latent classes and treatment odds ratios."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from crosstally.models.latent_classes import fit_latent_classes
from crosstally.models.logistic import odds_ratios
from crosstally.models.segments import assign_segments, fit_centres
from crosstally.operators.cleaning import filter_on_scale
from crosstally.questionnaire import QUESTIONS, SYMPTOMS, get_valid_codes
from crosstally.runtime.workspace import constant_table
from crosstally.sources.outputs import run_folder, save_table
from crosstally.sources.tables import read_table

NUM_LATENT_CLASSES = 4


def answer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster respondents into four symptom segments; return centres, sizes and mismatch totals.

    Every response with valid answers to all symptom questions is saved with its segment.
    """
    codes = get_valid_codes(*SYMPTOMS)
    complete_df = filter_on_scale(read_table(spark, data_dir, "coded_responses"), codes)
    centres = fit_centres(complete_df, codes, NUM_LATENT_CLASSES)
    path = f"{run_folder(spark, output_dir)}/segmented_responses"
    segmented_df = save_table(assign_segments(complete_df, centres), path)

    centres_df = constant_table(
        spark,
        [
            (segment_id, *centre.values())
            for segment_id, centre in enumerate(centres, start=1)
        ],
        ", ".join(f"{name} int" for name in ("segment", *SYMPTOMS)),
    )
    segment_stats_df = segmented_df.groupBy("segment").agg(
        count("segment").alias("n"), F.sum("mismatches").alias("mismatches")
    )
    return centres_df.join(segment_stats_df, "segment")


def latent_answer_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four latent classes and return the probability of each symptom answer per class."""
    encoded_df = read_table(spark, data_dir, "coded_responses")
    return fit_latent_classes(
        encoded_df, get_valid_codes(*SYMPTOMS), NUM_LATENT_CLASSES
    )


def treatment_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each answer's odds ratio for seeking treatment, adjusted for all other answers."""
    feature_codes = get_valid_codes(
        *(question for question in QUESTIONS if question != "treatment")
    )
    return odds_ratios(
        read_table(spark, data_dir, "coded_responses"), feature_codes, "treatment"
    )
