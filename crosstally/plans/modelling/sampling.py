"""Stratified sampling, bootstrap confidence intervals and population weighting."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, xxhash64

from crosstally.models.raking import rake
from crosstally.operators import sampling
from crosstally.operators.cleaning import drop_null_keys
from crosstally.operators.encoding import encode_binary
from crosstally.operators.stratification import fourfold_counts
from crosstally.operators.summaries import code_frequencies
from crosstally.plans.preparation.stages import deduplicate, is_yes
from crosstally.questionnaire import CODES, SCALES
from crosstally.sources.outputs import run_folder, save_report, save_table
from crosstally.sources.tables import read_table

# Columns raked to the census margins, in the order they are adjusted in each iteration.
RAKING_COLUMNS = ("country", "gender", "self_employed")


def stratified_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible 5% stratified sample of the encoded responses, covering every country."""
    encoded_df = read_table(spark, data_dir, "coded_responses")
    return sampling.stratified_sample(encoded_df, ["country"], Fraction(1, 20), seed)


def bootstrap_history_gap(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate each country's treatment rate gap by family history, with a 95% bootstrap CI."""
    counts_df = (
        drop_null_keys(read_table(spark, data_dir, "coded_responses"), ["country"])
        .groupBy("country")
        .agg(fourfold_counts("family_history", "treatment").alias("cells"))
        .selectExpr(
            "country",
            "cells.a AS with_treated",
            "cells.a + cells.b AS with_n",
            "cells.c AS without_treated",
            "cells.c + cells.d AS without_n",
        )
        .filter("with_n > 0 AND without_n > 0")
    )
    interval = sampling.bootstrap_gap_interval(
        *map(col, ["with_treated", "with_n", "without_treated", "without_n"]),
        seed=xxhash64("country", lit(seed)),
    )
    return counts_df.withColumn("bounds", interval).selectExpr(
        "country",
        "with_n",
        "without_n",
        "with_treated / with_n - without_treated / without_n AS gap",
        "bounds.*",
    )


def weight_responses(
    raw_df: DataFrame, margins_df: DataFrame, output_dir: str
) -> DataFrame:
    """Rake deduplicated responses to the census, save them with ``weight``, and write a report."""
    result = rake(
        deduplicate(raw_df).stored().unpack().drop("copies"), margins_df, RAKING_COLUMNS
    )
    weighted_df = save_table(result.weighted, f"{output_dir}/weighted_responses")
    metrics = {"sweeps": result.sweeps, "converged": result.converged}
    save_report(raw_df.sparkSession, f"{output_dir}/raking.json", metrics)
    return weighted_df


def raking_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return raking weights and weighted treated counts by country, gender and self-employment."""
    weighted_df = weight_responses(
        read_table(spark, data_dir, "responses"),
        read_table(spark, data_dir, "population_margins"),
        run_folder(spark, output_dir),
    )
    return weighted_df.groupBy(*RAKING_COLUMNS).agg(
        count("weight").alias("n"),
        F.max("weight").alias("weight"),
        (F.max("weight") * count_if(is_yes("treatment"))).alias("weighted_treated"),
    )


def weighted_answer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each answer's unweighted and weighted share among rows covered by the census."""
    other_scales = {
        name: scale for name, scale in SCALES.items() if name not in RAKING_COLUMNS
    }
    deduped_df = (
        deduplicate(read_table(spark, data_dir, "responses"))
        .stored()
        .unpack(other_scales)
    )
    result = rake(
        deduped_df, read_table(spark, data_dir, "population_margins"), RAKING_COLUMNS
    )
    encoded_df = encode_binary(result.weighted, ["gender"], one="Male", zero="Female")
    encoded_df = encode_binary(encoded_df, ["self_employed"])
    return code_frequencies(encoded_df, CODES, weight="weight").drop("base_n")
