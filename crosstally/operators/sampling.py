"""Deterministic sampling and resampling that depend only on the data and the seed.

Results are unaffected by input partitioning or task retries.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    pandas_udf,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from crosstally.operators.duplicates import group_duplicates, row_hash
from crosstally.operators.lookups import lookup_join
from crosstally.runtime.workspace import materialize

# Approximate number of rows that a task numbers or sorts as one block.
BLOCK_ROWS = 100_000


def stratified_sample(
    df: DataFrame, strata: Sequence[str], fraction: Fraction, seed: int
) -> DataFrame:
    """Sample exactly ``fraction`` of every stratum, rounded up, without replacement.

    Each row, including each duplicate, gets a seeded hash (``_ticket``), and the lowest hashes in
    each stratum are selected. A histogram of the hashes identifies the cutoff bucket, so only the
    rows in that bucket are sorted. Null is treated as its own stratum.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must be above 0 and at most 1, got {fraction}")
    row_counts = group_duplicates(df).stored(_row=row_hash(df.columns)).unpack()
    (total_rows,) = row_counts.selectExpr("coalesce(sum(copies), 0)").first()
    bucket_bits = min(max((total_rows // BLOCK_ROWS).bit_length(), 6), 16)
    hashed = (
        _number_copies(row_counts)
        .withColumn("_ticket", xxhash64(lit(seed), "_row", "_copy"))
        .withColumn("_bucket", shiftright("_ticket", 64 - bucket_bits))
    )

    window = Window.partitionBy(*strata)
    numer, denom = fraction.as_integer_ratio()
    cutoffs = (
        hashed.groupBy(*strata, "_bucket")
        .agg(count(lit(1)).alias("_size"))
        .withColumn("_total", F.sum("_size").over(window))
        .withColumn(
            "_before", F.sum("_size").over(window.orderBy("_bucket")) - col("_size")
        )
        .withColumn(
            "_left", expr(f"(_total * {numer} + {denom - 1}) DIV {denom} - _before")
        )
        .where("_left BETWEEN 1 AND _size")
        .select(*strata, col("_bucket").alias("_last_bucket"), "_left")
    )
    with_cutoffs = lookup_join(hashed, materialize(cutoffs, "cutoffs"), strata, "inner")
    ranked = with_cutoffs.where("_bucket = _last_bucket").withColumn(
        "_rank", row_number().over(window.orderBy("_ticket"))
    )
    below_cutoff = with_cutoffs.where("_bucket < _last_bucket").select(*df.columns)
    return below_cutoff.union(ranked.where("_rank <= _left").select(*df.columns))


def bootstrap_gap_interval(
    successes_a: Column,
    size_a: Column,
    successes_b: Column,
    size_b: Column,
    seed: Column,
    resamples: int = 4000,
) -> Column:
    """Bootstrap the 95% percentile interval (``ci_low``, ``ci_high``) of proportion A minus B.

    Resampling binary values with replacement gives a binomial success count, so resamples are
    drawn directly from the four counts and their cost does not grow with group size.
    """

    @pandas_udf("ci_low double, ci_high double")
    def compute_interval(groups: pd.DataFrame) -> pd.DataFrame:
        bounds = np.empty((len(groups), 2))
        for index, (x_a, n_a, x_b, n_b, row_seed) in enumerate(
            groups.itertuples(index=False)
        ):
            rng = np.random.default_rng(row_seed % 2**64)
            proportion_a = rng.binomial(n_a, x_a / n_a, resamples) / n_a
            proportion_b = rng.binomial(n_b, x_b / n_b, resamples) / n_b
            bounds[index] = np.percentile(proportion_a - proportion_b, [2.5, 97.5])
        return pd.DataFrame(bounds, columns=["ci_low", "ci_high"])

    inputs = {
        "x_a": successes_a,
        "n_a": size_a,
        "x_b": successes_b,
        "n_b": size_b,
        "key": seed,
    }
    return compute_interval(
        struct(*(value.alias(name) for name, value in inputs.items()))
    )


def _number_copies(df: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows, numbered by ``_copy``."""
    unskewed = df.where(f"copies <= {BLOCK_ROWS}").withColumn(
        "_first", lit(1).cast("bigint")
    )
    # Split heavily duplicated rows into blocks and repartition before exploding to avoid skew.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skewed = (
        df.where(f"copies > {BLOCK_ROWS}")
        .withColumn("_first", expr(f"explode(sequence(1L, copies, {BLOCK_ROWS}))"))
        .repartition(num_partitions, "_row", "_first")
    )
    copy_numbers = f"sequence(_first, least(copies, _first + {BLOCK_ROWS - 1}))"
    return unskewed.unionByName(skewed).withColumn("_copy", explode(expr(copy_numbers)))
