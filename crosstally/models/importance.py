"""Random forest permutation importance for categorical columns (Breiman, 2001)."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    map_from_entries,
    sequence,
    struct,
    xxhash64,
)

from crosstally.functions.recoding import position_in, value_at
from crosstally.functions.sql_text import sql_literal, sql_name
from crosstally.models.rates import fit_rates
from crosstally.operators.duplicates import row_hash
from crosstally.operators.ordering import reindex_rows
from crosstally.operators.profiling import value_counts
from crosstally.runtime.workspace import constant_table, materialize

# Number of bins for an open-ended factor's rate. Trees bin any continuous feature anyway.
_RATE_STEPS = 100

_MIN_LEAF_SIZE = 20
_BASELINE_VARIANT = -1
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

_LevelShares = Mapping[str, Mapping[str, float]]


def permutation_importance(
    train_df: DataFrame,
    holdout_df: DataFrame,
    question_cols: Sequence[str],
    open_ended_cols: Sequence[str],
    label_col: str,
    seed: int = 0,
) -> DataFrame:
    """Return each ``factor`` with the baseline holdout ``error`` and its ``error_increase``.

    The error is the mean squared error of the predicted probability of the 0/1 ``label_col``. The
    increase is measured by resampling the factor from its marginal distribution. Like permuting the
    column, this breaks its association with the label and all other factors, but needs no shuffle.
    All factors are scored in one pass. An empty training set returns an empty result.

    ``question_cols`` have low cardinality. ``open_ended_cols`` may have any cardinality and use
    out-of-fold target encoding. Both treat null as its own category.
    """
    spark = train_df.sparkSession
    n_rows = train_df.count()
    if n_rows == 0:
        return constant_table(
            spark, [], "factor string, error double, error_increase double"
        )
    rates = fit_rates(train_df, open_ended_cols, col(label_col))
    factors = [*open_ended_cols, *question_cols]
    rate_bins = {
        name: floor(col(f"{name}_rate") * _RATE_STEPS) for name in open_ended_cols
    }
    holdout_df = holdout_df.withColumn(
        "_row", row_hash(holdout_df.drop(label_col).columns)
    )
    holdout_df = rates.attach(holdout_df).withColumns(rate_bins)
    train_df = rates.attach(train_df, training=True).withColumns(rate_bins)
    train_df = materialize(train_df.select(*factors, label_col), "training-rows")

    shares = _level_shares(train_df, factors, n_rows)
    for name in open_ended_cols:
        shares[name] = {
            str(bin_id): shares[name].get(str(bin_id), 0)
            for bin_id in range(_RATE_STEPS)
        }
    forest = _fit_forest(train_df, n_rows, shares, open_ended_cols, label_col, seed)
    residual = vector_to_array("probability")[1] - col(label_col)
    errors_df = (
        forest.transform(_build_permuted_variants(holdout_df, shares, label_col, seed))
        .groupBy("_variant")
        .agg(avg(residual**2).alias("error"))
        .agg(
            map_from_entries(collect_list(struct("_variant", "error"))).alias("errors")
        )
        .selectExpr(
            f"errors[{_BASELINE_VARIANT}] AS error",
            "explode(errors) AS (variant, worsened)",
        )
        .select(
            value_at(col("variant"), factors).alias("factor"),
            "error",
            expr("worsened - error AS error_increase"),
        )
    )
    return reindex_rows(errors_df, "factor", factors).drop("place")


def _fit_forest(
    train_df: DataFrame,
    n_rows: int,
    shares: _LevelShares,
    ordinal_cols: Sequence[str],
    label_col: str,
    seed: int,
) -> RandomForestClassificationModel:
    """Fit a random forest on deduplicated examples, weighted by their counts.

    The null levels get one pseudo-example per class, since a tree needs an example for every level.
    """
    counts_df = _index_levels(train_df, shares).groupBy(*shares, label_col).count()
    prior_rows = [(*map(len, shares.values()), outcome, 1) for outcome in (0, 1)]
    smoothed_df = counts_df.union(
        constant_table(train_df.sparkSession, prior_rows, counts_df.schema)
    )
    examples_df = materialize(smoothed_df, "examples")
    target = col(label_col).alias("label", metadata=_BINARY_LABEL_METADATA)
    forest = RandomForestClassifier(
        weightCol="count",
        numTrees=10,
        maxDepth=9,
        maxBins=max(map(len, shares.values())) + 2,
        minWeightFractionPerNode=min(_MIN_LEAF_SIZE / n_rows, 0.25),
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    features = _assemble_vector(list(shares)).alias(
        "features", metadata=_build_feature_metadata(shares, ordinal_cols)
    )
    return forest.fit(examples_df.select(features, target, "count"))


def _build_permuted_variants(
    holdout_df: DataFrame, shares: _LevelShares, label_col: str, seed: int
) -> DataFrame:
    """Explode each row into a baseline and one variant per factor, with that factor resampled."""
    resampled_cols = [
        _resample_factor(name, variant, shares[name])
        for variant, name in enumerate(shares)
    ]
    return (
        _index_levels(holdout_df, shares)
        .withColumn(
            "_variant", explode(sequence(lit(_BASELINE_VARIANT), lit(len(shares) - 1)))
        )
        .withColumn("_draw", xxhash64("_row", "_variant", lit(seed)) / 2.0**64 + 0.5)
        .select(
            "_variant", label_col, _assemble_vector(resampled_cols).alias("features")
        )
    )


def _level_shares(df: DataFrame, factors: Sequence[str], n_rows: int) -> _LevelShares:
    """Return the relative frequency of each factor's non-null levels, keyed by string value."""
    counts_df = value_counts(_cast_to_string(df, factors), factors)
    shares: dict[str, dict[str, float]] = {name: {} for name in factors}
    for name, value, count in sorted(counts_df.dropna().collect()):
        shares[name][value] = count / n_rows
    return shares


def _cast_to_string(df: DataFrame, factors: Sequence[str]) -> DataFrame:
    return df.withColumns({name: col(name).cast("string") for name in factors})


def _index_levels(df: DataFrame, shares: _LevelShares) -> DataFrame:
    """Encode each factor's levels as indices. Null and unseen values map to the last index."""
    indexed_cols = {
        name: position_in(name, list(levels), len(levels))
        for name, levels in shares.items()
    }
    return _cast_to_string(df, list(shares)).withColumns(indexed_cols)


def _assemble_vector(cols: Sequence[Column | str]) -> Column:
    return array_to_vector(array(*cols).cast("array<double>"))


def _build_feature_metadata(shares: _LevelShares, ordinal_cols: Sequence[str]) -> dict:
    """Build ML metadata so trees split ordinal factors by threshold and nominal ones by subset."""
    attrs = {"nominal": [], "numeric": []}
    for index, (name, levels) in enumerate(shares.items()):
        if name in ordinal_cols:
            attrs["numeric"].append({"idx": index})
        else:
            attrs["nominal"].append({"idx": index, "num_vals": max(len(levels) + 1, 2)})
    return {"ml_attr": {"attrs": attrs, "num_attrs": len(shares)}}


def _resample_factor(name: str, variant: int, shares: Mapping[str, float]) -> Column:
    sample_clauses = (
        f"WHEN _draw < {sql_literal(upper_bound)} THEN {level}"
        for level, upper_bound in enumerate(accumulate(shares.values()))
    )
    passthrough_clause = f"WHEN _variant != {variant} THEN {sql_name(name)}"
    return expr(
        f"CASE {passthrough_clause} {' '.join(sample_clauses)} ELSE {len(shares)} END"
    )
