"""A binary classifier over categorical features, built from MLlib stages."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, count, expr, lit

from crosstally.functions.sql_text import Scalar, sql_list, sql_name
from crosstally.models.rates import CategoryRates, fit_rates
from crosstally.runtime.filesystem import read_text, write_text
from crosstally.runtime.session import session_defaults
from crosstally.runtime.workspace import constant_table, materialize

# Training runs to convergence. This cap only stops fits that never converge, which are reported.
_MAX_ITERATIONS = 10_000
# Examples are much larger in memory than on disk, so partition by row count rather than bytes.
EXAMPLES_PER_TASK = 500_000


class FeatureSpec(NamedTuple):
    """Model inputs: columns with a fixed set of values, and columns of unbounded cardinality."""

    scales: Mapping[str, Sequence[Scalar]]
    open_ended: Sequence[str]

    def terms(self) -> list[str]:
        """Return the SQL expressions that make up the feature vector.

        Scales are one-hot encoded, with an extra indicator for null or unknown values. Open-ended
        columns use the log odds of their target-encoded rate.
        """
        terms = []
        for name, values in self.scales.items():
            column = sql_name(name)
            terms += [f"DOUBLE({column} <=> {sql_list([value])})" for value in values]
            terms.append(f"IF({column} IN ({sql_list(values)}), 0D, 1D)")
        rate_cols = (sql_name(f"{name}_rate") for name in self.open_ended)
        return terms + [f"ln({rate_col} / (1 - {rate_col}))" for rate_col in rate_cols]


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier. ``fit`` records its training ``iterations`` and ``converged`` status."""

    features: FeatureSpec
    rates: CategoryRates
    regression: LogisticRegressionModel
    fit: Mapping[str, int | bool]

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add a column with the predicted ``probability`` of the positive class."""
        feature_vector = array_to_vector(_row(self.features))
        scored_df = self.regression.transform(
            self.rates.attach(df).withColumn("_features", feature_vector)
        )
        return scored_df.select(
            *df.columns, vector_to_array("_chances")[1].alias("probability")
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.regression.save(f"{path}/regression")
        self.rates.table.write.parquet(f"{path}/rates")
        settings = {
            "features": self.features,
            "overall_rate": self.rates.overall,
            "fit": self.fit,
        }
        write_text(
            self.rates.table.sparkSession, f"{path}/settings.json", json.dumps(settings)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a model written by :meth:`save`."""
        settings = json.loads(read_text(spark, f"{path}/settings.json"))
        features = FeatureSpec(*settings["features"])
        rates_df = spark.read.parquet(f"{path}/rates")
        rates = CategoryRates(rates_df, features.open_ended, settings["overall_rate"])
        regression = LogisticRegressionModel.load(f"{path}/regression")
        return cls(features, rates, regression, settings["fit"])


def fit_classifier(
    training: DataFrame, features: FeatureSpec, label: Column, l2_penalty: float = 3.0
) -> Classifier:
    """Fit a logistic regression without merging or dropping any categories.

    ``l2_penalty`` shrinks the coefficients towards zero. Laplace smoothing (one pseudo-example per
    class) does the same for the intercept, so even an empty training set produces a model.
    """
    rates = fit_rates(training, features.open_ended, label)
    examples_df = rates.attach(training, training=True).select(
        _row(features).alias("_features"), label.cast("double").alias("label")
    )
    zeros = [0.0] * len(features.terms())
    prior_df = constant_table(
        training.sparkSession, [(zeros, 0.0), (zeros, 1.0)], examples_df.schema
    )
    # Materialize so the joins are not recomputed each time the estimator scans its input.
    materialized_df = materialize(
        examples_df.unionByName(prior_df),
        "examples",
        maxRecordsPerFile=EXAMPLES_PER_TASK // 2,
    )
    spark = training.sparkSession
    n_examples = materialized_df.count()
    n_partitions = max(
        n_examples // EXAMPLES_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    estimator = LogisticRegression(
        featuresCol="_features",
        probabilityCol="_chances",
        rawPredictionCol="",
        regParam=l2_penalty / n_examples,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    with session_defaults(
        spark, {"spark.sql.files.minPartitionNum": str(n_partitions)}
    ):
        regression = estimator.fit(
            materialized_df.withColumn("_features", array_to_vector("_features"))
        )
    iterations = regression.summary.totalIterations
    fit_summary = {"iterations": iterations, "converged": iterations < _MAX_ITERATIONS}
    return Classifier(features, rates, regression, fit_summary)


def mean_squared_errors(
    df: DataFrame, label: Column, predictions: Mapping[str, Column]
) -> dict[str, float | None]:
    """Return the row count (``rows``) and the mean squared error of each named prediction."""
    mse_cols = [
        avg((prediction - label.cast("double")) ** 2).alias(name)
        for name, prediction in predictions.items()
    ]
    return df.agg(count(lit(1)).alias("rows"), *mse_cols).first().asDict()


def _row(features: FeatureSpec) -> Column:
    return expr(f"array({', '.join(features.terms())})")
