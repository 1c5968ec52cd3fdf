"""Standard errors, mergeable moments and closed-form tests on counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    reflect,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.96

# Tail probabilities below this are reported as 0.
MIN_P_VALUE = 1e-300

MOMENT_COLUMNS = ("n", "code_sum", "square_sum")


def standard_error(measure: Column | str) -> Column:
    """Return an aggregate for the standard error of the mean; null for fewer than two values."""
    return try_divide(stddev_samp(measure), sqrt(F.count(measure)))


def code_moments(code: Column) -> list[Column]:
    """Return aggregates for the count, sum and sum of squares of integer codes.

    The moments are integers, so they can be summed across batches without loss of precision.
    """
    zero = lit(0).cast("bigint")
    moments = [
        F.count(code),
        coalesce(F.sum(code), zero),
        coalesce(F.sum(code * code), zero),
    ]
    return [moment.alias(name) for moment, name in zip(moments, MOMENT_COLUMNS)]


def statistics_from_moments() -> dict[str, Column]:
    """Derive ``mean``, ``std`` and ``sem`` from the output columns of :func:`code_moments`."""
    n, total, square_sum = (col(name).cast("decimal(18, 0)") for name in MOMENT_COLUMNS)
    count = col("n").cast("double")
    variance = try_divide(
        (n * square_sum - total * total).cast("double"), count * (count - 1)
    )
    return {
        "mean": try_divide("code_sum", "n"),
        "std": sqrt(variance),
        "sem": sqrt(try_divide(variance, count)),
    }


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-square upper-tail probability, or 1 for zero degrees of freedom.

    Spark SQL has no incomplete gamma function, so this calls the one in Apache Commons Math,
    which ships with Spark.
    """
    p_value = reflect(
        lit("org.apache.commons.math3.special.Gamma"),
        lit("regularizedGammaQ"),
        dof / 2.0,
        statistic / 2.0,
    ).cast("double")
    has_inputs = statistic.isNotNull() & dof.isNotNull()
    return when(
        has_inputs,
        when(dof == 0, 1.0).when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value),
    )


def yates_chi_square(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Compute the continuity-corrected chi-square statistic (Yates, 1934) for ``[[a, b], [c, d]]``.

    Returns 0 if any row or column total is zero, since no comparison is possible.
    """
    a, b, c, d = (count.cast("double") for count in (a, b, c, d))
    n = a + b + c + d
    corrected_diff = greatest(F.abs(a * d - b * c) - n / 2, lit(0.0))
    margin_product = (a + b) * (c + d) * (a + c) * (b + d)
    return coalesce(
        try_divide(n * corrected_diff * corrected_diff, margin_product), lit(0.0)
    )


def two_proportion_z(
    successes_a: Column, n_a: Column, successes_b: Column, n_b: Column
) -> Column:
    """Compute the pooled z-score of proportion B - A; null if either is null or variance is 0."""
    one = lit(1)
    p_pooled = try_divide(successes_a + successes_b, n_a + n_b)
    variance = p_pooled * (1 - p_pooled) * (try_divide(one, n_a) + try_divide(one, n_b))
    difference = try_divide(successes_b, n_b) - try_divide(successes_a, n_a)
    return try_divide(difference, sqrt(variance))
