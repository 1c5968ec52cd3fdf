"""Percentages, label formatting and the two rounding modes used in the published tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_number,
    lit,
    replace,
    rint,
    signum,
    try_divide,
    when,
)


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Compute ``numerator / denominator * 100`` in that order; null for a null or 0 denominator."""
    return try_divide(numerator, denominator) * 100


def round_half_even(value: Column, scale: int) -> Column:
    """Round as NumPy does: scale the double, round to an integer with ties to even, and scale back.

    Spark's ``bround`` uses the decimal representation instead and differs on values such as 0.575.
    """
    return rint(value * 10.0**scale) / 10.0**scale


def round_half_up(value: Column, scale: int) -> Column:
    """Round as SQL does: use the shortest decimal representation, with ties away from zero."""
    return F.round(value, scale)


def format_label(
    value: Column,
    decimals: int,
    prefix: str = "",
    suffix: str = "",
    positive_only: bool = False,
) -> Column:
    """Format a locale-independent chart label such as ``12.3%`` or ``p-value: 0.0123``.

    Rounds the exact binary value with ties to even, matching Python string formatting. Returns null
    for null values and, if ``positive_only`` is set, for zero or negative values.
    """
    label = concat(lit(prefix), _format_fixed_point(value, decimals), lit(suffix))
    return when(value > 0, label) if positive_only else label


def _format_fixed_point(value: Column, decimals: int) -> Column:
    # The JVM treats the smallest rounding midpoint (e.g. 0.0005 at three decimals) as an exact tie.
    half = float(f"5e-{decimals + 1}")
    value = when(F.abs(value) == half, signum(value) * round(half, decimals)).otherwise(
        value
    )
    return replace(format_number(value, decimals), lit(","), lit(""))
