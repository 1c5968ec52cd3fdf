"""Frequent itemset mining over answers, extending conditions a few questions at a time."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, expr, when

from crosstally.functions.recoding import position_in, value_at
from crosstally.operators.lookups import lookup_join
from crosstally.runtime.workspace import materialize

_QUESTIONS_PER_PRUNING = 3


def find_frequent_conditions(
    df: DataFrame, codes: Mapping[str, Sequence[int]], outcome: Column, min_rows: int
) -> DataFrame:
    """Return conditions matching at least ``min_rows`` rows, with their ``n`` and outcome ``hits``.

    A condition has a code in some question columns and null in the rest; off-scale codes are
    treated as missing. Each step expands a pattern into variants with and without its next answer,
    then aggregates identical patterns. Patterns with an infrequent prefix are pruned, since
    extending a condition cannot increase its support. Cost depends on pattern count, not row count.
    """
    # Encode each pattern as a mixed-radix integer with one digit per question; 0 means no answer.
    strides = list(
        accumulate((len(scale) + 1 for scale in codes.values()), mul, initial=1)
    )
    if strides[-1] >= 2**63:
        raise ValueError(
            f"The answers to these {len(codes)} questions do not fit in 63 bits"
        )
    digits = (
        position_in(name, scale, -1).cast("long") + 1 for name, scale in codes.items()
    )
    packed = sum(digit * stride for digit, stride in zip(digits, strides)).alias(
        "pattern"
    )
    patterns_df = df.groupBy(packed).agg(
        count("*").alias("n"), count_if(outcome).alias("hits")
    )

    pattern, answers = col("pattern"), []
    for step, (name, stride, next_stride) in enumerate(
        zip(codes, strides, strides[1:])
    ):
        if step and step % _QUESTIONS_PER_PRUNING == 0:
            patterns_df = materialize(patterns_df, "patterns").withColumn(
                "condition", pattern % stride
            )
            support_df = patterns_df.groupBy("condition").agg(F.sum("n").alias("n"))
            frequent_df = support_df.filter(col("n") >= min_rows).select("condition")
            patterns_df = lookup_join(patterns_df, frequent_df, ["condition"], "inner")
        digit = expr(f"pattern % {next_stride} div {stride}")
        both_variants = array(pattern, pattern - digit * stride)
        variants = when(digit > 0, both_variants).otherwise(array(pattern))
        grouped = patterns_df.withColumn("pattern", explode(variants)).groupBy(
            "pattern"
        )
        patterns_df = grouped.agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
        answers.append(value_at((digit - 1).cast("int"), codes[name]).alias(name))
    return patterns_df.filter((col("n") >= min_rows) & (pattern > 0)).select(
        *answers, "n", "hits"
    )
