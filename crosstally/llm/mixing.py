"""Mix sources to target weights using systematic sampling.

Each document gets an interval in its source's cumulative sum of expected copies. The intervals are
shifted by one random offset per source, and a document is sampled once for every integer in its
interval. Sorting by size keeps a source's total within one document of its target, which
independent sampling would not. To bound that error by a small document, the expected copies of the
few dominant documents are rounded to integers first, and the remaining rates compensate.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    least,
    lit,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from crosstally.llm.common.frames import KeyedTable, WorkTable
from crosstally.llm.common.text import word_count
from crosstally.operators.lookups import lookup_join
from crosstally.operators.ordering import number_rows
from crosstally.runtime.workspace import constant_table, materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Documents above this fraction of their source's words are dominant, so a source has fewer than 50.
DOMINANT_SHARE = 0.02

_SORT_COLUMNS = ("size", "lot", "key")
# Decimal addition is exact, so the prefix sums do not depend on range partition boundaries.
_DECIMAL_TYPE = "decimal(18, 12)"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute each document's copy count for a mix of ``total_share`` times the corpus word count.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a list that is
    cycled over the sources in code-point order, nulls last. Each source's target is capped at
    ``max_repeats`` times its word count; the excess is redistributed by weight among the others.

    Adds ``size`` (word count), ``source_size``, ``target`` (the source's target word count) and
    ``copies`` (the source's sampling rate rounded up or down). A source deviates from its target by
    at most :data:`DOMINANT_SHARE` of its words, unless it has too few small documents to offset the
    dominant ones. The result depends on the rows and the seed, but not on the partitioning.

    Null is treated as its own source. Null or empty texts have size 0, and a source with no words
    gets no copies. Long texts are not truncated. Duplicate rows and rows with null ids are sampled
    normally, and ties in size are broken by a seeded hash. Empty input returns an empty result.
    Other columns pass through unless their names collide with an output column.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_share, max_repeats) < 0:
        raise ValueError(
            "A mix needs at least one weight, and no negative weight or share"
        )
    table = KeyedTable(docs, id=id_col, text=text_col, source=source_col)
    doc_sizes = table.rows.select("key", "source", word_count("text").alias("size"))
    doc_sizes = materialize(doc_sizes, "sizes")
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(_with_weights(sources, weights), "sources")
    targets = sources.select(
        "source",
        "source_size",
        _target_word_count(sources, total_share, max_repeats).alias("target"),
    )

    expected_copies = expr("coalesce(try_divide(target, source_size), 0)").cast(
        _DECIMAL_TYPE
    )
    doc_rates = lookup_join(doc_sizes, targets, ["source"]).withColumns(
        {"expected": expected_copies, "lot": xxhash64(lit(seed), "key")}
    )
    offset = expr(
        f"CAST(pmod(xxhash64({int(seed)}, source), 1000000) / 1e6 AS DECIMAL(6, 6))"
    )
    copies = _count_integer_crossings(col("reached") + offset)
    plan = _with_prefix_sums(
        _round_dominant_documents(doc_rates, offset), _SORT_COLUMNS
    ).select("key", "size", "source_size", "target", copies.alias("copies"))
    output_cols = {name: name for name in plan.columns[1:]}
    return table.result(table.rows.join(plan, "key"), **output_cols)


def repeat_rows(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Repeat each row ``copies_col`` times, dropping rows where the count is zero or null."""
    table = WorkTable(df, copies=copies_col)
    return table.result(
        table.rows.selectExpr("*", "explode(array_repeat(0, INT(copies)))")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        schema = "source string, weight double"
        weight_lookup = constant_table(sources.sparkSession, weights.items(), schema)
        return lookup_join(sources, weight_lookup, ["source"]).fillna({"weight": 0.0})
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    ranked = number_rows(sources, [col("source").asc_nulls_last()])
    return ranked.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    )


def _target_word_count(
    sources: DataFrame, total_share: float, max_repeats: float
) -> Column:
    """Compute source targets by water-filling, so uncapped sources absorb the excess by weight."""
    cap = col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = cap <= col("weight") * scale
        remaining = F.sum(
            col("source_size") * total_share - when(is_capped, cap).otherwise(0)
        )
        new_scale = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if new_scale is None or new_scale <= scale:
            return least(cap, col("weight") * scale)
        scale = new_scale


def _count_integer_crossings(end: Column) -> Column:
    """Count the integers in the interval ``(end - expected, end]``."""
    return (floor(end) - floor(end - col("expected"))).cast("long")


def _round_dominant_documents(doc_rates: DataFrame, offset: Column) -> DataFrame:
    """Round ``expected`` for dominant documents and adjust the remaining rates to compensate."""
    is_dominant = col("size") > col("source_size") * DOMINANT_SHARE
    prefix_sum = F.sum("expected").over(
        Window.partitionBy("source").orderBy(*_SORT_COLUMNS)
    )
    rounded = doc_rates.filter(is_dominant).withColumn(
        "expected", _count_integer_crossings(prefix_sum + offset).cast(_DECIMAL_TYPE)
    )
    rounded = materialize(rounded, "dominant-documents")
    adjusted_rate = expr(
        "try_divide(max(target) - sum(size * expected), max(source_size) - sum(size))"
    )
    source_rates = rounded.groupBy("source").agg(adjusted_rate.alias("needed"))
    remaining = lookup_join(doc_rates.filter(~is_dominant), source_rates, ["source"])
    rate = expr(
        "least(greatest(coalesce(needed, expected), floor(expected)), ceil(expected))"
    )
    return rounded.unionByName(
        remaining.withColumn("expected", rate.cast(_DECIMAL_TYPE)).drop("needed")
    )


def _with_prefix_sums(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Add ``reached``, the inclusive prefix sum of ``expected`` within each source.

    A large source spans many range partitions. Each computes a local prefix sum and adds the totals
    of the preceding partitions. The partitioned data is materialized so that the totals and the
    local sums use the same partition assignment.
    """
    partitioned = df.repartitionByRange("source", *sort_cols).withColumn(
        "part", spark_partition_id()
    )
    partitioned = materialize(partitioned, "sorted-ranges")
    total = F.sum("expected").cast("decimal(28, 12)")
    totals = partitioned.groupBy("source", "part").agg(total.alias("total"))
    running_total = F.sum("total").over(Window.partitionBy("source").orderBy("part"))
    offset = (running_total.cast("decimal(28, 12)") - col("total")).alias("before")
    joined = lookup_join(
        partitioned, totals.select("source", "part", offset), ["source", "part"]
    )
    local_sum = F.sum("expected").over(
        Window.partitionBy("source", "part").orderBy(*sort_cols)
    )
    return joined.withColumn("reached", col("before") + local_sum)
