"""Sorting and row numbering. DataFrames are unordered, so row positions are stored in ``place``."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    count,
    desc_nulls_last,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from crosstally.functions.recoding import position_in
from crosstally.functions.sql_text import Scalar
from crosstally.runtime.workspace import constant_table, materialize


def descending_order(measure: str, keys: Sequence[str]) -> list[Column]:
    """Build sort expressions for ``measure`` descending, then ``keys`` ascending, nulls last."""
    return [desc_nulls_last(measure), *map(asc_nulls_last, keys)]


def sort_by_measure(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Sort groups by :func:`descending_order`."""
    return df.orderBy(*descending_order(measure, keys))


def sort_by_category(
    df: DataFrame, key: str, order: Sequence[Scalar] = ()
) -> DataFrame:
    """Sort rows in the given category order, with unlisted categories last in ascending order."""
    category_order = [position_in(key, order).asc_nulls_last()] if order else []
    return df.orderBy(*category_order, asc_nulls_last(key))


def reindex_rows(
    summary: DataFrame, key: str, categories: Sequence[Scalar]
) -> DataFrame:
    """Return one row per listed category, with its 1-based position as ``place``.

    Categories missing from the summary get a row of nulls. Unlisted categories are dropped.
    """
    schema = StructType().add("place", "integer").add(key, summary.schema[key].dataType)
    positions = constant_table(
        summary.sparkSession, enumerate(categories, start=1), schema
    )
    return positions.join(summary, key, "left").select("place", *summary.columns)


def preview(df: DataFrame, order: Sequence[Column | str], n: int = 5) -> DataFrame:
    """Return the first ``n`` sorted rows, numbered by ``place``. Each task emits at most ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order)).alias("place")
    return df.orderBy(*order).limit(n).select(row_number, "*")


def number_rows(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based row number, ``place``, without moving all rows to one partition.

    Rows are range-partitioned, then sorted and numbered within each partition. Offsetting by the
    row counts of the preceding partitions gives the global number. The partitions are materialized
    first, so that the offsets are computed from the same rows they are applied to.
    """
    ranges = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        ),
        "sorted-ranges",
    )
    range_stats = sorted(
        ranges.groupBy("_range").agg(F.min("_id"), count("_id")).collect()
    )
    starts = accumulate((size for _, _, size in range_stats), initial=1)
    offsets = [
        (part, start - min_id) for (part, min_id, _), start in zip(range_stats, starts)
    ]
    offsets_df = constant_table(df.sparkSession, offsets, "_range int, _shift bigint")
    return (
        ranges.join(broadcast(offsets_df), "_range")
        .selectExpr("_id + _shift AS place", "*")
        .drop("_range", "_id", "_shift")
    )
