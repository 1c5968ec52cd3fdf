"""Exact, null-safe detection and removal of duplicate rows.

Duplicates are combined map-side before the shuffle, however many there are. ``dictionaries`` list
the common values of string columns, which reduces shuffle size but never changes a result; see
:mod:`crosstally.operators.packing`. Strings in ``missing`` are compared and returned as null.
"""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, expr, struct

from crosstally.functions.sql_text import sql_name
from crosstally.operators.lookups import null_safe_join_condition
from crosstally.operators.packing import (
    Dictionaries,
    PackedRows,
    group_equal_rows,
    pack_rows,
)


def group_duplicates(
    df: DataFrame,
    dictionaries: Dictionaries | None = None,
    missing: Collection[str] = (),
) -> PackedRows:
    """Return the distinct rows, still packed, with their occurrence count as ``copies``."""
    return group_equal_rows(
        df, df.columns, expr("count(*) AS copies"), dictionaries, missing
    )


def drop_duplicate_rows(
    df: DataFrame,
    dictionaries: Dictionaries | None = None,
    missing: Collection[str] = (),
) -> DataFrame:
    """Deduplicate rows on all columns."""
    return group_duplicates(df, dictionaries, missing).unpack().drop("copies")


def duplicate_count(
    df: DataFrame,
    dictionaries: Dictionaries | None = None,
    missing: Collection[str] = (),
) -> DataFrame:
    """Return one row with ``surplus_rows``, the number of rows that deduplication would remove."""
    counts_df = group_duplicates(df, dictionaries, missing).groups
    return counts_df.selectExpr("coalesce(sum(copies - 1), 0) AS surplus_rows")


def deduplicate_keep_first(
    df: DataFrame,
    order_by: Sequence[str],
    dictionaries: Dictionaries | None = None,
    missing: Collection[str] = (),
) -> DataFrame:
    """Deduplicate on all columns except ``order_by``, keeping the first row in that sort order."""
    key_cols = [name for name in df.columns if name not in order_by]
    min_sort_key = F.min(struct(*order_by)).alias("_first")
    first_rows = group_equal_rows(df, key_cols, min_sort_key, dictionaries, missing)
    return first_rows.unpack().selectExpr("_first.*", *map(sql_name, key_cols))


def deduplicate_stream(
    stream_df: DataFrame,
    dictionaries: Dictionaries | None = None,
    missing: Collection[str] = (),
) -> PackedRows:
    """Emit each distinct row once, in the micro-batch where it first appears (update mode).

    ``dropDuplicates`` on a stream would send every copy of a row to the same task. An aggregation
    combines them map-side first, and its state records whether an earlier batch had the row.
    """
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    is_new = expr("min(_batch_time) = max(_batch_time) AS _is_new")
    packed = group_equal_rows(
        timestamped_df, stream_df.columns, is_new, dictionaries, missing
    )
    return replace(packed, groups=packed.groups.filter("_is_new").drop("_is_new"))


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. Unlike plain ``xxhash64``, it encodes null positions."""
    hash_args = (f"{name} IS NULL, {name}" for name in map(sql_name, columns))
    return expr(f"xxhash64({', '.join(hash_args)})")


def count_duplicates_by_hash(df: DataFrame) -> int:
    """Count the rows that deduplication would remove, when few or none are expected.

    Only hashes are shuffled to find candidates. Full rows are compared where a hash repeats.
    """
    hashed_df = df.withColumn("_hash", row_hash(df.columns))
    repeated_hashes_df = hashed_df.groupBy("_hash").count().filter("count > 1")
    if repeated_hashes_df.isEmpty():
        return 0
    return duplicate_count(
        hashed_df.join(repeated_hashes_df, "_hash", "left_semi")
    ).first()[0]


def content_digest(df: DataFrame) -> str:
    """Return a checksum of the data that is independent of row order and partitioning."""
    row_count, hash_sum = df.agg(
        count("*"), F.sum(row_hash(df.columns).cast("decimal(28, 0)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


def anti_join_rows(
    rows: DataFrame,
    existing_df: DataFrame,
    columns: Sequence[str],
    dictionaries: Dictionaries | None = None,
) -> DataFrame:
    """Return the rows with no null-safe match in ``existing_df`` on ``columns``."""
    if not dictionaries:
        return rows.join(
            existing_df,
            null_safe_join_condition(rows, existing_df, columns),
            "left_anti",
        )
    # Materialize the packed rows, otherwise Spark pushes the join below the packing.
    packed = pack_rows(rows, columns, dictionaries).stored()
    unmatched_df = anti_join_rows(
        packed.groups, pack_rows(existing_df, columns, dictionaries).groups, packed.keys
    )
    return (
        replace(packed, groups=unmatched_df)
        .unpack()
        .select(*map(sql_name, rows.columns))
    )
