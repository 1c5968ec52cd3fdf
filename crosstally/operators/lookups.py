"""Joins between a large fact table and a lookup table of unknown size.

The lookup is broadcast only if its estimated size is small. Otherwise both sides are shuffled, and
hot keys are salted to spread their rows over several tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from crosstally.functions.sql_text import sql_name
from crosstally.runtime.workspace import materialize

BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_TASK = 1_000_000

# A key is hot only above this share of all rows, so there are never more than 100,000 hot keys.
_HOT_KEY_SHARE = 1e-5
# Likewise, there are never more than 10,000 common keys.
_COMMON_KEY_SHARE = 1e-4


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the size, estimated from values as strings, fits :data:`BROADCAST_BYTES`."""
    sizes = (
        f"16 + coalesce(octet_length(STRING({sql_name(name)})), 0)"
        for name in df.columns
    )
    estimated_bytes = df.selectExpr(f"coalesce(sum({' + '.join(sizes)}), 0)").first()[0]
    return estimated_bytes <= BROADCAST_BYTES


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows if there are at most ``limit``; otherwise return ``None``."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Build a null-safe equality condition on the join keys."""
    return [left[name].eqNullSafe(right[name]) for name in map(sql_name, keys)]


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Enrich ``facts`` with the non-key columns of ``lookup`` using a null-safe join.

    ``how`` is ``left`` or ``inner``. The size check evaluates the lookup an extra time, so
    materialize it first if it is expensive to compute.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup join is 'left' or 'inner', got {how!r}")
    columns = [*facts.columns, *(name for name in lookup.columns if name not in keys)]
    if fits_broadcast(lookup):
        lookup = broadcast(lookup)
    else:
        facts, lookup = _salt_hot_keys(facts, lookup, keys)
        keys = [*keys, "_salt"]
    key_aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{sql_name(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = facts.join(lookup.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined.selectExpr(*map(sql_name, columns))


def long_tail_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left :func:`lookup_join` optimized for a few common keys and many rare ones.

    If the rare keys make the lookup too large to broadcast, the common keys are joined separately
    so that their fact rows avoid the shuffle. Both sides are scanned several times.
    """
    if fits_broadcast(lookup):
        return lookup_join(facts, lookup, keys)
    key_hash = xxhash64(
        *(col(sql_name(key)).cast(facts.schema[key].dataType) for key in keys)
    )
    key_counts = facts.groupBy(key_hash.alias("_common")).count()
    threshold = key_counts.agg(F.sum("count") * _COMMON_KEY_SHARE).scalar()
    common = key_counts.filter(col("count") > threshold).drop("count")
    common = broadcast(materialize(common, "common-keys"))

    def join_subset(how: str) -> DataFrame:
        subsets = (
            df.join(common, key_hash == col("_common"), how) for df in (facts, lookup)
        )
        return lookup_join(*subsets, keys)

    return join_subset("left_semi").union(join_subset("left_anti"))


def _salt_hot_keys(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt each hot key in proportion to its row count, and replicate its lookup row per salt.

    The salt is derived from the input partition ID, so it spreads even identical rows and is
    stable across task retries.
    """
    key_hash = xxhash64(*map(sql_name, keys)).alias("_key_hash")
    counts = facts.groupBy(key_hash).count()
    max_rows = counts.agg(greatest(F.sum("count") * _HOT_KEY_SHARE, lit(ROWS_PER_TASK)))
    salts = counts.select(
        "_key_hash", ceil(col("count") / max_rows.scalar()).alias("_salts")
    )
    hot_keys = broadcast(materialize(salts.filter("_salts > 1"), "hot-keys"))

    def add_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(hot_keys, "_key_hash", "left")
            .fillna({"_salts": 1})
        )

    key_casts = {
        key: col(sql_name(key)).cast(facts.schema[key].dataType) for key in keys
    }
    return (
        add_salt_count(facts).withColumn("_salt", spark_partition_id() % col("_salts")),
        add_salt_count(lookup.withColumns(key_casts)).withColumn(
            "_salt", explode(sequence(lit(0), col("_salts") - 1))
        ),
    )
