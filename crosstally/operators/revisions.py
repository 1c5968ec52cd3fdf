"""Deduplication and change detection for versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by the ``version`` columns.

    Partial aggregation shuffles one row per key and input partition, however many versions exist.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*version)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def filter_newer_versions(
    batch: DataFrame, target: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the batch rows to upsert into ``target``, at most one per key.

    Each includes ``previous``, the target row it replaces, or null for a new key. Duplicates and
    stale versions are dropped, which makes a merge independent of batch order.
    """
    existing = target.select(
        *keys, struct(*target.drop(*keys).columns).alias("previous")
    )
    previous_version = struct(*(f"previous.{name}" for name in version))
    return (
        get_latest_per_key(batch, keys, version)
        .join(existing, list(keys), "left")
        .filter(col("previous").isNull() | (struct(*version) > previous_version))
    )
