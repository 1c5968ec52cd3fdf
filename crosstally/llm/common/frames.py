"""DataFrame helpers for column aliasing, surrogate keys and grouped Arrow processing."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from crosstally.operators.cleaning import require_columns
from crosstally.operators.ordering import number_rows


class WorkTable:
    """A DataFrame wrapper that aliases input columns to avoid collisions with intermediate columns.

    In ``rows``, columns required by the operator are renamed to their role, such as ``text``.
    All other columns get internal aliases.
    """

    def __init__(self, df: DataFrame, **roles: str):
        require_columns(df, list(roles.values()))
        role_by_column = {name: role for role, name in roles.items()}
        self._names = df.columns
        self._private = [
            role_by_column.get(name, f"_input_{i}") for i, name in enumerate(df.columns)
        ]
        string_casts = {
            role: col(role).cast("string")
            for role in ("text", "source")
            if role in roles
        }
        self.rows = df.toDF(*self._private).withColumns(string_casts)

    def result(self, transformed_df: DataFrame, **outputs: Column | str) -> DataFrame:
        """Restore the input column names and overwrite or append the columns in ``outputs``."""
        output_names = {name.lower() for name in outputs}
        columns = {
            name: alias
            for name, alias in zip(self._names, self._private)
            if name in outputs or name.lower() not in output_names
        } | outputs
        return transformed_df.select(*columns.values()).toDF(*columns)


class KeyedTable(WorkTable):
    """A work table with a unique integer ``key`` that preserves ``id`` order.

    Unique, non-null integer IDs are used directly. Otherwise, row numbers serve as surrogate keys,
    with null IDs sorted last and ties broken deterministically by row content.
    """

    def __init__(self, df: DataFrame, **roles: str):
        super().__init__(df, **roles)
        invalid_ids_df = (
            self.rows.groupBy("id").count().filter("count > 1 OR id IS NULL")
        )
        has_integer_ids = isinstance(self.rows.schema["id"].dataType, IntegralType)
        self._ids_are_keys = has_integer_ids and invalid_ids_df.isEmpty()
        if self._ids_are_keys:
            indexed_df = self.rows.withColumn("place", col("id").cast("long"))
        else:
            tiebreakers = {
                "content": xxhash64(to_json(struct("*"))),
                "part": spark_partition_id(),
            }
            sort_keys = [col("id").asc_nulls_last(), *tiebreakers]
            indexed_df = number_rows(
                self.rows.withColumns(tiebreakers), sort_keys
            ).drop(*tiebreakers)
        # Make the key non-nullable so joins do not add null filters that prevent shuffle reuse.
        self.rows = indexed_df.withColumn("key", coalesce("place", lit(0))).drop(
            "place"
        )

    def key_to_id(self, df: DataFrame, column: str) -> DataFrame:
        """Map the keys in ``column`` back to their original IDs."""
        if self._ids_are_keys:
            return df.withColumn(
                column, col(column).cast(self.rows.schema["id"].dataType)
            )
        id_lookup_df = self.rows.select(
            col("key").alias(column), col("id").alias("_its_id")
        )
        return (
            df.join(id_lookup_df, column)
            .drop(column)
            .withColumnRenamed("_its_id", column)
        )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by an integer key.

    Avoids the per-group overhead of ``applyInArrow``. The caller must bound each group's size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*pending, batch])
            keys = rows[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield from func(rows[:last_group_start])
            pending = [rows[last_group_start:]]
        for rows in pending:
            yield from func(rows)

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def numpy_columns(batch: pa.RecordBatch, *columns: str) -> list[np.ndarray]:
    """Convert the given columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[column].to_numpy(zero_copy_only=False) for column in columns]
