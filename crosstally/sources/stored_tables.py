"""Parquet tables that incremental jobs update in labelled, atomic batches.

Each batch is written to its own directory, with a manifest listing the table's active segments,
and is committed by writing an empty marker file. A failed job therefore leaves the last committed
snapshot readable. Writes are idempotent: a batch whose label is already committed is skipped.

A table may be partitioned, so that a batch reads and rewrites only the affected partitions. Tiered
compaction keeps the number of segments per partition logarithmic in the number of batches. Data is
never modified in place or deleted. Concurrent writers are not supported.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from crosstally.functions.sql_text import sql_name
from crosstally.operators.lookups import null_safe_join_condition
from crosstally.operators.packing import Dictionaries, pack_rows
from crosstally.operators.revisions import get_latest_per_key
from crosstally.runtime.filesystem import exists, list_names, read_text, write_text
from crosstally.runtime.workspace import constant_table

# Partition IDs are taken modulo this value, which bounds the manifest size.
MAX_PARTITIONS = 512
KEYS_PER_PARTITION = 1_000_000

_PARTITION = "stored_partition"


class _Segment(NamedTuple):
    """The data one batch wrote to one partition. ``tier`` is its compaction level."""

    batch: str
    partition: int
    tier: int

    @property
    def folder(self) -> str:
        return f"{self.batch}/{_PARTITION}={self.partition}"


def range_partition_expr(column: str) -> str:
    """Return SQL that range-partitions an integer key, so recent keys span few partitions."""
    return f"{sql_name(column)} div {KEYS_PER_PARTITION}"


class StoredTable:
    """An append-only table written in batches.

    ``partition`` is an integer SQL expression over its columns. When a partition has more than
    ``compact_after`` segments in one tier, they are compacted into one segment in the next tier.
    ``dictionaries`` lists common values of string columns, used to pack rows for the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: str | None = None,
        compact_after: int = 7,
        dictionaries: Dictionaries | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition
        self.compact_after = compact_after
        self.dictionaries = dictionaries
        self._batches = self._count_batches()
        manifest_entries = (
            self._manifest(self._batches - 1)["pieces"] if self._batches else []
        )
        self._pieces = [_Segment(*entry) for entry in manifest_entries]

    def has(self, label: str) -> bool:
        """Check whether a batch with this label has been committed."""
        return self._find(label) is not None

    def next_label(self, prefix: str) -> str:
        """Generate a label for an idempotent batch, which does not need a stable one."""
        return f"{prefix}-{self._batches}"

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the latest snapshot, optionally pruned to the partitions that ``near`` maps to."""
        return self._scan(self._pieces_near(near))

    def read_batch(self, label: str) -> DataFrame:
        """Read the rows written by one batch."""
        batch = self._find(label)
        return self._scan(self._written(batch) if batch else [])

    def append(self, rows: DataFrame, label: str) -> None:
        """Append rows to the table and compact any full tiers."""
        self._commit(rows, label)
        while segments := self._lowest_full_tier():
            merged_df = self._merge(self._scan(segments))
            self._commit(
                merged_df, self.next_label("compaction"), segments, segments[0].tier + 1
            )

    def obsolete_folders(self) -> list[str]:
        """List superseded and orphaned directories, safe to delete once no reader uses them."""
        batches = [
            name for name in list_names(self.spark, self.path) if name[0].isdigit()
        ]
        past_batches = [
            name for name in batches if int(name.partition(".")[0]) < self._batches
        ]
        written_dirs = {
            seg.folder for batch in past_batches for seg in self._written(batch)
        }
        active_dirs = {seg.folder for seg in self._pieces}
        return [
            f"{self.path}/{directory}"
            for directory in sorted(written_dirs - active_dirs)
        ]

    def _merge(self, rows: DataFrame) -> DataFrame:
        return rows

    def _commit(
        self,
        rows: DataFrame,
        label: str,
        superseded: Sequence[_Segment] = (),
        tier: int = 0,
    ) -> None:
        if self.has(label):
            return
        batch_id = f"{self._batches:010d}"
        batch = f"{batch_id}.{label}.{uuid.uuid4().hex}"
        self._placed(rows).write.parquet(f"{self.path}/{batch}", partitionBy=_PARTITION)

        removed = set(superseded)
        segments = [seg for seg in self._pieces if seg not in removed] + self._written(
            batch, tier
        )
        manifest = json.dumps({"label": label, "batch": batch, "pieces": segments})
        write_text(self.spark, f"{self.path}/_manifests/{batch_id}.json", manifest)
        write_text(self.spark, f"{self.path}/_labels/{label}", batch_id)
        write_text(self.spark, f"{self.path}/_complete/{batch_id}", "")
        self._batches, self._pieces = self._batches + 1, segments

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Add the partition ID column and rebalance so that few tasks write each partition."""
        partitioned_df = rows.withColumn(_PARTITION, expr(self._partition_number()))
        if not self.partition:
            return partitioned_df
        packed = pack_rows(partitioned_df, rows.columns, self.dictionaries)
        rebalanced_df = packed.groups.hint(
            "rebalance", _PARTITION
        ).sortWithinPartitions(_PARTITION)
        return replace(packed, groups=rebalanced_df).unpack()

    def _count_batches(self) -> int:
        """Count committed batches by exponential search for the first missing commit marker."""

        def is_missing(batch_id: int) -> bool:
            return not exists(self.spark, f"{self.path}/_complete/{batch_id:010d}")

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        if not upper_bound and any(
            "." in n for n in list_names(self.spark, f"{self.path}/_complete")
        ):
            raise ValueError(
                f"{self.path} was written by version 0.1; rebuild it in a new folder"
            )
        return bisect_left(range(upper_bound), True, key=is_missing)

    def _manifest(self, batch_id: int) -> dict:
        return json.loads(
            read_text(self.spark, f"{self.path}/_manifests/{batch_id:010d}.json")
        )

    def _find(self, label: str) -> str | None:
        """Return the committed batch directory for a label, ignoring labels from failed writes."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"A batch label holds letters, digits, _ and - only, got {label!r}"
            )
        label_path = f"{self.path}/_labels/{label}"
        batch_id = (
            read_text(self.spark, label_path) if exists(self.spark, label_path) else ""
        )
        if not batch_id or int(batch_id) >= self._batches:
            return None
        manifest = self._manifest(int(batch_id))
        return manifest["batch"] if manifest["label"] == label else None

    def _partition_number(self) -> str:
        return f"INT(pmod(coalesce({self.partition or 0}, 0), {MAX_PARTITIONS}))"

    def _pieces_near(self, rows: DataFrame | None) -> list[_Segment]:
        if rows is None or len({seg.partition for seg in self._pieces}) < 2:
            return self._pieces
        partitions_df = rows.selectExpr(self._partition_number()).distinct()
        partition_ids = {partition_id for (partition_id,) in partitions_df.collect()}
        return [seg for seg in self._pieces if seg.partition in partition_ids]

    def _written(self, batch: str, tier: int = 0) -> list[_Segment]:
        entries = (
            name.partition("=")
            for name in list_names(self.spark, f"{self.path}/{batch}")
        )
        return [
            _Segment(batch, int(value), tier)
            for key, _, value in entries
            if key == _PARTITION
        ]

    def _lowest_full_tier(self) -> list[_Segment]:
        counts = Counter((seg.partition, seg.tier) for seg in self._pieces)
        candidates = [
            seg
            for seg in self._pieces
            if counts[seg.partition, seg.tier] > self.compact_after
        ]
        lowest_tier = min((seg.tier for seg in candidates), default=None)
        return [seg for seg in candidates if seg.tier == lowest_tier]

    def _scan(self, pieces: Sequence[_Segment]) -> DataFrame:
        if not pieces:
            return constant_table(self.spark, [], self.schema)
        paths = [f"{self.path}/{seg.folder}" for seg in pieces]
        return self.spark.read.schema(self.schema).parquet(*paths)


class KeyedTable(StoredTable):
    """A merge-on-read table that returns the latest row for each key.

    An upsert writes only the changed rows. The partition expression must depend only on the keys.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], **layout
    ):
        super().__init__(spark, path, f"{schema}, _batch bigint", **layout)
        self.keys = keys

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the latest row per key, optionally pruned to the partitions ``near`` maps to."""
        oldest_first = sorted(
            self._pieces_near(near), key=lambda seg: (-seg.tier, seg.batch)
        )
        base_segments = {seg.partition: seg for seg in reversed(oldest_first)}
        update_segments = [
            seg for seg in oldest_first if seg != base_segments[seg.partition]
        ]
        base_df = self._scan(list(base_segments.values()))
        if not update_segments:
            return base_df.drop("_batch")
        updates_df = self._scan(update_segments)
        unchanged_df = base_df.join(
            updates_df,
            null_safe_join_condition(base_df, updates_df, self.keys),
            "left_anti",
        )
        return unchanged_df.unionByName(self._merge(updates_df)).drop("_batch")

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Insert or replace rows. The input must have at most one row per key."""
        self.append(rows.withColumn("_batch", lit(self._batches).cast("bigint")), label)

    def _merge(self, rows: DataFrame) -> DataFrame:
        return get_latest_per_key(rows, self.keys, ["_batch"])


class TotalsTable(StoredTable):
    """A table of per-key counters that are summed across batches."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], **layout
    ):
        super().__init__(spark, path, schema, **layout)
        self.keys = keys

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the totals for each key."""
        stored_df = super().read(near)
        return self._merge(stored_df) if len(self._pieces) > 1 else stored_df

    def add(self, increments: DataFrame, label: str) -> None:
        """Increment the counters. The input must have at most one row per key."""
        self.append(increments, label)

    def _merge(self, rows: DataFrame) -> DataFrame:
        counter_columns = [name for name in rows.columns if name not in self.keys]
        return rows.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in counter_columns)
        )
