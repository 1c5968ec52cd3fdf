"""Split a bucket's pairwise comparisons into bounded tiles without materializing a row per pair."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crosstally.llm.common.arrays import group_slices
from crosstally.llm.common.frames import numpy_columns
from crosstally.runtime.workspace import materialize


def assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Replace ``bucket`` with ``tile`` so each left/right pair in a bucket shares exactly one tile.

    ``members`` has ``bucket``, ``left`` (the row's side), ``key`` and ``rank`` columns. Candidate
    pairs consist of a left row and a higher-ranked right row; buckets with none are dropped. Sides
    larger than ``block_size`` rows are hashed into blocks, with one tile per left/right block pair.
    """
    members = materialize(members, "bucket-sides")
    block_counts_df = (
        members.groupBy("bucket")
        .agg(
            expr(f"ceil(count_if(left) / {block_size}) AS left_blocks"),
            expr(f"ceil(count_if(NOT left) / {block_size}) AS right_blocks"),
            expr("min(IF(left, rank, NULL)) < max(IF(left, NULL, rank)) AS has_pair"),
        )
        .filter("has_pair")
    )
    # Materialize both join inputs so Spark can split partitions skewed by a hot bucket.
    replicated_df = members.join(
        materialize(block_counts_df, "bucket-extents"), "bucket"
    ).selectExpr(
        *members.columns,
        "pmod(xxhash64(key), IF(left, left_blocks, right_blocks)) AS own",
        "explode(sequence(0, IF(left, right_blocks, left_blocks) - 1)) AS other",
    )
    tile_id = expr("xxhash64(bucket, IF(left, own, other), IF(left, other, own))")
    return replicated_df.withColumn("tile", tile_id).drop("bucket", "own", "other")


def iter_tile_sides(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of each two-sided tile in a batch sorted by tile."""
    tile_ids, is_left = numpy_columns(batch, "tile", "left")
    indices = np.arange(len(batch))
    for rows in group_slices(tile_ids):
        left_indices = indices[rows][is_left[rows]]
        right_indices = indices[rows][~is_left[rows]]
        if len(left_indices) and len(right_indices):
            yield left_indices, right_indices
