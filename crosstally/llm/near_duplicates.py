"""Group near-duplicate texts using MinHash LSH, Bayesian pruning and exact verification.

Texts with identical shingle sets are deduplicated first. Each member of an LSH bucket is then
compared with the bucket's pivot (its smallest key), which connects even a very large group of
near-duplicates in linear time. Finally, all remaining cross-group pairs in each bucket are
compared. Pairs are generated only inside tasks, in tiles of bounded size, and only edges that merge
two groups are emitted.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, expr, lit

from crosstally.llm.common.arrays import group_slices
from crosstally.llm.common.components import (
    EDGE_SCHEMA,
    connected_components,
    replace_with_roots,
)
from crosstally.llm.common.frames import KeyedTable, map_groups, numpy_columns
from crosstally.llm.common.text import iter_text_chunks
from crosstally.llm.common.tiles import assign_tiles, iter_tile_sides
from crosstally.llm.minhash import MinHash, prune_pairs
from crosstally.runtime.workspace import materialize

TILE_SIDE_ROWS = 256

_SKETCH_SCHEMA = "key long, n_shingles long, content binary, signature binary"
_TILE_SCHEMA = "tile long, left boolean, key long, rank long, root long, band int"


def group_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicate documents and mark one document per group to keep.

    Every edge is verified against the full shingle sets. Adds ``n_shingles``, ``component_id`` (the
    smallest id in the document's connected component) and ``kept``.

    A text that is null or has no words has no shingles, matches nothing and is kept. Long texts are
    not truncated. Exactly one row per group is kept, even with duplicate rows or ids; a row with a
    null id is kept only if its group has no non-null id. Empty input returns an empty result. Other
    columns pass through unless their names collide with an output column.
    """
    table = KeyedTable(docs, id=id_col, text=text_col)
    texts = table.rows.select("key", "text")
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, minhash), _SKETCH_SCHEMA),
        "sketches",
    )
    by_content = sketches.filter("n_shingles > 0").groupBy("content")
    canonical_keys = materialize(
        by_content.agg(F.min("key").alias("first")), "distinct-sets"
    )
    deduplicated = sketches.join(
        canonical_keys.selectExpr("first AS key"), "key", "left_semi"
    )

    members = materialize(
        _find_bucket_collisions(deduplicated, minhash), "bucket-members"
    )
    candidate_keys = members.selectExpr("explode(array(key, pivot)) AS key").distinct()
    signatures = sketches.select("key", "signature").join(candidate_keys, "key")
    candidates = materialize(signatures.join(texts, "key"), "candidates")
    pivot_groups = _find_verified_components(
        _build_pivot_candidates(members), candidates, minhash
    )
    merged_groups = _find_verified_components(
        _build_cross_group_candidates(members, pivot_groups), candidates, minhash
    )

    grouped = sketches.join(canonical_keys, "content", "left").select(
        "key", "n_shingles", coalesce("first", "key").alias("root")
    )
    grouped = replace_with_roots(
        replace_with_roots(grouped, pivot_groups, "root"), merged_groups, "root"
    )
    grouped = table.key_to_id(grouped.withColumn("kept", expr("key = root")), "root")
    return table.result(
        table.rows.join(grouped, "key"),
        n_shingles="n_shingles",
        component_id="root",
        kept="kept",
    )


def _compute_sketches(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            shingle_sets = minhash.shingle_sets(texts)
            yield pa.record_batch(
                {
                    "key": batch["key"][rows],
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "content": [
                        xxhash.xxh3_128_digest(hashes.tobytes())
                        for hashes in shingle_sets
                    ],
                    "signature": [
                        row.tobytes() for row in minhash.signatures(shingle_sets)
                    ],
                }
            )


def _find_bucket_collisions(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of each LSH bucket, excluding its ``pivot`` (the smallest key)."""
    band_bytes = 2 * minhash.band_rows
    bands = sketches.withColumn(
        "band", explode(lit(list(range(minhash.bands))))
    ).selectExpr(
        "key",
        "band",
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    bucket_stats = bands.groupBy("bucket").agg(
        F.min("key").alias("pivot"), count("*").alias("size")
    )
    shared_buckets = materialize(bucket_stats.filter("size > 1"), "shared-buckets")
    return bands.join(shared_buckets, "bucket").filter("key > pivot")


def _build_pivot_candidates(members: DataFrame) -> DataFrame:
    """Build the rows for comparing each pivot with the members of all its buckets."""
    stack_expr = "stack(2, true, pivot, false, key) AS (left, key)"
    sides = members.selectExpr("pivot AS bucket", stack_expr)
    return sides.distinct().selectExpr("*", "key AS rank", "key AS root", "0 AS band")


def _build_cross_group_candidates(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Rank the members of each bucket by group so that only cross-group pairs are compared.

    The largest group ranks last and is never on the left side, so its size adds only linear work.
    """
    eligible = members.filter("size > 2").selectExpr(
        "bucket", "band", "key", "key AS root"
    )
    with_roots = materialize(
        replace_with_roots(eligible, groups, "root"), "grouped-members"
    )
    multi_group_buckets = (
        with_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            expr("max(struct(count, root)).root AS largest"), count("*").alias("groups")
        )
        .filter("groups > 1")
    )
    return with_roots.join(
        materialize(multi_group_buckets, "mixed-buckets"), "bucket"
    ).selectExpr(
        *with_roots.columns,
        f"IF(root = largest, {np.iinfo(np.int64).max}, root) AS rank",
        "explode(IF(root = largest, array(false), array(false, true))) AS left",
    )


def _find_verified_components(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Prune pairs by signature, verify the rest on their texts, and return connected components."""
    filter_pairs = partial(
        _filter_candidate_pairs, minhash, minhash.fewest_agreements()
    )

    def drop_unpaired_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_paired = np.zeros(len(batch), bool)
        for pairs in filter_pairs(batch):
            is_paired[pairs] = True
        yield batch.select(["tile", "left", "key", "rank", "root", "band"]).filter(
            is_paired
        )

    def find_verified_edges(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        verified = [
            edge
            for pairs in filter_pairs(batch)
            for edge in _verify_pairs(minhash, batch, pairs)
        ]
        endpoints = np.array(verified, np.int64).reshape(-1, 2)
        yield pa.record_batch(
            {"key": endpoints.max(axis=1), "root": endpoints.min(axis=1)}
        )

    tiles = assign_tiles(members, TILE_SIDE_ROWS)
    tiles = map_groups(
        tiles.join(candidates.drop("text"), "key"),
        "tile",
        drop_unpaired_rows,
        _TILE_SCHEMA,
    )
    edges = map_groups(
        tiles.join(candidates, "key"), "tile", find_verified_edges, EDGE_SCHEMA
    )
    return connected_components(materialize(edges, "links"))


def _filter_candidate_pairs(
    minhash: MinHash, fewest_agreements: dict[int, int], batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield each tile's row pairs that pass pruning and did not collide in an earlier band."""
    ranks, bands = numpy_columns(batch, "rank", "band")
    signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16)
    signatures = signatures.reshape(len(batch), minhash.length)
    banded = signatures.reshape(len(batch), minhash.bands, minhash.band_rows)
    for left_rows, right_rows in iter_tile_sides(batch):
        left_indices, right_indices = np.nonzero(
            ranks[left_rows, None] < ranks[right_rows]
        )
        pairs = np.column_stack([left_rows[left_indices], right_rows[right_indices]])
        pairs = prune_pairs(signatures, pairs, fewest_agreements)
        prev_bands = banded[:, : bands[left_rows[0]]]
        already_seen = (
            (prev_bands[pairs[:, 0]] == prev_bands[pairs[:, 1]]).all(axis=2).any(axis=1)
        )
        if not already_seen.all():
            yield pairs[~already_seen]


def _verify_pairs(
    minhash: MinHash, batch: pa.RecordBatch, pairs: np.ndarray
) -> Iterator[tuple]:
    """Yield root-to-root edges for a tile's verified pairs, skipping pairs already connected."""
    rows, pairs = np.unique(pairs, return_inverse=True)
    pairs = pairs.reshape(-1, 2)
    roots = batch["root"].to_numpy()[rows]

    @cache
    def get_shingles(node: int) -> np.ndarray:
        return minhash.shingle_sets(
            [batch["text"][rows[node]].as_buffer().to_pybytes()]
        )[0]

    for pair_slice in group_slices(pairs[:, 0]):
        node, neighbors = pairs[pair_slice.start, 0], pairs[pair_slice, 1]
        neighbors = neighbors[roots[neighbors] != roots[node]]
        if not len(neighbors):
            continue
        is_similar = minhash.similar(
            get_shingles(node), [get_shingles(other) for other in neighbors]
        )
        for other_root in set(roots[neighbors[is_similar]]):
            yield roots[node], other_root
            roots[roots == other_root] = roots[node]
