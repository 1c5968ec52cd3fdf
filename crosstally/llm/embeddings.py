"""Group near-duplicate embeddings using lattice LSH and exact cosine similarity.

Identical vectors are deduplicated first. In each hash table, the vectors that probe a cell are
compared with the vectors indexed in it, using matrix multiplication over tiles of bounded size.
Each pair is counted only in the first table where it collides, so tasks can emit counts and
components instead of pairs.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from crosstally.llm.common.components import (
    connected_components,
    local_connected_components,
    replace_with_roots,
)
from crosstally.llm.common.frames import KeyedTable, map_groups, numpy_columns
from crosstally.llm.common.tiles import assign_tiles, iter_tile_sides
from crosstally.llm.lattice import LatticeHash, tune_lattice_hash
from crosstally.runtime.workspace import materialize

TILE_SIDE_ROWS = 512

_HASH_BATCH_ROWS = 1024
_VALID_VECTOR_FILTER = """label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < DOUBLE('Infinity'))"""
# 128-bit key for joining results back to rows. xxhash64 skips nulls, so the size must be included.
_DIGEST_EXPR = (
    "struct(xxhash64(size(vector), vector), xxhash64(vector, size(vector))) AS digest"
)


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    probes: int = 8,
    seed: int = 0,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Link same-label vectors with cosine similarity >= ``threshold`` into connected components.

    Pairs below the threshold are never linked. Pairs exactly at it are found with probability
    ``recall``, and more similar pairs with higher probability. Adds ``n_links`` (the number of
    directly linked vectors), ``component_id`` (the minimum id in the vector's component) and
    ``kept``.

    A vector has no links if it or its label is null, if it is empty or all zeros, or if it contains
    a null or non-finite value. Vectors of different dimensions are never linked. Duplicate rows are
    linked to each other. Exactly one row per component is marked ``kept``, preferring non-null ids.
    Empty input returns an empty result. Other columns pass through unless their names conflict with
    an output column.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and 1 <= probes <= 240):
        raise ValueError(
            "Threshold and recall lie between 0 and 1, and probes from 1 to 240"
        )
    table = KeyedTable(vectors, id=id_col, vector=vector_col, label=label_col)
    valid = table.rows.select("key", "label", "vector").filter(_VALID_VECTOR_FILTER)
    vector_counts = valid.groupBy("label", "vector").agg(
        F.min("key").alias("key"), count("*").alias("copies")
    )
    distinct = materialize(
        vector_counts.selectExpr("*", _DIGEST_EXPR), "distinct-vectors"
    )
    max_label_count = (
        distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    family = tune_lattice_hash(threshold, recall, max_label_count, probes, seed)

    tiles = assign_tiles(_build_bucket_members(distinct, family), TILE_SIDE_ROWS)
    tile_vectors = tiles.join(distinct.drop("label", "digest"), "key")
    compare = partial(_compare_tiles, family, threshold)
    links = materialize(
        map_groups(tile_vectors, "tile", compare, "key long, root long, n long"),
        "links",
    )
    components = connected_components(links.filter("key != root").select("key", "root"))
    with_counts = distinct.join(
        links.groupBy("key").agg(F.sum("n").alias("n")), "key", "left"
    )
    assignments = with_counts.selectExpr(
        "label", "digest", "key AS root", "copies - 1 + nvl(n, 0) AS n"
    )
    assignments = materialize(
        replace_with_roots(assignments, components, "root"), "linked-vectors"
    )

    with_digest = table.rows.selectExpr("*", _DIGEST_EXPR)
    grouped = with_digest.join(assignments, ["label", "digest"], "left").withColumns(
        {"root": coalesce("root", "key"), "kept": expr("coalesce(root, key) = key")}
    )
    return table.result(
        table.key_to_id(grouped, "root"),
        n_links=coalesce("n", lit(0)),
        component_id="root",
        kept="kept",
    )


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows for each vector dimension, along with their vectors as a float64 matrix.

    Each vector is scaled by a power of two to avoid overflow without changing cosine similarity.
    """
    dims = pc.list_value_length(batch["vector"]).to_numpy()
    for dim in np.unique(dims):
        rows = batch.filter(dims == dim)
        matrix = rows["vector"].flatten().cast(pa.float64()).to_numpy().reshape(-1, dim)
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        yield rows, np.ldexp(matrix, -exponents)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build_bucket_members(vectors: DataFrame, family: LatticeHash) -> DataFrame:
    """Emit a right-side row for each vector's home cells and a left-side row for its probes.

    Most probes hit no indexed vector with a larger key and are dropped before they are
    materialized or counted.
    """
    home_buckets = materialize(
        _assign_lsh_buckets(vectors, replace(family, probes=1)), "home-cells"
    )
    max_keys = home_buckets.groupBy("bucket", "table").agg(F.max("key").alias("last"))
    probes = _assign_lsh_buckets(vectors, family).drop("table")
    hits = probes.join(materialize(max_keys, "occupied-cells"), "bucket").filter(
        "key < last"
    )
    columns = ["bucket", "key", "key AS rank", "table"]
    left_members = hits.selectExpr(*columns, "true AS left")
    return left_members.union(home_buckets.selectExpr(*columns, "false AS left"))


def _assign_lsh_buckets(vectors: DataFrame, family: LatticeHash) -> DataFrame:
    """Return one ``bucket`` row per vector, hash table and probe."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_tables = (pa.Table.from_batches([batch]) for batch in batches)
        chunks = (
            chunk
            for rows in arrow_tables
            for chunk in rows.to_batches(_HASH_BATCH_ROWS)
        )
        for rows, matrix in (
            group for chunk in chunks for group in _group_by_dimension(chunk)
        ):
            offsets = np.arange(len(rows) + 1) * family.probes
            for table_idx in range(family.tables):
                cells = family.cells(_l2_normalize(matrix), table_idx)
                yield (
                    rows.select(["key", "space"])
                    .append_column(
                        "table", pa.array(np.full(len(rows), table_idx, np.int32))
                    )
                    .append_column(
                        "cells", pa.ListArray.from_arrays(offsets, cells.ravel())
                    )
                )

    namespaced = vectors.selectExpr(
        "key", "vector", "xxhash64(label, size(vector)) AS space"
    )
    cells = namespaced.mapInArrow(
        hash_batches, "key long, space long, table int, cells array<long>"
    )
    probes = cells.selectExpr("*", "explode(cells) AS cell")
    return probes.selectExpr("xxhash64(space, table, cell) AS bucket", "key", "table")


def _compare_tiles(
    family: LatticeHash, threshold: float, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the new link count and minimum reachable key of each row with new links in its tile."""
    for rows, matrix in _group_by_dimension(batch):
        keys, copies, tables = numpy_columns(rows, "key", "copies", "table")
        norms = np.linalg.norm(matrix, axis=1)
        link_counts = np.zeros(len(rows), np.int64)
        roots = keys.copy()
        for left, right in iter_tile_sides(rows):
            cosines = (
                matrix[left] @ matrix[right].T / (norms[left, None] * norms[right])
            )
            src, dst = np.nonzero(
                (cosines >= threshold) & (keys[left, None] < keys[right])
            )
            for prev_table in range(tables[left[0]]):
                if not len(src):
                    break
                cells = family.cells(
                    _l2_normalize(matrix[np.append(left, right)]), prev_table
                )
                already_seen = (cells[src] == cells[len(left) + dst, :1]).any(axis=1)
                src, dst = src[~already_seen], dst[~already_seen]
            if len(src):
                src, dst = left[src], right[dst]
                endpoints = np.append(src, dst)
                np.add.at(link_counts, endpoints, copies[np.append(dst, src)])
                nodes, node_roots = local_connected_components(keys[src], keys[dst])
                roots[endpoints] = node_roots[np.searchsorted(nodes, keys[endpoints])]
        yield pa.record_batch({"key": keys, "root": roots, "n": link_counts}).filter(
            link_counts > 0
        )
