"""Connected components of a graph represented as a DataFrame of edges."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from crosstally.llm.common.frames import numpy_columns
from crosstally.runtime.workspace import materialize

EDGE_SCHEMA = "key long, root long"
LINKS_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``key`` to its ``root``, the smallest key in its connected component.

    ``edges`` must be materialized, with ``root < key`` in each row. Each task first contracts its
    edges locally. Large-star and small-star steps (Kiveris et al., 2014) then merge the results.
    These use only partial aggregates and joins, so no component has to fit in a single task.
    """
    num_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    edges = materialize(
        edges.coalesce(num_partitions).mapInArrow(_contract_partition, EDGE_SCHEMA),
        "links",
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges


def replace_with_roots(df: DataFrame, components: DataFrame, column: str) -> DataFrame:
    """Replace each key in ``column`` with the root of its component."""
    roots_df = components.select(col("key").alias(column), col("root").alias("_root"))
    joined_df = df.join(roots_df, column, "left")
    return joined_df.withColumn(column, coalesce("_root", column)).drop("_root")


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an in-memory graph's sorted nodes and the smallest node reachable from each."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents[parents], parents):
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= LINKS_PER_TASK:
            yield _to_star_edges(buffer)
            buffer, num_edges = [], 0
    if buffer:
        yield _to_star_edges(buffer)


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    nodes, roots = local_connected_components(
        *numpy_columns(pa.concat_batches(batches), "key", "root")
    )
    return pa.record_batch({"key": nodes, "root": roots}).filter(nodes != roots)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every key has exactly one root and is not itself the root of another key."""
    endpoints_df = edges.selectExpr(
        "stack(2, key, true, root, false) AS (node, is_key)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        expr("bool_or(is_key) AND count(*) > 1 AS unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("key").agg(F.min("root").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    parents_df = materialize(_min_neighbours(edges), "parents")
    return replace_with_roots(edges, parents_df, "root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node among them."""
    joined_df = edges.join(_min_neighbours(edges).toDF("key", "smallest"), "key")
    return joined_df.selectExpr(
        "IF(root = smallest, key, root) AS key", "smallest AS root"
    ).distinct()
