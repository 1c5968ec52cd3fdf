"""Test vector similarity grouping against the full cosine similarity matrix."""

import numpy as np

from crosstally.llm import embeddings
from crosstally.llm.embeddings import group_similar_vectors
from crosstally.llm.lattice import tune_lattice_hash, minimal_vectors, nearest_e8
from crosstally.runtime.workspace import constant_table
from tests.llm.corpus import (
    collect_sorted_by_id,
    connected_component_roots,
    with_clashing_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def run_on_noisy_clusters(
    spark, num_clusters: int, cluster_size: int, noise_std: float
):
    """Group noisy clusters with two labels; return the output rows and exact adjacency matrix."""
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(num_clusters, 64)), cluster_size, axis=0)
    points = rng.permutation(points + rng.normal(0, noise_std, points.shape))
    labels = rng.integers(0, 2, len(points))
    rows = zip(range(len(points)), points.tolist(), labels.tolist())
    df = constant_table(spark, rows, VECTOR_SCHEMA)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return collect_sorted_by_id(group_similar_vectors(df), "vec_id"), adjacency


def test_similar_pairs_are_counted_once_across_hash_tables_and_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "TILE_SIDE_ROWS", 7)
    result, adjacency = run_on_noisy_clusters(spark, 5, 50, 0.07)
    assert [row["n_links"] for row in result] == adjacency.sum(axis=1).tolist()
    assert [row["component_id"] for row in result] == connected_component_roots(
        250, np.argwhere(adjacency)
    )


def test_pairs_near_threshold_meet_recall_target_without_false_positives(spark):
    result, adjacency = run_on_noisy_clusters(spark, 150, 8, 0.27)
    degrees = np.array([row["n_links"] for row in result])
    assert adjacency.sum() > 1000 and (degrees <= adjacency.sum(axis=1)).all()
    assert degrees.sum() >= 0.98 * adjacency.sum()


def test_invalid_vectors_are_unmatched_and_duplicate_rows_are_grouped(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(1, [1.0, 2.0], 0)] * 2 + [(2, [1e300, 2e300], 0), (None, [1.0, 2.1], 0)]
    rows += [(3, [1.0, 2.0], 1), (4, [1.0, 2.0, 0.0], 0)]
    rows += [(5, [1.0, 2.0], None), (6, [1.0, 2.0], None)]
    rows += [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2, 7)
    ]
    df = with_clashing_columns(
        constant_table(spark, rows, VECTOR_SCHEMA), "vector", "kept", "n"
    )
    result = collect_sorted_by_id(group_similar_vectors(df), "vec_id")
    actual = [(row["n_links"], row["component_id"], row["kept"]) for row in result]
    assert sorted(actual[:3] + actual[-1:]) == [(3, 1, False)] * 3 + [(3, 1, True)]
    assert actual[3:-1] == [(0, vec_id, True) for vec_id in range(3, 19)]


def test_null_element_distinguishes_vectors_but_signed_zero_does_not(spark):
    vectors = [[1.0, 0.0], [1.0, -0.0], [1.0, None, 0.0], [-0.0, 1.0], [-0.0, 1.0]]
    df = constant_table(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors)], VECTOR_SCHEMA
    )
    result = collect_sorted_by_id(group_similar_vectors(df), "vec_id")
    assert [row["component_id"] for row in result] == [0, 0, 2, 3, 3]
    assert [row["n_links"] for row in result] == [1, 1, 0, 1, 1]


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(constant_table(spark, [], VECTOR_SCHEMA)).count() == 0


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (500, 8))
    nearest = nearest_e8(points)
    offsets = minimal_vectors()
    assert len(offsets) == 240 and ((offsets**2).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        (nearest - nearest[:, :1]) % 1 == 0
    ).all()
    assert ((points - nearest) @ offsets.T <= 1).all()


def test_more_rows_per_label_use_more_blocks_and_hash_tables():
    small, large = (
        tune_lattice_hash(0.93, 0.99, num_rows, 8, 0) for num_rows in (10**4, 10**8)
    )
    assert small.blocks < large.blocks and small.tables < large.tables
