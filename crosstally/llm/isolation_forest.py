"""Isolation forest anomaly detection (Liu, Ting and Zhou, 2008)."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Trees stored in (tree, node) arrays. Node 1 is the root; node n has children 2n, 2n + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray
    typical_length: float

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score from 0 to 1 for each row. Inliers score about 0.5 or less."""
        rows = np.arange(len(points))
        total_length = np.zeros(len(points))
        max_depth = self.features.shape[1].bit_length() - 2
        for features, thresholds, lengths in zip(
            self.features, self.thresholds, self.path_lengths
        ):
            nodes = np.ones(len(points), np.int64)
            for _ in range(max_depth):
                nodes = 2 * nodes + (points[rows, features[nodes]] > thresholds[nodes])
            total_length += lengths[nodes]
        if not self.typical_length:
            return np.full(len(points), 0.5)
        return 2 ** (-total_length / len(self.features) / self.typical_length)


def fit_isolation_forest(
    points: np.ndarray, n_trees: int, sample_size: int, seed: int
) -> IsolationForest:
    """Fit each tree on an independent random subsample of up to ``sample_size`` points."""
    rng = np.random.default_rng(seed)
    sample_size = min(sample_size, len(points))
    max_depth = math.ceil(math.log2(max(sample_size, 2)))
    shape = (n_trees, 2 << max_depth)
    features = np.zeros(shape, int)
    thresholds = np.full(shape, np.inf)
    lengths = np.zeros(shape)
    for tree in range(n_trees):
        stack = [(1, 0, points[rng.choice(len(points), sample_size, replace=False)])]
        while stack:
            node, depth, samples = stack.pop()
            splittable_features = np.flatnonzero((samples != samples[:1]).any(axis=0))
            if depth == max_depth or not len(splittable_features):
                # Thresholds below an early leaf are infinite, so traversal always goes left.
                lengths[tree, node << max_depth - depth] = depth + _average_path_length(
                    len(samples)
                )
                continue
            features[tree, node] = splittable_features[
                rng.integers(len(splittable_features))
            ]
            values = samples[:, features[tree, node]]
            thresholds[tree, node] = rng.uniform(values.min(), values.max())
            is_right = values > thresholds[tree, node]
            stack += [
                (2 * node, depth + 1, samples[~is_right]),
                (2 * node + 1, depth + 1, samples[is_right]),
            ]
    return IsolationForest(
        features, thresholds, lengths, _average_path_length(sample_size)
    )


def _average_path_length(n_samples: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_samples`` points."""
    if n_samples <= 2:
        return float(n_samples == 2)
    return 2 * (math.log(n_samples - 1) + np.euler_gamma - (n_samples - 1) / n_samples)
