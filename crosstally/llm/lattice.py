"""Locality-sensitive hashing (LSH) of unit vectors with the E8 lattice (Jégou et al., 2008).

Each hash table randomly projects a unit vector onto a few 8-dimensional blocks and quantizes each
block to its nearest lattice point. Those points identify the vector's *home* cell. Its *probes* are
the home cell and the neighbouring cells with the closest boundaries.
"""

import math
from dataclasses import dataclass, field, replace
from itertools import combinations, product

import numpy as np

# Projections are scaled so that a pair at the threshold differs by this much in each coordinate.
_SPREAD = 0.2
# Blocks are added until the expected number of unrelated vectors per cell is at most this value.
_FALSE_CANDIDATES_PER_CELL = 64
_TRIAL_PAIRS, _TRIAL_DIMENSIONS = 4000, 128


def minimal_vectors() -> np.ndarray:
    """Return the 240 minimal vectors of E8, which are the offsets from a cell to its neighbours."""
    basis = np.eye(8)
    integer = [
        s * a + t * b
        for a, b in combinations(basis, 2)
        for s, t in product((1, -1), repeat=2)
    ]
    half_integer = [
        signs for signs in product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0
    ]
    return np.array([*integer, *half_integer])


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Quantize each 8-D row to E8, the union of D8 and D8 + 1/2 (Conway and Sloane, 1982)."""
    integer = _nearest_d8(points)
    half_integer = _nearest_d8(points - 0.5) + 0.5
    use_integer = ((points - integer) ** 2).sum(axis=1) <= (
        (points - half_integer) ** 2
    ).sum(axis=1)
    return np.where(use_integer[:, None], integer, half_integer)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Round each row; if its sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    flip_cols = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, flip_cols] += np.copysign(
        1, points[odd_rows, flip_cols] - rounded[odd_rows, flip_cols]
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """A multi-probe LSH family. Projections are derived from the seed for any input dimension."""

    scale: float
    blocks: int
    probes: int
    tables: int
    seed: int
    steps: np.ndarray = field(
        default_factory=minimal_vectors, repr=False, compare=False
    )

    def cells(self, unit_vectors: np.ndarray, table_idx: int) -> np.ndarray:
        """Return the 64-bit cell ids that each unit vector probes in one table, home cell first."""
        rng = np.random.default_rng([self.seed, table_idx])
        projected_dim = 8 * self.blocks
        coefficients = rng.integers(-(2**63), 2**63, projected_dim)
        shift = rng.uniform(0, 2, projected_dim)
        projection = rng.normal(0, self.scale, (unit_vectors.shape[1], projected_dim))
        points = (unit_vectors @ projection + shift).reshape(-1, 8)
        centres = nearest_e8(points)

        # Cell ids are linear in the lattice point, so each neighbour's id differs by a fixed delta.
        home_ids = (2 * centres).astype(np.int64).reshape(
            -1, projected_dim
        ) @ coefficients
        id_deltas = (
            coefficients.reshape(-1, 8) @ (2 * self.steps).astype(np.int64).T
        ).ravel()
        distances = ((centres - points) @ self.steps.T).reshape(len(unit_vectors), -1)
        nearest = np.argpartition(distances, self.probes - 1, axis=1)[
            :, : self.probes - 1
        ]
        return np.column_stack([home_ids, home_ids[:, None] + id_deltas[nearest]])


def tune_lattice_hash(
    threshold: float, recall: float, n_vectors: int, probes: int, seed: int
) -> LatticeHash:
    """Tune the LSH family to keep cells small for ``n_vectors`` and meet ``recall`` at threshold.

    The per-table collision probability depends only on the angle between two vectors, so it is
    estimated from random pairs whose cosine similarity is exactly ``threshold``.
    """
    scale = _SPREAD / math.sqrt(2 - 2 * threshold)
    false_positive_rate = min((4 * math.pi * scale**2) ** -4, 0.1)
    n_blocks = max(
        2,
        math.ceil(
            math.log(
                _FALSE_CANDIDATES_PER_CELL / max(n_vectors, 1), false_positive_rate
            )
        ),
    )
    family = LatticeHash(scale, n_blocks, probes, 1, seed)

    planes = np.random.default_rng(seed).normal(
        size=(_TRIAL_PAIRS, _TRIAL_DIMENSIONS, 2)
    )
    queries, orthogonal = np.linalg.qr(planes).Q.transpose(2, 0, 1)
    neighbours = threshold * queries + math.sqrt(1 - threshold**2) * orthogonal
    n_collisions = (
        (family.cells(queries, 0) == family.cells(neighbours, 0)[:, :1])
        .any(axis=1)
        .sum()
    )
    collision_prob = (n_collisions + 1) / (_TRIAL_PAIRS + 2)
    return replace(family, tables=math.ceil(math.log(1 - recall, 1 - collision_prob)))
