"""k-modes clustering (Huang, 1998) using the Hamming distance between answer patterns."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, expr

from crosstally.functions.sql_text import sql_name
from crosstally.models.patterns import PatternTable, Statistic
from crosstally.operators.cleaning import filter_on_scale

Centre = dict[str, int]


def fit_centres(
    df: DataFrame,
    codes: Mapping[str, Sequence[int]],
    k: int,
    num_starts: int = 64,
    seed: int = 0,
) -> list[Centre]:
    """Fit ``k`` distinct centres to the complete rows, or one per pattern if there are fewer.

    All random starts are updated in shared passes until each centre holds its cluster's mode for
    every question. The centres of the start with the fewest mismatches are returned.
    """
    table = PatternTable.of_codes(filter_on_scale(df, codes), codes)
    patterns, counts = table.draw(seed)
    best_centres = patterns
    if len(patterns) > k:
        rng = np.random.default_rng(seed)
        updated = np.stack(
            [_init_centres(patterns, counts, k, rng) for _ in range(num_starts)]
        )
        centres = None
        while not np.array_equal(centres, updated):
            centres = updated
            answer_counts = table.total(_cluster_answer_counts(centres))
            # Add 0.5 to break ties in favour of the current mode, so every update lowers the cost.
            updated = _select_modes(answer_counts + centres / 2, table.slices)
            for start, empty_cluster in np.argwhere(answer_counts.sum(axis=2) == 0):
                updated[start, empty_cluster] = patterns[
                    _weighted_mismatches(patterns, counts, updated[start]).argmax()
                ]
        best_centres = centres[(answer_counts * centres).sum(axis=(1, 2)).argmax()]
    return [
        {
            name: codes[name][centre[levels].argmax()]
            for name, levels in zip(codes, table.slices)
        }
        for centre in best_centres
    ]


def assign_segments(df: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add the nearest centre's 1-based index as ``segment`` and its distance as ``mismatches``.

    Ties go to the first centre.
    """
    distance_exprs = (
        " + ".join(
            f"INT({sql_name(name)} != {code:d})" for name, code in centre.items()
        )
        for centre in centres
    )
    return (
        df.withColumn(
            "_distances",
            expr(f"CAST(array({', '.join(distance_exprs)}) AS ARRAY<INT>)"),
        )
        .withColumn("mismatches", array_min("_distances"))
        .withColumn("segment", expr("INT(array_position(_distances, mismatches))"))
        .drop("_distances")
    )


def _init_centres(
    patterns: np.ndarray, counts: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample centres k-means++ style, favouring patterns far from those already chosen."""
    centres, weights = [], counts
    for _ in range(k):
        centres.append(patterns[rng.choice(len(patterns), p=weights / weights.sum())])
        weights = _weighted_mismatches(patterns, counts, np.array(centres))
    return np.array(centres)


def _weighted_mismatches(
    patterns: np.ndarray, counts: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return each pattern's distance to its nearest centre, weighted by its row count."""
    return counts * (centres[0].sum() - (centres @ patterns.T).max(axis=0))


def _cluster_answer_counts(centres: np.ndarray) -> Statistic:
    """Build a statistic that counts each answer per start and cluster."""
    num_starts, k, _ = centres.shape

    def statistic(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
        nearest = (centres @ patterns.T).argmax(axis=1)
        membership = nearest.reshape(num_starts, 1, len(counts)) == np.arange(
            k
        ).reshape(1, k, 1)
        return (membership * counts) @ patterns

    return statistic


def _select_modes(counts: np.ndarray, slices: Sequence[slice]) -> np.ndarray:
    modes = [
        np.eye(part.stop - part.start)[counts[..., part].argmax(axis=2)]
        for part in slices
    ]
    return np.concatenate(modes, axis=2)
