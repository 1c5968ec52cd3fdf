"""Raking (Deming and Stephan, 1940): weighting a sample to match known population margins."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp

from crosstally.functions.recoding import is_one_of
from crosstally.models.patterns import PatternTable, Statistic
from crosstally.operators.encoding import translate_by_table
from crosstally.operators.lookups import collect_if_small
from crosstally.operators.summaries import group_sizes
from crosstally.runtime.workspace import constant_table

# The model has one parameter for each category of the margins.
MAX_CATEGORIES = 1_000_000

_PopulationCounts = Mapping[str, Mapping[str, int]]


class RakingResult(NamedTuple):
    """Rows covered by the margins with their ``weight``, the sweep count and convergence status."""

    weighted: DataFrame
    sweeps: int
    converged: bool


def rake(
    df: DataFrame,
    margins_df: DataFrame,
    columns: Sequence[str],
    tolerance: float = 1e-9,
    max_sweeps: int = 200,
) -> RakingResult:
    """Weight rows to match ``margins_df``, which has ``column_name``, ``category`` and ``people``.

    A row is covered if all its categories have a positive population count. A sweep rescales the
    weights to each column's targets in turn, and sweeps stop once all targets are met within the
    relative ``tolerance``. Categories without rows get no target, so the weights sum to the number
    of covered rows.

    A row's weight is the product of one factor per category. The factors are fitted on cell counts
    and then looked up, so the rows are read twice and never shuffled.
    """
    population = _collect_population_counts(margins_df, columns)
    sizes = [len(categories) for categories in population.values()]
    cells_df, index_cols = _lookup_category_values(
        group_sizes(df, columns), population, map(range, sizes), "int"
    )
    table = PatternTable(
        cells_df, list(map(col, index_cols)), sizes, one_hot=False, weight="n"
    )

    # Store factors in log space, since infeasible targets make them diverge.
    log_factors = [np.zeros(size) for size in sizes]

    def compute_marginals() -> list[np.ndarray]:
        return np.split(
            table.total(_weighted_counts(log_factors)), np.cumsum(sizes)[:-1]
        )

    marginals = compute_marginals()
    targets = list(map(_target_counts, marginals, population.values()))
    sweeps, converged = 0, False
    while sweeps < max_sweeps and not converged:
        for index, target in enumerate(targets):
            present = target > 0
            log_factors[index][present] += np.log(
                target[present] / marginals[index][present]
            )
            marginals = compute_marginals()
        sweeps += 1
        converged = np.allclose(
            np.hstack(marginals), np.hstack(targets), rtol=tolerance, atol=0
        )

    covered_df, log_factor_cols = _lookup_category_values(
        df, population, log_factors, "double"
    )
    weighted_df = covered_df.select(
        *df.columns, exp(sum(map(col, log_factor_cols))).alias("weight")
    )
    return RakingResult(weighted_df, sweeps, converged)


def _collect_population_counts(
    margins_df: DataFrame, columns: Sequence[str]
) -> _PopulationCounts:
    filtered_df = margins_df.filter(is_one_of("column_name", columns)).filter(
        "people > 0"
    )
    rows = collect_if_small(
        filtered_df.select("column_name", "category", "people"), MAX_CATEGORIES
    )
    if rows is None:
        raise ValueError(f"The margins list over {MAX_CATEGORIES} categories")
    population: dict[str, dict[str, int]] = {name: {} for name in columns}
    for name, category, count in sorted(rows):
        population[name][category] = count
    return population


def _lookup_category_values(
    df: DataFrame, people: _PopulationCounts, values: Iterable[Sequence], dtype: str
) -> tuple[DataFrame, list[str]]:
    """Return the covered rows with each category's ``values`` entry, and the new column names."""
    value_cols = [f"_{name}_value" for name in people]
    entries = [
        (name, category, value)
        for name, categories, column_values in zip(value_cols, people.values(), values)
        for category, value in zip(categories, column_values)
    ]
    lookup_df = constant_table(
        df.sparkSession, entries, f"name string, category string, value {dtype}"
    )
    keyed_df = df.withColumns(dict(zip(value_cols, map(col, people))))
    return (
        translate_by_table(keyed_df, lookup_df, value_cols).dropna(subset=value_cols),
        value_cols,
    )


def _target_counts(counts: np.ndarray, people: Mapping[str, int]) -> np.ndarray:
    population = np.fromiter(people.values(), float) * (counts > 0)
    return counts.sum() * population / max(population.sum(), 1)


def _weighted_counts(log_factors: list[np.ndarray]) -> Statistic:
    """Build a statistic that sums the weights per category, concatenated in column order."""

    def statistic(cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
        columns = list(zip(log_factors, cells.T))
        weights = counts * np.exp(sum(logs[indices] for logs, indices in columns))
        return np.hstack(
            [np.bincount(indices, weights, len(logs)) for logs, indices in columns]
        )

    return statistic
