"""Logistic regression on coded answers, solved to full precision for reporting.

Newton's method converges in about six passes over the answer patterns. A quasi-Newton solver is
good enough for prediction, but needs many more passes to reach the same precision.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from crosstally.models.patterns import PatternTable, Statistic
from crosstally.operators.cleaning import filter_on_scale
from crosstally.runtime.workspace import constant_table

_SCHEMA = "question string, code int, n bigint, odds_ratio double"

# Convergence is quadratic, so after a step this small the error is of the order of its square.
_STEP_TOLERANCE = 1e-5
_MAX_ITERATIONS = 100


def odds_ratios(
    df: DataFrame, codes: Mapping[str, Sequence[int]], outcome: str, ridge: float = 1.0
) -> DataFrame:
    """Estimate each answer's odds ratio for a 0/1 outcome, relative to its question's first code.

    Only complete cases are used. The fit minimises the summed log loss plus ``ridge / 2`` times
    the squared coefficients, which keeps estimates finite for rare answers. The intercept is not
    penalised and is reported as question ``intercept``. ``n`` counts the rows with the answer.
    The result is empty unless both outcomes occur.
    """
    scales = {**codes, outcome: (0, 1)}
    table = PatternTable.of_codes(filter_on_scale(df, scales), scales)
    terms = [
        ("intercept", 0),
        *((name, code) for name in codes for code in codes[name][1:]),
    ]
    feature_indices = [
        i for levels in table.slices[:-1] for i in range(levels.start + 1, levels.stop)
    ]
    penalty = np.array([0.0] + [ridge] * len(feature_indices))

    coefficients = np.zeros(len(terms))
    step = np.zeros(len(terms))
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = coefficients + step
        *hessian, gradient, counts, positives, losses = table.total(
            _derivatives(candidate, feature_indices)
        )
        if not 0 < positives[0] < counts[0]:
            return constant_table(df.sparkSession, [], _SCHEMA)
        loss = losses[0] + penalty @ candidate**2 / 2
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        coefficients, best_loss = candidate, loss
        step = -np.linalg.solve(
            np.diag(penalty) + hessian, gradient + penalty * candidate
        )
        if np.abs(step).max() < _STEP_TOLERANCE:
            estimates = zip(terms, counts, np.exp(coefficients + step))
            rows = [(*term, round(n), ratio) for term, n, ratio in estimates]
            return constant_table(df.sparkSession, rows, _SCHEMA)
    raise RuntimeError(
        f"The logistic model did not converge in {_MAX_ITERATIONS} passes"
    )


def _derivatives(coefficients: np.ndarray, feature_indices: list[int]) -> Statistic:
    """Build a statistic stacking the Hessian and per-term gradient, count, positives and loss."""

    def statistic(indicators: np.ndarray, counts: np.ndarray) -> np.ndarray:
        ones = np.ones(len(counts))
        design = np.column_stack([ones, indicators[:, feature_indices]])
        label = indicators[:, -1]
        log_odds = design @ coefficients
        softplus = np.logaddexp(0, log_odds)
        prob = np.exp(log_odds - softplus)
        weighted = design.T * counts
        sums = weighted @ np.column_stack(
            [prob - label, ones, label, softplus - label * log_odds]
        )
        return np.vstack([(weighted * prob * (1 - prob)) @ design, sums.T])

    return statistic
