"""Latent class analysis fitted by EM, assuming answers are independent given the class."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from crosstally.models.patterns import PatternTable, Statistic
from crosstally.operators.cleaning import nullify_off_scale
from crosstally.runtime.workspace import constant_table

logger = logging.getLogger(__name__)

_SCHEMA = "class_number int, question string, code int, class_share double, probability double"

_TRIAL_STEPS = 25
# Extrapolation step sizes compared in one pass. A step size of 1 is equivalent to plain EM.
_EXTRAPOLATION_STEPS = 2.0 ** np.arange(8)

# Avoids log(0) for answers that never occur in a class.
_MIN_PROBABILITY = 1e-200


class _ModelBatch(NamedTuple):
    """Class shares by (start, class) and answer probabilities by (start, class, level)."""

    shares: np.ndarray
    chances: np.ndarray


def fit_latent_classes(
    df: DataFrame,
    codes: Mapping[str, Sequence[int]],
    classes: int,
    num_starts: int = 8,
    tolerance: float = 1e-8,
    max_steps: int = 5000,
    seed: int = 0,
) -> DataFrame:
    """Fit the model and return each class's share and answer probabilities, largest class first.

    Incomplete rows contribute the questions they answer. All random starts get a short trial run
    in shared passes (Biernacki, Celeux and Govaert, 2003). The best then runs until a step improves
    the mean log-likelihood by less than ``tolerance``. SQUAREM extrapolation after every two steps
    (Varadhan and Roland, 2008) reduces the number of passes when classes overlap.
    """
    answered_df = nullify_off_scale(df, codes).dropna(how="all", subset=list(codes))
    table = PatternTable.of_codes(answered_df, codes)
    draws = np.random.default_rng(seed).gamma(
        2.0, size=(num_starts, classes, table.slices[-1].stop)
    )
    models = _normalize_counts(np.ones((num_starts, classes)), draws, table.slices)

    for _ in range(_TRIAL_STEPS):
        models, log_likelihoods = _run_em_step(table, models)
    models = _select_best_model(models, log_likelihoods)
    for _ in range(0, max_steps, 3):
        step1, (prev_log_likelihood,) = _run_em_step(table, models)
        step2, (log_likelihood,) = _run_em_step(table, step1)
        models = _select_best_model(
            *_run_em_step(
                table, _extrapolate_models(models, step1, step2, table.slices)
            )
        )
        if log_likelihood - prev_log_likelihood < tolerance:
            break
    else:
        logger.warning("The latent classes were still moving after %d steps", max_steps)

    (shares,), (probabilities,) = models
    answers = [(name, code) for name, scale in codes.items() for code in scale]
    rows = [
        (class_number, *answer, shares[index], probability)
        for class_number, index in enumerate(
            np.argsort(-shares, kind="stable"), start=1
        )
        for answer, probability in zip(answers, probabilities[index])
    ]
    return constant_table(df.sparkSession, rows, _SCHEMA)


def _run_em_step(
    table: PatternTable, models: _ModelBatch
) -> tuple[_ModelBatch, np.ndarray]:
    """Return the models after one EM step, and their mean log-likelihoods before the step."""
    sums = table.total(_expected_counts(models.shares, models.chances))
    answer_counts = sums[..., :-2]
    class_counts = sums[..., -2]
    log_likelihoods = sums[..., -1]
    mean_log_likelihoods = log_likelihoods.sum(axis=1) / np.maximum(
        class_counts.sum(axis=1), 1
    )
    return (
        _normalize_counts(class_counts, answer_counts, table.slices),
        mean_log_likelihoods,
    )


def _select_best_model(models: _ModelBatch, log_likelihoods: np.ndarray) -> _ModelBatch:
    best = [log_likelihoods.argmax()]
    return _ModelBatch(models.shares[best], models.chances[best])


def _extrapolate_models(
    start: _ModelBatch, step1: _ModelBatch, step2: _ModelBatch, slices: Sequence[slice]
) -> _ModelBatch:
    """Extrapolate from three consecutive EM iterates, clipping probability drops at tenfold."""

    def extrapolate(
        first: np.ndarray, second: np.ndarray, third: np.ndarray
    ) -> np.ndarray:
        delta = second - first
        curvature = third - 2 * second + first
        points = [
            first + 2 * alpha * delta + alpha**2 * curvature
            for alpha in _EXTRAPOLATION_STEPS
        ]
        return np.maximum(np.concatenate(points), third / 10)

    return _normalize_counts(*map(extrapolate, start, step1, step2), slices)


def _expected_counts(shares: np.ndarray, probabilities: np.ndarray) -> Statistic:
    """Build the E-step: answer counts, class count and log-likelihood per start and class."""
    log_shares = np.log(shares)[..., None]
    log_probabilities = np.log(probabilities)

    def statistic(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
        log_joint = log_probabilities @ patterns.T + log_shares
        max_log_joint = log_joint.max(axis=1, keepdims=True)
        joint = np.exp(log_joint - max_log_joint)
        evidence = joint.sum(axis=1, keepdims=True)
        class_counts = joint * (counts / evidence)
        log_likelihood = class_counts @ (np.log(evidence) + max_log_joint).transpose(
            0, 2, 1
        )
        return np.dstack(
            [class_counts @ patterns, class_counts.sum(axis=2), log_likelihood]
        )

    return statistic


def _normalize_counts(
    class_counts: np.ndarray, answer_counts: np.ndarray, slices: Sequence[slice]
) -> _ModelBatch:
    def normalize(counts: np.ndarray) -> np.ndarray:
        return (counts + _MIN_PROBABILITY) / (counts + _MIN_PROBABILITY).sum(
            axis=-1, keepdims=True
        )

    probabilities = [normalize(answer_counts[..., levels]) for levels in slices]
    return _ModelBatch(normalize(class_counts), np.concatenate(probabilities, axis=-1))
