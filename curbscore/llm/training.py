"""Shared classifier utilities: labelled examples, bounded sampling and logistic regression."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbscore.operators.joins import lookup_join
from curbscore.scratch import materialize

_MAX_NEWTON_STEPS = 50
_GRADIENT_TOLERANCE = 1e-6


def is_held_out() -> Column:
    """Flag a deterministic third of all ids as the holdout set. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def get_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return ``text`` and ``label`` for the labelled documents outside the holdout set."""
    train_labels = (
        labels.filter(~is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
        .distinct()
    )
    return lookup_join(docs.select("doc_id", "text"), train_labels, ["doc_id"]).drop(
        "doc_id"
    )


def deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one row per non-null text and label (0 or 1), so duplicates do not bias training."""
    pairs = examples.select("text", F.col("label").cast("int").alias("label"))
    return materialize(pairs.filter("text IS NOT NULL AND label IN (0, 1)").distinct())


def sample_examples(examples: DataFrame, features: Column, size: int) -> DataFrame:
    """Deterministically sample ``label`` and ``features`` from up to ``size`` materialized rows."""
    sample_hash = F.xxhash64("text", "label")
    return (
        examples.filter(F.pmod(sample_hash, F.lit(max(examples.count(), 1))) < size)
        .select(sample_hash.alias("draw"), "label", features.alias("features"))
        .orderBy("draw")
        .limit(size)
    )


def sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def fit_logistic(
    matvec: Callable[[np.ndarray], np.ndarray],
    rmatvec: Callable[[np.ndarray], np.ndarray],
    labels: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept of a ridge logistic regression by a truncated Newton method.

    The feature matrix X, dense or sparse, is accessed only through ``matvec(w) = X w`` and
    ``rmatvec(r) = X' r``. The intercept has a small penalty, just enough to keep it finite.
    """

    def forward(params: np.ndarray) -> np.ndarray:
        return matvec(params[:-1]) + params[-1]

    def backward(residuals: np.ndarray) -> np.ndarray:
        return np.append(rmatvec(residuals), residuals.sum())

    def loss(params: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * forward(params)).sum()
            + ridge @ params**2 / 2
        )

    params = backward(np.zeros(len(labels)))
    ridge = np.append(np.full(len(params) - 1, penalty), 0.01)
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = (1 + np.tanh(forward(params) / 2)) / 2
        gradient = backward(probabilities - labels) + ridge * params
        if np.abs(gradient).max() <= _GRADIENT_TOLERANCE * len(labels):
            break
        curvature = probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(
            lambda v: backward(curvature * forward(v)) + ridge * v, gradient
        )
        current_loss = loss(params)
        while loss(params - step) > current_loss:
            step /= 2
        params = params - step
    return params[:-1], float(params[-1])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradients, to a relative residual norm of 0.1."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(len(rhs)):
        squared_norm = residual @ residual
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        if residual @ residual <= 0.01 * (rhs @ rhs):
            break
        direction = residual + (residual @ residual) / squared_norm * direction
    return solution
