"""Batched Newton's method for many small binary logistic regressions, which MLlib would fit as sequential jobs.

Each iteration needs only sums over the rows: the log-loss, gradient and flattened Hessian, concatenated per
model. The first feature of every model is the constant 1 for the intercept, which is not penalised.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 200
LASSO_MAX_ITERATIONS = 2000
LASSO_TOLERANCE = 1e-8

# One-hot columns are collinear with the intercept, so the Hessian is singular without a little damping.
DAMPING = 1e-9

# Maps the record batches of one partition to (model indices, partial sums) pairs.
PartialSums = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def loss_terms(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's log-loss and its first and second derivatives with respect to the margin."""
    probs = sigmoid(margins)
    return (
        np.logaddexp(0, margins) - labels * margins,
        probs - labels,
        probs * (1 - probs),
    )


def aggregate_partial_sums(
    df: DataFrame, partial_sums: PartialSums, n_models: int
) -> np.ndarray:
    """Return one row of totals per model in a single pass over ``df``. Every model needs at least one partial sum."""

    def flatten_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model_indices, sums in partial_sums(batches):
            flat_indices = model_indices[:, None] * sums.shape[1] + np.arange(
                sums.shape[1]
            )
            yield pa.record_batch(
                {"place": flat_indices.ravel(), "amount": sums.ravel()}
            )

    partials_df = df.mapInArrow(flatten_sums, "place bigint, amount double")
    totals = (
        partials_df.groupBy("place")
        .agg(F.expr("sum(amount) AS amount"))
        .toArrow()
        .sort_by("place")
    )
    return totals["amount"].to_numpy().reshape(n_models, -1)


def unpack_sums(
    sums: np.ndarray, n_weights: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the concatenated sums into the losses, gradients and Hessians of all models."""
    return (
        sums[:, 0],
        sums[:, 1 : 1 + n_weights],
        sums[:, 1 + n_weights :].reshape(-1, n_weights, n_weights),
    )


def _lasso_steps(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Return the steps that minimise each quadratic model plus its L1 penalty (FISTA; Beck and Teboulle, 2009)."""
    step_size = 1 / np.linalg.eigvalsh(hessian)[:, -1:]
    previous = lookahead = weights
    for iteration in range(LASSO_MAX_ITERATIONS):
        updated = lookahead - step_size * (
            gradient + (hessian @ (lookahead - weights)[..., None])[..., 0]
        )
        updated = np.sign(updated) * np.maximum(np.abs(updated) - step_size * l1, 0)
        if np.abs(updated - lookahead).max() < LASSO_TOLERANCE:
            break
        previous, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - previous
        )
    return updated - weights


def minimise(
    evaluate_loss: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
    n_weights: int,
    l2_penalties: np.ndarray,
    l1_penalties: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each model's weights and objective once every predicted decrease is below ``tolerance``.

    ``evaluate_loss`` returns the mean loss, gradient and Hessian of all models at the given weights. A model's
    objective adds ``l2 / 2`` times its squared weights and ``l1`` times its absolute weights to the loss. If
    the objective increases, that model backtracks by halving its step.
    """
    l2, l1 = (
        np.outer(penalties, np.arange(n_weights) > 0)
        for penalties in (l2_penalties, l1_penalties)
    )
    weights, steps = np.zeros((2, len(l2_penalties), n_weights))
    best_objective, expected_gain = np.full((2, len(l2_penalties)), np.inf)
    for _ in range(MAX_STEPS):
        trial = weights + steps
        loss, gradient, hessian = evaluate_loss(trial)
        objective = loss + (l2 * trial**2 / 2 + l1 * np.abs(trial)).sum(axis=1)
        gradient = gradient + l2 * trial
        hessian = hessian + (l2 + DAMPING)[:, None] * np.eye(n_weights)
        next_steps = -np.linalg.solve(hessian, gradient[..., None])[..., 0]
        if (has_l1 := l1_penalties > 0).any():
            next_steps[has_l1] = _lasso_steps(
                trial[has_l1], gradient[has_l1], hessian[has_l1], l1[has_l1]
            )
        gain = (
            l1 * (np.abs(trial) - np.abs(trial + next_steps)) - gradient * next_steps
        ).sum(axis=1)
        accept = objective <= best_objective + tolerance / 1000
        weights[accept], best_objective[accept], expected_gain[accept] = (
            trial[accept],
            objective[accept],
            gain[accept],
        )
        steps = np.where(accept[:, None], next_steps, steps / 2)
        if expected_gain.max() < tolerance:
            return weights, best_objective
    raise RuntimeError(f"Some regressions did not converge in {MAX_STEPS} steps")
