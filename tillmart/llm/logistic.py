"""Lasso logistic regression using Newton steps with coordinate descent (Friedman et al., 2010)."""

from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, stddev_pop

from tillmart.llm.tasks import Columns, map_slices

# Log odds are clipped to this magnitude so that single-class or empty training data still gives a finite model.
MAX_LOG_ODDS = 30.0

_NEWTON_STEPS = 25
_MAX_SWEEPS = 30
_TOLERANCE = 1e-4


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -MAX_LOG_ODDS, MAX_LOG_ODDS)))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the mean log loss plus ``penalty`` times the weights' L1 norm.

    Predicted probabilities are about 0 if there are no positive examples, and about 1 if all examples are positive.
    """
    if labels.all() or not labels.any():
        return MAX_LOG_ODDS if labels.any() else -MAX_LOG_ODDS, np.zeros(
            features.shape[1]
        )
    means = features.mean(axis=0)
    design = np.ones((len(labels), features.shape[1] + 1), np.float32)
    np.subtract(features, means, out=design[:, 1:])

    def mean_loss(weights: np.ndarray) -> float:
        return np.mean(_log_losses(design, labels, weights))

    return _minimize_loss(
        mean_loss,
        partial(_gradient_and_hessian, design, labels, len(labels)),
        means,
        penalty,
    )


def fit_logistic_distributed(
    train_df: DataFrame, num_features: int, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit lasso logistic regression on rows with a ``label`` and a ``features`` array of length ``num_features``.

    Executors sum the loss and its derivatives, and only those sums are collected. Every iteration rescans the input,
    so it should be materialized. The penalty applies to the weights of the features scaled to unit variance.
    """
    features = [col("features")[index] for index in range(num_features)]
    moments = (array(*map(agg_func, features)) for agg_func in (avg, stddev_pop))
    count, positives, means, stddevs = train_df.agg(
        F.count("*"), count_if(col("label") == 1), *moments
    ).first()
    if positives in (0, count):
        return MAX_LOG_ODDS if positives else -MAX_LOG_ODDS, np.zeros(num_features)
    means, stddevs = np.array(means), np.array(stddevs).clip(min=1e-6)

    @cache
    def sum_terms(*weights: float) -> np.ndarray:
        """Return the mean loss, its gradient and its row-major Hessian as one flat array."""

        def compute_batch_terms(batch: pa.RecordBatch) -> Columns:
            scaled = (
                batch["features"].flatten().to_numpy().reshape(-1, num_features) - means
            ) / stddevs
            design = np.column_stack([np.ones(len(batch)), scaled])
            labels = batch["label"].to_numpy()
            gradient, hessian = _gradient_and_hessian(
                design, labels, count, np.array(weights)
            )
            values = np.r_[
                _log_losses(design, labels, np.array(weights)).sum() / count,
                gradient,
                hessian.ravel(),
            ]
            return {"place": np.arange(len(values)), "value": values}

        partial_sums = map_slices(
            train_df.select("label", "features"),
            compute_batch_terms,
            "place long, value double",
        )
        return np.array(
            [
                value
                for _, value in sorted(
                    partial_sums.groupBy("place").sum("value").collect()
                )
            ]
        )

    def compute_derivatives(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = sum_terms(*weights)[1:].astype(np.float32).reshape(-1, num_features + 1)
        return rows[0], rows[1:]

    intercept, weights = _minimize_loss(
        lambda weights: sum_terms(*weights)[0],
        compute_derivatives,
        means / stddevs,
        penalty,
    )
    return intercept, weights / stddevs


def _log_losses(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    log_odds = (design @ weights).astype(np.float64)
    return np.logaddexp(0, log_odds) - labels * log_odds


def _gradient_and_hessian(
    design: np.ndarray, labels: np.ndarray, count: int, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return this batch's contribution to the gradient and Hessian of the mean loss over ``count`` rows."""
    probs = sigmoid(design @ weights)
    gradient = (probs - labels).astype(design.dtype) @ design / count
    scaled = design * np.sqrt((probs * (1 - probs)).clip(min=1e-5) / count)[:, None]
    return gradient, scaled.T @ scaled


def _minimize_loss(
    mean_loss: Callable, derivatives: Callable, means: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Minimise the penalised loss over features centred on ``means``, then adjust the intercept to undo centring."""
    penalties = np.append(0, np.full(len(means), penalty))

    def objective(candidate: np.ndarray) -> float:
        return mean_loss(candidate) + penalties @ np.abs(candidate)

    weights = np.zeros(len(penalties), np.float32)
    for _ in range(_NEWTON_STEPS):
        step = (
            _solve_newton_subproblem(*derivatives(weights), weights, penalties)
            - weights
        )
        prev_loss = objective(weights)
        while np.abs(step).max() > _TOLERANCE and objective(weights + step) > prev_loss:
            step /= 2
        weights += step
        if prev_loss - objective(weights) < _TOLERANCE * prev_loss:
            break
    return float(weights[0] - means @ weights[1:]), weights[1:].astype(np.float64)


def _solve_newton_subproblem(
    gradient: np.ndarray,
    hessian: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise the L1 penalty plus the quadratic approximation of the loss at ``weights`` by coordinate descent."""
    new_weights = weights.copy()
    for _ in range(_MAX_SWEEPS):
        for j in np.flatnonzero(
            ((new_weights != 0) | (np.abs(gradient) > penalties))
            & (hessian.diagonal() > 0)
        ):
            rho = hessian[j, j] * new_weights[j] - gradient[j]
            soft_thresholded = (
                np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
            )
            gradient += hessian[j] * (soft_thresholded - new_weights[j])
            new_weights[j] = soft_thresholded
    return new_weights
