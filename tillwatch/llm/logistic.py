"""Logistic regression on an in-memory sample."""

from dataclasses import dataclass

import numpy as np

MAX_STEPS, TOLERANCE = 50, 1e-4
ROW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LinearModel:
    """A linear model that maps features to log-odds."""

    weights: np.ndarray
    intercept: float = 0.0

    def __call__(self, features: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum gives the same result for a row regardless of its position in the batch.
        return (
            np.einsum("ij,j->i", features, self.weights.astype(features.dtype)).astype(
                np.float64
            )
            + self.intercept
        )


def probability(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: LinearModel,
    ridge: float,
) -> LinearModel:
    """Minimize weighted log loss plus ``ridge / 2`` times the squared L2 distance from ``prior`` by Newton's method."""
    design = np.column_stack([features, np.ones(len(features))])
    prior_coefs = np.append(prior.weights, prior.intercept)

    def compute_loss(coefs: np.ndarray) -> float:
        log_odds = design @ coefs
        return sample_weights @ (
            np.logaddexp(0, log_odds) - targets * log_odds
        ) + ridge / 2 * np.sum((coefs - prior_coefs) ** 2)

    coefs = prior_coefs
    for _ in range(MAX_STEPS):
        predicted = probability(design @ coefs)
        gradient = design.T @ (sample_weights * (predicted - targets)) + ridge * (
            coefs - prior_coefs
        )
        hessian = _weighted_gram(design, sample_weights * predicted * (1 - predicted))
        step = np.linalg.solve(hessian + ridge * np.eye(len(coefs)), gradient)
        if gradient @ step < TOLERANCE:
            break
        current_loss = compute_loss(coefs)
        while compute_loss(coefs - step) > current_loss:
            step = step / 2
        coefs = coefs - step
    return LinearModel(coefs[:-1], float(coefs[-1]))


def _weighted_gram(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the weighted Gram matrix in row batches to avoid copying the full design matrix."""
    gram = np.zeros((design.shape[1],) * 2)
    for start in range(0, len(design), ROW_BATCH_SIZE):
        scaled = design[start : start + ROW_BATCH_SIZE] * np.sqrt(
            weights[start : start + ROW_BATCH_SIZE, None]
        )
        gram += scaled.T @ scaled
    return gram
