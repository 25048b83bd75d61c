"""Logistic regression for the classifiers' small output layers."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def log_odds(probability: np.ndarray | float) -> np.ndarray:
    """Convert probabilities to log odds."""
    return np.log(probability / (1 - probability))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit weights that minimize mean log loss, with L2 regularization towards `prior_weights`.

    Targets may be probabilities, and `counts` gives the number of examples each row represents.
    """
    sample_weights = counts / max(counts.sum(), 1)
    weights = prior_weights.astype(float)
    # Log loss curvature is at most 1/4, so steps based on this Hessian bound never overshoot.
    inv_hessian = np.linalg.inv(
        (features.T * sample_weights) @ features / 4
        + penalty * np.eye(len(prior_weights))
    )
    for _ in range(500):
        errors = sample_weights * (sigmoid(features @ weights) - targets)
        weights -= inv_hessian @ (
            errors @ features + penalty * (weights - prior_weights)
        )
    return weights
