"""Logistic regression on a bounded training sample."""

import numpy as np
from pyspark.sql import DataFrame


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float, steps: int = 300
) -> np.ndarray:
    """Fit weights that minimise the mean logistic loss plus `penalty` times half their squared L2 norm.

    `targets` must be in [0, 1]; a target matrix yields one weight column per target column. Uses Nesterov accelerated
    gradient descent with zero initialization, so the result is deterministic for a given sample.
    """
    eigenvector = np.ones(features.shape[1], features.dtype)
    for _ in range(20):
        eigenvector = features.T @ (
            features @ (eigenvector / (np.linalg.norm(eigenvector) or 1))
        )
    lipschitz_constant = (
        float(np.linalg.norm(eigenvector)) / (4 * len(features)) + penalty
    )

    targets = targets.astype(features.dtype)
    weights = lookahead = np.zeros(
        (features.shape[1], *targets.shape[1:]), features.dtype
    )
    for step in range(steps):
        gradient = (
            features.T @ (sigmoid(features @ lookahead) - targets) / len(features)
            + penalty * lookahead
        )
        prev_weights = weights
        weights = lookahead - gradient / lipschitz_constant
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def collect_examples(
    sample: DataFrame, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a bounded sample's `features` and `label` columns to the driver as arrays, sorted by `draw`."""
    table = sample.select("draw", "label", "features").toArrow()
    table = table.sort_by([("draw", "ascending"), ("label", "ascending")])
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    return features, table["label"].to_numpy()
