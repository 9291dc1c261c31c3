"""Fit a log-linear choice model, which selects the candidate with the highest weighted sum of features."""

from collections.abc import Sequence

import numpy as np

from lendgauge.llm.arrays import lengths_to_offsets

NEWTON_STEPS = 25


def fit_choices(
    choice_sets: Sequence[np.ndarray], prior: np.ndarray, l2: float
) -> np.ndarray:
    """Fit a conditional logistic regression. Each choice set has one feature row per candidate, the correct one first.

    Minimises the mean log loss plus `l2` times half the squared distance from the `prior` weights.
    """
    if not len(choice_sets):
        return prior
    features = np.concatenate(choice_sets)
    sizes = np.array([len(choice_set) for choice_set in choice_sets])
    offsets = lengths_to_offsets(sizes)[:-1]

    def log_probabilities(weights: np.ndarray) -> np.ndarray:
        scores = features @ weights
        return scores - np.repeat(np.logaddexp.reduceat(scores, offsets), sizes)

    def loss(weights: np.ndarray) -> float:
        return (
            l2 / 2 * np.sum((weights - prior) ** 2)
            - log_probabilities(weights)[offsets].mean()
        )

    weights = prior
    for _ in range(NEWTON_STEPS):
        weighted_features = features * np.exp(log_probabilities(weights))[:, None]
        expected_features = np.add.reduceat(weighted_features, offsets)
        gradient = (expected_features - features[offsets]).mean(axis=0) + l2 * (
            weights - prior
        )
        hessian = (
            weighted_features.T @ features - expected_features.T @ expected_features
        ) / len(sizes) + l2 * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - step_size * step for step_size in (1, 0.25, 0.05, 0)), key=loss
        )
        if gradient @ step < 1e-9:
            break
    return weights
