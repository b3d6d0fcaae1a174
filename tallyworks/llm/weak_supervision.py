"""Weak supervision from noisy votes: a Dawid-Skene (1979) style label model and a classifier fit to its soft labels."""

import numpy as np

from tallyworks.llm.pu_learning import sigmoid


def log_odds(probability: np.ndarray | float) -> np.ndarray:
    """Return the logit of `probability`, the inverse of `sigmoid`."""
    return np.log(probability) - np.log1p(-probability)


def estimate_reliabilities(
    votes: np.ndarray,
    counts: np.ndarray,
    base_rate: float,
    prior_accuracy: float = 0.9,
    prior_strength: float = 50,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it does not abstain, and each row's probability of being positive.

    Row `i` of `votes` occurs `counts[i]` times, with entries 1 (positive), 0 (abstain) and -1 (negative).
    Expectation-maximization starts from `prior_accuracy` and is smoothed towards it with `prior_strength`
    pseudo-counts. Accuracies are clipped so that no labeler is rated worse than chance.
    """
    reliabilities = np.full(votes.shape[1], prior_accuracy)
    for _ in range(200):
        posteriors = sigmoid(log_odds(base_rate) + votes @ log_odds(reliabilities))
        # A single vote can only be checked against the base rate, so estimate accuracy from rows with multiple votes.
        overlap_counts = counts * (np.abs(votes).sum(axis=1) > 1)
        expected_correct = (overlap_counts * posteriors) @ (votes > 0) + (
            overlap_counts * (1 - posteriors)
        ) @ (votes < 0)
        updated = np.clip(
            (expected_correct + prior_accuracy * prior_strength)
            / (overlap_counts @ (votes != 0) + prior_strength),
            0.5,
            0.999,
        )
        if np.allclose(updated, reliabilities, rtol=0, atol=1e-9):
            break
        reliabilities = updated
    return reliabilities, posteriors


def fit_soft_labels(
    features: np.ndarray,
    counts: np.ndarray,
    soft_labels: np.ndarray,
    prior_mean: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression to soft labels by damped Newton steps, with a unit Gaussian prior around `prior_mean`."""
    coefficients = prior_mean.copy()
    for _ in range(100):
        predicted = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (counts * (predicted - soft_labels))
            + coefficients
            - prior_mean
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + np.eye(len(prior_mean))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return coefficients
