"""Positive-unlabelled (PU) learning of a linear classifier, using the non-negative risk of Kiryo et al. (2017)."""

from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np

from tallyworks.llm.batches import bounds_to_segment_ids

_STANDARD_ERRORS = 3

# Gradients vanish as the sigmoid saturates. With a slower second-moment decay, Adam stalls before the optimum.
_DECAY = 0.9


class Examples(NamedTuple):
    """Distinct binary feature rows in COO format: row `rows[i]` has feature `features[i]`. Row `shares` sum to 1."""

    rows: np.ndarray
    features: np.ndarray
    shares: np.ndarray

    def margins(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row. The last coefficient is the intercept."""
        return (
            np.bincount(self.rows, coefficients[self.features], len(self.shares))
            + coefficients[-1]
        )

    def score_gradient(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean score, which equals the sigmoid loss if the rows are negatives."""
        scores = sigmoid(self.margins(coefficients))
        row_grads = self.shares * scores * (1 - scores)
        return np.append(
            np.bincount(self.features, row_grads[self.rows], len(coefficients) - 1),
            row_grads.sum(),
        )


def examples(
    feature_lists: Iterable[Sequence[int]], row_counts: Iterable[int] | None = None
) -> Examples:
    """Deduplicate rows of feature indices into weighted `Examples`. Each counts once unless `row_counts` is given."""
    counts = Counter()
    for features, count in zip(
        feature_lists, repeat(1) if row_counts is None else row_counts
    ):
        counts[tuple(features)] += count
    sorted_counts = dict(sorted(counts.items()))
    weights = np.array(list(sorted_counts.values()))
    row_ids = bounds_to_segment_ids(np.cumsum([0, *map(len, sorted_counts)]))
    return Examples(
        row_ids,
        np.fromiter(chain.from_iterable(sorted_counts), np.int64),
        weights / weights.sum(),
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def negative_risk(
    coefficients: np.ndarray, positive: Examples, unlabelled: Examples, prior: float
) -> float:
    """Estimate negative-class risk: the loss of treating all unlabelled rows as negative, minus the positives' share."""
    losses = [
        dataset.shares @ sigmoid(dataset.margins(coefficients))
        for dataset in (unlabelled, positive)
    ]
    return losses[0] - prior * losses[1]


def descent_gradient(
    coefficients: np.ndarray, positive: Examples, unlabelled: Examples, prior: float
) -> np.ndarray:
    """Return the gradient of the total risk, or of `-negative_risk` when `negative_risk` is below zero."""
    positive_grad = prior * positive.score_gradient(coefficients)
    negative_risk_grad = unlabelled.score_gradient(coefficients) - positive_grad
    is_overfitted = negative_risk(coefficients, positive, unlabelled, prior) < 0
    return -negative_risk_grad if is_overfitted else negative_risk_grad - positive_grad


def estimate_label_frequency(
    labelled_counts: np.ndarray, subset_sizes: np.ndarray
) -> float:
    """Estimate the fraction of positives that are labelled, using subsets of the rows (Bekker and Davis, 2018).

    If positives are labelled at random, this equals the labelled fraction of any all-positive subset, and other subsets
    have a lower fraction. The estimate therefore uses the subset with the highest Wilson lower confidence bound.
    """
    z_squared = _STANDARD_ERRORS**2
    margin = np.sqrt(
        z_squared
        * (labelled_counts * (1 - labelled_counts / subset_sizes) + z_squared / 4)
    )
    best_subset = np.argmax(
        (labelled_counts + z_squared / 2 - margin) / (subset_sizes + z_squared)
    )
    return float(labelled_counts[best_subset] / subset_sizes[best_subset])


def fit(
    positive: Examples,
    unlabelled: Examples,
    prior: float,
    start: np.ndarray,
    penalty: float,
    steps: int = 400,
) -> np.ndarray:
    """Minimize `prior` times the positives' sigmoid loss plus `max(0, negative_risk)` using Adam.

    A `negative_risk` below zero indicates overfitting, so that step does gradient ascent on it instead. `penalty` is
    the strength of L2 regularization towards the initial coefficients `start`. Weights are clipped at zero so that
    no feature can cancel out another.
    """
    coefficients = start.copy()
    first_moment = np.zeros_like(start)
    second_moment = np.zeros_like(start)
    for step in range(1, steps + 1):
        gradient = descent_gradient(
            coefficients, positive, unlabelled, prior
        ) + penalty * (coefficients - start)
        first_moment += (1 - _DECAY) * (gradient - first_moment)
        second_moment += (1 - _DECAY) * (gradient**2 - second_moment)
        lr = 0.1 * (1 - step / steps)
        bias_correction = 1 - _DECAY**step
        coefficients -= (
            lr
            * first_moment
            / bias_correction
            / (np.sqrt(second_moment / bias_correction) + 1e-12)
        )
        coefficients[:-1] = np.maximum(coefficients[:-1], 0)
    return coefficients
