"""Solve the cutting-stock problem for a histogram of sizes using column generation (Gilmore and Gomory, 1961).

A pattern is the number of items of each size in one bin. Runtime depends on bin capacity, not on the item count.
"""

from collections import deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_EPSILON = 1e-9
_MAX_STALLED_ITERATIONS = 6
_MIN_BINS_COUNTED = 1000
_ROUND_UP_THRESHOLD = 0.4


class Cut(NamedTuple):
    """A cutting pattern (item size to count per bin) and the number of bins that use it."""

    pattern: dict[int, int]
    bins: int


def plan_cuts(demand: Mapping[int, int], capacity: int, gap: float = 5e-4) -> list[Cut]:
    """Return patterns that pack exactly `demand[size]` items of each size, approximately minimizing the bin count.

    Column generation stops when the bins are full or the bin count stops improving, within relative tolerance `gap`.
    The solution is rounded, and the process repeats on the residual demand until all items are packed.
    """
    sizes = np.array(sorted(demand), np.int64)
    residual = np.array([demand[size] for size in sizes], np.int64)
    cuts = []
    while residual.any():
        sizes, residual = sizes[residual > 0], residual[residual > 0]
        for pattern, bins in _round_solution(
            *solve_relaxation(sizes, residual, capacity, gap), residual
        ):
            cuts.append(
                Cut(
                    dict(
                        zip(sizes[pattern > 0].tolist(), pattern[pattern > 0].tolist())
                    ),
                    bins,
                )
            )
            residual = residual - bins * pattern
    return cuts


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by revised simplex, returning patterns (one per row) and their fractional bin counts."""
    basis = _build_initial_basis(sizes, demand, capacity)
    inverse = _triangular_inverse(basis)
    # Perturb the solution slightly so that degenerate pivots do not stall.
    solution = np.maximum(demand @ inverse, 0) + np.linspace(1e-7, 2e-7, len(sizes))
    lower_bound = demand @ sizes / capacity
    tolerance = gap * max(lower_bound, _MIN_BINS_COUNTED)
    recent_objectives = deque([np.inf], _MAX_STALLED_ITERATIONS)
    while (
        min(solution.sum() - lower_bound, recent_objectives[0] - solution.sum())
        > tolerance
    ):
        recent_objectives.append(solution.sum())
        duals = inverse.sum(axis=1)
        columns = find_best_patterns(sizes, demand, duals, capacity).astype(float)
        for _ in sizes:
            column_values = columns @ duals
            entering = columns[column_values.argmax()]
            if column_values.max() <= 1 + _EPSILON:
                break
            nonzero = np.flatnonzero(entering)
            direction = entering[nonzero] @ inverse[nonzero]
            candidates = np.flatnonzero(direction > 1e-7)
            leaving = candidates[
                np.argmin(solution[candidates] / direction[candidates])
            ]
            step = solution[leaving] / direction[leaving]
            pivot_column = inverse[:, leaving] / direction[leaving]
            direction[leaving] -= 1
            solution = np.maximum(solution - step * direction, 0)
            changed_rows = np.flatnonzero(np.abs(pivot_column) > 1e-13)
            inverse[changed_rows] -= np.outer(pivot_column[changed_rows], direction)
            duals -= pivot_column * direction.sum()
            basis[leaving] = entering
    return basis, solution


def find_best_patterns(
    sizes: np.ndarray, demand: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern containing each size, using one knapsack table. `sizes` must be ascending.

    Item counts are capped at their demand. The result can be suboptimal only when that constraint is binding.
    """
    best_values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)), np.int64)
    items = np.arange(len(sizes))
    for space, n_fit in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right")
    ):
        if n_fit:
            remaining = space - sizes[:n_fit]
            values = (duals[:n_fit] + best_values[remaining]) * (
                patterns[remaining, items[:n_fit]] < demand[:n_fit]
            )
            item = values.argmax()
            is_better = values[item] > best_values[space - 1]
            best_values[space] = max(values[item], best_values[space - 1])
            patterns[space] = patterns[remaining[item] if is_better else space - 1]
            patterns[space, item] += is_better
    return np.minimum(
        patterns[capacity - sizes] + np.eye(len(sizes), dtype=np.int64), demand
    )


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a feasible triangular basis, largest size first, filling free space with unassigned smaller items."""
    basis = np.diag(np.minimum(capacity // sizes, demand))
    residual = demand.astype(float)
    for item, pattern in reversed(list(enumerate(basis))):
        bins = residual[item] / pattern[item]
        slack = capacity - pattern @ sizes
        while len(
            candidates := np.flatnonzero(
                ((sizes <= slack) & (residual >= bins) & (pattern < demand))[:item]
            )
        ):
            pattern[candidates[-1]] += 1
            residual[candidates[-1]] -= bins
            slack -= sizes[candidates[-1]]
    return basis


def _triangular_inverse(basis: np.ndarray) -> np.ndarray:
    """Invert by forward substitution. `np.linalg.inv` can hang in OpenBLAS after a fork, such as at Spark startup."""
    inverse = np.eye(len(basis))
    for item, pattern in enumerate(basis):
        smaller_items = np.flatnonzero(pattern[:item])
        inverse[item] = (
            inverse[item] - pattern[smaller_items] @ inverse[smaller_items]
        ) / pattern[item]
    return inverse


def _round_solution(
    patterns: np.ndarray, solution: np.ndarray, demand: np.ndarray
) -> list[tuple[np.ndarray, int]]:
    """Round bin counts down, then round the largest fractions up, without exceeding demand. Never returns empty."""
    floored = np.floor(solution)
    fractions = solution - floored
    round_ups = [
        row
        for row in np.argsort(-fractions, kind="stable")
        if fractions[row] >= _ROUND_UP_THRESHOLD
    ]
    bins = np.zeros(len(solution), np.int64)
    for row, requested in [*enumerate(floored), *((row, 1) for row in round_ups)]:
        in_pattern = patterns[row] > 0
        allocated = min(
            int(requested), (demand[in_pattern] // patterns[row, in_pattern]).min()
        )
        bins[row] += allocated
        demand = demand - allocated * patterns[row]
    selected = [(patterns[row], int(bins[row])) for row in np.flatnonzero(bins)]
    return selected or [(patterns[solution.argmax()], 1)]
