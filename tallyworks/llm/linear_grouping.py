"""Bin packing over a length histogram using linear grouping (Fernandez de la Vega and Lueker, 1981).

1. Sort the large items, split them into equal-sized groups, and round each length up to its group's maximum.
2. Solve a linear program over the few remaining sizes to choose bin configurations.
3. Replace the rounded items with the actual ones, which frees some capacity.
4. Pack the small items using best-fit decreasing.

Bins with identical contents are processed as one run, so the cost depends on the capacity rather than the item count.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyworks.llm.cutting_stock import plan_cuts


class Slot(NamedTuple):
    """An assignment of items of `length` with ranks in [`first_rank`, `end_rank`) to consecutive bins.

    Starting at `first_bin`, each bin holds `per_bin` of the items, placed contiguously from `offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_bin: int
    per_bin: int
    offset: int


class _Run(NamedTuple):
    """A run of `bins` consecutive bins starting at `first`, each with remaining capacity `room`."""

    room: int
    first: int
    bins: int

    def split(self, n_bins: int) -> tuple["_Run", "_Run"]:
        return self._replace(bins=n_bins), _Run(
            self.room, self.first + n_bins, self.bins - n_bins
        )


class _BinLayout:
    """Allocates bins, numbered from 0, and records item placements."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.slots: list[Slot] = []
        self._placed: Counter[int] = Counter()
        self._opened = 0

    def open(self, n_bins: int) -> _Run:
        self._opened += n_bins
        return _Run(self.capacity, self._opened - n_bins, n_bins)

    def put(self, run: _Run, length: int, per_bin: int = 1) -> _Run:
        first_rank = self._placed[length]
        self._placed[length] += run.bins * per_bin
        self.slots.append(
            Slot(
                length,
                first_rank,
                self._placed[length],
                run.first,
                per_bin,
                self.capacity - run.room,
            )
        )
        return run._replace(room=run.room - length * per_bin)


def plan_slots(
    histogram: Mapping[int, int], capacity: int, large_fraction: float, n_groups: int
) -> list[Slot]:
    """Assign a slot to every item in `histogram`, which maps lengths from 1 to `capacity` to item counts.

    An item is large if it takes more than `large_fraction` of a bin. Items that fill a bin are assigned directly.
    """
    layout = _BinLayout(capacity)
    if capacity in histogram:
        layout.put(layout.open(histogram[capacity]), capacity)
    partial_counts = {
        length: count for length, count in histogram.items() if length < capacity
    }
    large_counts = {
        length: count
        for length, count in partial_counts.items()
        if length > large_fraction * capacity
    }
    runs = sorted(_pack_large(layout, large_counts, n_groups)) if large_counts else []
    for length in sorted(partial_counts.keys() - large_counts.keys(), reverse=True):
        _best_fit(layout, runs, length, partial_counts[length])
    return layout.slots


def round_up_in_groups(histogram: Mapping[int, int], n_groups: int) -> dict[int, int]:
    """Round each length up to its group's maximum and return the resulting histogram, longest first.

    All groups have the same number of items, except the last, which may have fewer.
    """
    lengths, cumulative_counts = _cumulative_counts_desc(histogram)
    total = int(cumulative_counts[-1])
    group_size = -(-total // n_groups)
    rounded = Counter()
    for start in range(0, total, group_size):
        rounded[
            int(lengths[np.searchsorted(cumulative_counts, start, "right")])
        ] += min(group_size, total - start)
    return dict(rounded)


def _cumulative_counts_desc(
    histogram: Mapping[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lengths in descending order and their cumulative item counts."""
    lengths = sorted(histogram, reverse=True)
    return np.array(lengths), np.cumsum([histogram[length] for length in lengths])


def _pack_large(
    layout: _BinLayout, histogram: Mapping[int, int], n_groups: int
) -> Iterator[_Run]:
    """Choose bin configurations for the rounded sizes, then fill them with the next actual items of each size."""
    lengths, cumulative_counts = _cumulative_counts_desc(histogram)
    rounded = round_up_in_groups(histogram, n_groups)
    next_item = dict(zip(rounded, np.cumsum([0, *rounded.values()]).tolist()))
    for configuration, n_bins in plan_cuts(rounded, layout.capacity):
        item_starts = []
        for size in sorted(Counter(configuration).elements(), reverse=True):
            item_starts.append(next_item[size])
            next_item[size] += n_bins
        boundaries = np.unique(np.subtract.outer(cumulative_counts, item_starts))
        for first_bin, end_bin in pairwise(
            [0, *boundaries[(boundaries > 0) & (boundaries < n_bins)].tolist(), n_bins]
        ):
            run = layout.open(end_bin - first_bin)
            for length in lengths[
                np.searchsorted(
                    cumulative_counts, np.add(item_starts, first_bin), "right"
                )
            ].tolist():
                run = layout.put(run, length)
            yield run


def _best_fit(layout: _BinLayout, runs: list[_Run], length: int, count: int) -> None:
    """Place `count` items using best fit, opening bins as needed and keeping `runs` sorted by remaining capacity.

    Adding an item makes a bin an even tighter fit, so each bin is filled until it cannot hold another.
    """
    while count:
        best_idx = bisect_left(runs, (length,))
        run = (
            runs.pop(best_idx)
            if best_idx < len(runs)
            else layout.open(-(-count // (layout.capacity // length)))
        )
        per_bin = min(run.room // length, count)
        filled, remaining = run.split(min(run.bins, count // per_bin))
        insort(runs, layout.put(filled, length, per_bin))
        if remaining.bins:
            insort(runs, remaining)
        count -= filled.bins * per_bin
