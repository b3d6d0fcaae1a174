"""Hashed word shingle sets, their bitmap signatures, and Jaccard similarity comparisons within a tile.

A set is a sorted array of 64-bit hashes. The hash range is partitioned into equal stripes, and a signature has one
64-bit word per stripe, in which each shingle flips one bit. Shared shingles flip the same bits, so the number of bits
or stripes in which two signatures differ is at most the size of their sets' symmetric difference.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tallyworks.llm.batches import WHITE_SPACE, sorted_distinct, split_words

# An odd multiplier that mixes bits well: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingle hashes. A shorter text has one, or none if it has no words."""
    words = split_words(texts, WHITE_SPACE)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    shingle_hashes = _rolling_hashes(word_hashes, width)
    return [
        (
            sorted_distinct(shingle_hashes[start : end - width + 1])
            if end - start >= width
            else _rolling_hashes(word_hashes[start:end], max(1, end - start))
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def compute_blocking_keys(
    shingles: np.ndarray, is_common: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return blocking keys such that any two sets that meet `threshold` share at least one.

    Each key encodes a size band, a stripe and that stripe's content. A set emits keys for its own band and those of
    larger potential matches. It can differ from a match in at most k stripes, so any k + 1 stripes, taken in an order
    that depends only on content, include their first equal stripe. Stripes with many shingles not flagged by
    `is_common` come first, which avoids generating keys from boilerplate.
    """
    size = len(shingles)
    if not size:
        return shingles
    cum_weights = np.append(0, np.cumsum(np.where(is_common, 1, 16)))
    keys = []
    for band in range(
        _size_band(size), _size_band(size + _max_set_difference(size, threshold)) + 1
    ):
        bounds = _stripe_bounds(shingles, band, threshold)
        rarest = np.argsort(-np.diff(cum_weights[bounds]), kind="stable")[
            : _max_set_difference(size, threshold) + 1
        ]
        keys.append(
            _xor_stripes(shingles, bounds)[rarest]
            + (rarest * 64 + band).astype(np.uint64) * _HASH_MULTIPLIER
        )
    return np.concatenate(keys)


def compute_signatures(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return one bitmap signature per set, sized for the band of the largest set."""
    band = _size_band(max(map(len, sets)))
    return np.stack(
        [
            _xor_stripes(np.uint64(1) << (s & 63), _stripe_bounds(s, band, threshold))
            for s in sets
        ]
    )


def overlap_upper_bounds(
    bitmaps: np.ndarray, sizes: np.ndarray, row: int, candidates: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the intersection size between set `row` and each of `candidates`."""
    hamming_dists = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
        axis=1, dtype=np.int64
    )
    return np.minimum(
        (sizes[row] + sizes[candidates] - hamming_dists) // 2,
        np.minimum(sizes[row], sizes[candidates]),
    )


def slack(size: int, threshold: Fraction, n_unshared: int = 0) -> int:
    """Return a set's slack, its budget for differing shingles.

    Two sets meet `threshold` if and only if their slacks sum to at least the `slack_cost` of their symmetric
    difference. The cost of `n_unshared` shingles known not to match is deducted up front, so the comparison can
    skip them.
    """
    return size * (threshold.denominator - threshold.numerator) - slack_cost(
        n_unshared, threshold
    )


def slack_cost(n_differing: np.ndarray | int, threshold: Fraction) -> np.ndarray | int:
    """Return the slack required for a symmetric difference of `n_differing` shingles."""
    return n_differing * (threshold.denominator + threshold.numerator)


def remainder(shingles: np.ndarray, own: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Drop a set's `own` shingles and delta-encode it against the baseline `usual`, preserving pairwise differences."""
    return np.setxor1d(
        np.setdiff1d(shingles, own, assume_unique=True), usual, assume_unique=True
    )


def merge_similar_groups(
    sets: Sequence[np.ndarray],
    slacks: np.ndarray,
    groups: np.ndarray,
    n_probes: int,
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Merge the `groups` of sets that meet `threshold`. Return (old group ID, smallest ID in its merged group) pairs.

    The first `n_probes` sets are compared with the remaining sets, or with each other if none remain. Sets already in
    the same group are skipped, so a large cluster of near-duplicates costs about one exact intersection per set.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    bitmaps = compute_signatures(sets, threshold)
    merged = groups.copy()

    def meets_threshold(
        row: int, candidates: np.ndarray | int, overlaps: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            slack_cost(sizes[row] + sizes[candidates] - 2 * overlaps, threshold)
            <= slacks[row] + slacks[candidates]
        )

    for row in range(n_probes):
        start = n_probes if n_probes < len(sets) else row + 1
        candidates = start + np.flatnonzero(
            (merged[start:] != merged[row]) & (slacks[start:] >= -slacks[row])
        )
        if not len(candidates):
            continue
        for other in candidates[
            meets_threshold(
                row, candidates, overlap_upper_bounds(bitmaps, sizes, row, candidates)
            )
        ]:
            min_group, max_group = sorted((merged[row], merged[other]))
            if min_group != max_group and meets_threshold(
                row, other, _intersection_size(sets[row], sets[other])
            ):
                merged[merged == max_group] = min_group
    return iter(
        set(zip(groups[groups != merged].tolist(), merged[groups != merged].tolist()))
    )


def _rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    window_hashes = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for offset in range(width):
        window_hashes += hashes[offset : offset + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> 32
    return window_hashes


def _size_band(size: int) -> int:
    """Return the band `b` such that `2 ** (b - 1) < size <= 2 ** b`."""
    return (size - 1).bit_length()


def _max_set_difference(size: int, threshold: Fraction) -> int:
    return size * (threshold.denominator - threshold.numerator) // threshold.numerator


def _stripe_bounds(shingles: np.ndarray, band: int, threshold: Fraction) -> np.ndarray:
    n_stripes = 2 * (_max_set_difference(2**band, threshold) + 1)
    stripe_ids = ((shingles >> 32) * n_stripes >> 32).astype(np.int64)
    return np.bincount(stripe_ids + 1, minlength=n_stripes + 1).cumsum()


def _xor_stripes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    prefix_xor = np.zeros(len(values) + 1, np.uint64)
    np.bitwise_xor.accumulate(values, out=prefix_xor[1:])
    return prefix_xor[bounds[1:]] ^ prefix_xor[bounds[:-1]]


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return (
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
        if len(right)
        else 0
    )
