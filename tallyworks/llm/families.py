"""Detect near-duplicate families of frequently confirmed texts and cap each family's weight at about two texts.

A spam campaign is often labelled exhaustively while other toxic texts are only sampled, so its thousands of labels say
no more about the rest of the corpus than a single one. Each text gets a MinHash sketch of its five-word shingles and
belongs to a family if at least half of the sketch keys are common among the examples. Confirmed and unlabelled members
get the same weight, which preserves the confirmed fraction of each family.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import (
    NOT_ALPHANUMERIC,
    bounds_to_segment_ids,
    map_text_slices,
    split_words,
)

# Total weight of the examples in one family.
FAMILY_WEIGHT = 2

# Weights are quantized to multiples of this step so that their sums do not depend on row order.
WEIGHT_STEP = 2.0**-20

_SHINGLE_WORDS = 5
_SKETCH_KEYS = 8
_MULTIPLIERS = np.array(
    [xxhash.xxh3_64_intdigest(bytes([n])) | 1 for n in range(_SKETCH_KEYS + 1)],
    np.uint64,
)


class Families(NamedTuple):
    """Common sketch `keys`, rarest first, with per-key counts of distinct `examples` and confirmed `copies`."""

    keys: np.ndarray
    examples: np.ndarray
    copies: np.ndarray

    def numbers(self, texts: pa.Array) -> np.ndarray:
        """Return each text's family id (the index of its median key), or -1 if it has no family."""
        if not len(self.keys):
            return np.full(len(texts), -1)
        key_indices = (
            pc.index_in(pa.array(compute_sketches(texts).ravel()), pa.array(self.keys))
            .fill_null(-1)
            .to_numpy()
        )
        return np.sort(key_indices.reshape(-1, _SKETCH_KEYS))[
            :, _SKETCH_KEYS // 2
        ].astype(np.int64)

    def text_weights(self, texts: pa.Array) -> np.ndarray:
        """Return each text's weight, for data with exact duplicates already removed."""
        return _compute_weights(self.examples)[self.numbers(texts)]

    def row_weights(self) -> np.ndarray:
        """Return each family's per-row weight, for data that includes duplicates. The last entry is for id -1."""
        return _compute_weights(self.copies)


def find_families(examples: DataFrame) -> Families:
    """Find families from rows of distinct `text` and confirmed `copies`. Collects at most eight keys per row."""
    sketch = map_text_slices(
        "text", "array<bigint>", lambda texts: compute_sketches(texts).tolist()
    )
    sketch_keys = examples.select("copies", sketch.alias("sketch")).select(
        "copies", F.explode_outer("sketch").alias("key")
    )
    key_counts = sketch_keys.groupBy("key").agg(
        F.count("*").alias("examples"), F.sum("copies").alias("copies")
    )
    common_keys = key_counts.filter(F.col("copies") > FAMILY_WEIGHT).toArrow()
    common_keys = common_keys.sort_by([("copies", "ascending"), ("key", "ascending")])
    return Families(*(column.to_numpy() for column in common_keys.columns))


def compute_sketches(texts: pa.Array) -> np.ndarray:
    """Return a MinHash sketch per text. Texts under five words are one shingle; texts without words share a sketch."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    text_ids = bounds_to_segment_ids(words.bounds)
    words_remaining = words.bounds[text_ids + 1] - np.arange(len(text_ids))
    shingles = word_hashes
    for offset in range(1, _SHINGLE_WORDS):
        shingles = shingles * _MULTIPLIERS[-1] + np.roll(word_hashes, -offset) * (
            words_remaining > offset
        )
    shingles = np.where(
        words_remaining >= _SHINGLE_WORDS, shingles, shingles[words.bounds[text_ids]]
    )

    has_words = np.diff(words.bounds) > 0
    keys = np.tile(np.arange(_SKETCH_KEYS), (len(texts), 1))
    starts = words.bounds[:-1][has_words]
    for key_index, multiplier in enumerate(_MULTIPLIERS[:-1]):
        keys[has_words, key_index] = np.minimum.reduceat(
            (shingles * multiplier).view(np.int64), starts
        )
    return keys


def _compute_weights(sizes: np.ndarray) -> np.ndarray:
    return np.append(
        np.ceil(np.minimum(1, FAMILY_WEIGHT / sizes) / WEIGHT_STEP) * WEIGHT_STEP, 1
    )
