"""Detect license notices using a positional index of each template's rarest words.

Each occurrence of an indexed word in a document gives a candidate start position for a template. Candidates are
verified by checking the remaining words at their relative positions, and required phrases must match contiguously.
The index size depends only on the templates, so documents are never shuffled.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tallyworks.llm.batches import (
    NOT_ALPHANUMERIC,
    bounds_to_segment_ids,
    map_text_slices,
    sorted_distinct,
    split_words,
    iter_text_slices,
)
from tallyworks.llm.expressions import expand_struct
from tallyworks.llm.license_templates import CORE_PHRASES, NOTICES, Template

SCAN_SCHEMA = """
    n_words bigint, matches array<struct<start: bigint, end: bigint, template: int, label: string, score: double>>"""
TEMPLATES = (*CORE_PHRASES, *NOTICES)

_CANDIDATE_BATCH_SIZE = 2048


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.7,
    slack: int = 4,
    idf: Mapping[bytes, float] | None = None,
) -> DataFrame:
    """Add `n_words` and the license `matches` for each `text`, sorted by `start`.

    Positions are zero-based word offsets, and `end` is exclusive. Words are runs of letters, digits and non-ASCII
    characters, with ASCII letters lowercased. A match's `score` is the IDF-weighted fraction of template words found
    within `slack` words of their expected position, and must be at least `min_score`. `template` is an index into
    `templates`. A template without brackets must match word for word, and every occurrence is reported. `idf` is the
    output of `compute_idf` and is computed from `docs` by default.

    Null or empty texts have no words or matches, and long texts are not truncated. All rows are preserved, including
    duplicates. Input columns are preserved unless they share a name with a new column. Empty input gives empty output.
    """
    index = _TemplateIndex(
        templates, idf or compute_idf(docs, templates), min_score, slack
    )
    return expand_struct(docs, map_text_slices("text", SCAN_SCHEMA, index.scan))


def compute_idf(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> dict[bytes, float]:
    """Compute the smoothed inverse document frequency of each template word across all documents."""
    vocabulary = sorted(
        {word for template in templates for word in _split_words(template.text)}
    )
    vocab_size = len(vocabulary)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocab_size + 1, np.int64)
        for batch in batches:
            doc_freqs[vocab_size] += len(batch)
            for _, texts in iter_text_slices(batch["text"]):
                ids, bounds = _encode_words(texts, vocabulary)
                doc_word_keys = sorted_distinct(
                    (bounds_to_segment_ids(bounds) * vocab_size + ids)[ids < vocab_size]
                )
                doc_freqs[:vocab_size] += np.bincount(
                    doc_word_keys % vocab_size, minlength=vocab_size
                )
        yield pa.record_batch({"word": np.arange(vocab_size + 1), "holders": doc_freqs})

    counts = docs.select("text").mapInArrow(
        count_doc_freqs, "word bigint, holders bigint"
    )
    totals = dict(counts.groupBy("word").sum("holders").collect())
    n_docs = totals.get(vocab_size, 0)
    return {
        word: 1 + np.log((n_docs + 1) / (totals.get(i, 0) + 1))
        for i, word in enumerate(vocabulary)
    }


class _IndexedTemplate(NamedTuple):
    """A template encoded as word ids.

    `postings` holds the positions of its rarest words, and `phrases` holds the position ranges of required phrases.
    """

    label: str
    words: np.ndarray
    weights: np.ndarray
    postings: np.ndarray
    phrases: list[tuple[int, int]]
    slack: int


class _TemplateIndex:
    def __init__(
        self,
        templates: Sequence[Template],
        idf: Mapping[bytes, float],
        min_score: float,
        slack: int,
    ):
        self.vocabulary = sorted(idf)
        self.min_score = min_score
        self.entries = [self._entry(template, idf, slack) for template in templates]
        self.is_indexed = np.zeros(len(self.vocabulary) + 1, bool)
        for entry in self.entries:
            self.is_indexed[entry.words[entry.postings]] = True

    def scan(self, texts: pa.Array) -> list[tuple[int, list[tuple]]]:
        """Return one `SCAN_SCHEMA` row per text."""
        ids, bounds = _encode_words(texts, self.vocabulary)
        positions = np.flatnonzero(self.is_indexed[ids])
        text_indices = np.searchsorted(bounds, positions, "right") - 1
        matches = [[] for _ in range(len(texts))]
        for template_idx, entry in enumerate(self.entries):
            hit, posting = np.nonzero(
                ids[positions, None] == entry.words[entry.postings]
            )
            candidates = np.unique(
                np.column_stack(
                    [text_indices[hit], positions[hit] - entry.postings[posting]]
                ),
                axis=0,
            )
            for offset in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
                for text_idx, start, end, score in self._verified(
                    entry,
                    candidates[offset : offset + _CANDIDATE_BATCH_SIZE],
                    ids,
                    bounds,
                ):
                    found = matches[text_idx]
                    match = (start, end, template_idx, entry.label, score)
                    if (
                        entry.slack
                        and found
                        and found[-1][2] == template_idx
                        and start < found[-1][1] - entry.slack
                    ):
                        match = max(
                            found.pop(), match, key=lambda alignment: alignment[-1]
                        )
                    found.append(match)
        return list(zip(np.diff(bounds).tolist(), map(sorted, matches)))

    def _entry(
        self, template: Template, idf: Mapping[bytes, float], slack: int
    ) -> _IndexedTemplate:
        """Index enough of the template's rarest words that every valid match contains at least one."""
        parts = [_split_words(part) for part in re.split(r"[][]", template.text)]
        words = [word for part in parts for word in part]
        if not words:
            raise ValueError(f"The template for {template.label} has no words")
        ids = np.searchsorted(self.vocabulary, words)
        weights = np.array([idf[word] for word in words]) / sum(
            idf[word] for word in words
        )
        idf_order = np.argsort(-weights, kind="stable")
        phrases = list(pairwise(accumulate(map(len, parts))))[::2]
        if not phrases:
            return _IndexedTemplate(
                template.label, ids, weights, idf_order[:1], [(0, len(words))], 0
            )
        max_missing = np.searchsorted(
            np.cumsum(weights[idf_order]), 1 - self.min_score + 1e-9
        )
        return _IndexedTemplate(
            template.label, ids, weights, idf_order[: max_missing + 1], phrases, slack
        )

    def _verified(
        self,
        entry: _IndexedTemplate,
        candidates: np.ndarray,
        ids: np.ndarray,
        bounds: np.ndarray,
    ) -> Iterator[tuple[int, int, int, float]]:
        """Verify (text index, start) candidates and yield (text index, start, end, score) for each match."""
        text_indices, starts = candidates.T
        window_positions = starts[:, None] + np.arange(
            -entry.slack, len(entry.words) + entry.slack
        )
        in_text = (window_positions >= bounds[text_indices, None]) & (
            window_positions < bounds[text_indices + 1, None]
        )
        window_words = np.where(in_text, ids.take(window_positions, mode="clip"), -1)
        word_matches = (
            sliding_window_view(window_words, len(entry.words), axis=1) == entry.words
        )
        scores = (word_matches.any(axis=1) @ entry.weights).round(9)
        is_match = scores >= self.min_score
        for phrase_start, phrase_end in entry.phrases:
            is_match &= (
                word_matches[:, :, phrase_start:phrase_end].all(axis=2).any(axis=1)
            )
        for row in np.flatnonzero(is_match):
            shift, position = np.nonzero(word_matches[row])
            match_offsets = (
                window_positions[row, shift + position] - bounds[text_indices[row]]
            )
            yield int(text_indices[row]), int(match_offsets.min()), int(
                match_offsets.max()
            ) + 1, float(scores[row])


def _split_words(text: str) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())


def _encode_words(
    texts: pa.Array, vocabulary: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's index in `vocabulary` (`len(vocabulary)` if unknown) and the text boundary offsets."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    vocab_ids = pc.index_in(words.vocabulary, pa.array(vocabulary, pa.large_binary()))
    return vocab_ids.fill_null(len(vocabulary)).to_numpy()[words.codes], words.bounds
