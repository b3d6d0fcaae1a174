"""Select the terms that distinguish labelled positives from the corpus, using only distributed aggregations.

The corpus is scanned once, regardless of the number of terms tested: a fixed-size bitmap prefilters the term keys, and
a join removes its false positives. Only the selected terms are collected to the driver.

Each example row has a unique `example` id, a distinct `text`, and `copies`, the number of its copies labelled positive.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import build_list_array, map_text_slices, iter_text_slices
from tallyworks.llm.families import Families
from tallyworks.llm.pu_learning import estimate_label_frequency
from tallyworks.llm.terms import extract_hashed_terms
from tallyworks.operators.ordering import top_k
from tallyworks.operators.skew import broadcast_if_small, join_lookup
from tallyworks.workspace import materialize_parquet

# A term is redundant if every example that contains it also contains this many higher-ranked terms.
REDUNDANT_AFTER = 64

_MIN_DOC_FREQUENCY = 3
_EXPECTED_FALSE_POSITIVES = 2
_NUM_TOP_TERMS = 32
_MOST_SIEVE_CELLS = 2**20
_COUNTS_HELD_BY_A_TASK = 2**20


class TermCounts(NamedTuple):
    """Statistics for the tested terms. `tried` is the number of terms.

    `table` has the columns `key`, `term`, `seen` (weighted document frequency in the examples), `holders` (the same in
    the corpus), `share` (`holders` as a fraction of the corpus) and `evidence` (log-likelihood ratio).
    """

    table: DataFrame
    tried: int
    n_examples: float
    n_texts: float

    def rough_prior(self) -> float:
        """Estimate the class prior, assuming that one of the top-scoring terms occurs only in the positive class."""
        top_terms = self.table.orderBy(F.desc("evidence"), "key").head(_NUM_TOP_TERMS)
        top_counts = [
            (term.seen, term.holders)
            for term in top_terms
            if 2 * term.evidence >= top_terms[0].evidence
        ]
        example_freqs, corpus_freqs = np.array(
            [*top_counts, (self.n_examples, self.n_texts)]
        ).T
        return (
            self.n_examples
            / self.n_texts
            / estimate_label_frequency(example_freqs, corpus_freqs)
        )

    def candidates(self, prior: float) -> DataFrame:
        """Return the terms estimated to occur mostly in positive texts, given the class `prior`."""
        return self.table.filter(
            prior * F.col("seen") / self.n_examples >= F.col("share") / 2
        )


def count_terms(
    examples: DataFrame, corpus: DataFrame, families: Families, folder: str
) -> TermCounts:
    """Compute example and corpus document frequencies for the terms that reach `_MIN_DOC_FREQUENCY` in the examples.

    `examples` must be non-empty and included in `corpus`. On both sides, exact duplicates of an example count once and
    near-duplicates count by their weight, so that neutral words in a heavily duplicated text do not look significant.
    The examples' hashes are broadcast, so the caller must limit the number of examples.
    """
    frequent_terms = _count_example_terms(examples, families).filter(
        F.col("with_copies") >= _MIN_DOC_FREQUENCY
    )
    frequent_terms = materialize_parquet(
        frequent_terms.drop("with_copies"), "frequent", folder
    )
    n_tested = frequent_terms.count()
    n_examples = examples.agg(
        F.sum(map_text_slices("text", "double", families.text_weights))
    ).first()[0]
    digests = F.broadcast(examples.select(F.xxhash64("text").alias("digest")))
    unlabelled = corpus.select("text").join(
        digests, F.xxhash64("text") == F.col("digest"), "left_anti"
    )
    unlabelled_counts = materialize_parquet(
        _count_corpus_terms(
            unlabelled, _broadcast_key_filter(frequent_terms, n_tested), families
        ),
        "elsewhere",
        folder,
    )
    n_texts = n_examples + (
        unlabelled_counts.filter("key IS NULL").agg(F.sum("others")).first()[0] or 0
    )
    term_stats = (
        frequent_terms.join(unlabelled_counts, "key", "left")
        .withColumn("holders", F.col("seen") + F.coalesce("others", F.lit(0)))
        .withColumn("share", F.col("holders") / n_texts)
        .withColumn(
            "evidence",
            _log_likelihood_ratio(F.col("seen"), F.col("share") * n_examples),
        )
    )
    return TermCounts(
        materialize_parquet(term_stats.drop("others"), "counted", folder),
        n_tested,
        n_examples,
        n_texts,
    )


def match_candidate_terms(
    examples: DataFrame, candidates: DataFrame, folder: str
) -> DataFrame:
    """Return one row per example and candidate term it contains, with `example` and the candidate's columns."""
    n_candidates = candidates.count()
    key_filter = _broadcast_key_filter(candidates, n_candidates)

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                _, keys, text_ids, term_ids = extract_hashed_terms(
                    texts, key_filter.value
                )
                yield pa.record_batch(
                    {
                        "example": batch["example"][row_slice],
                        "keys": build_list_array(keys[term_ids], text_ids, len(texts)),
                    }
                )

    example_keys = materialize_parquet(
        examples.mapInArrow(extract_keys, "example bigint, keys array<bigint>"),
        "held",
        folder,
    )
    return example_keys.select("example", F.explode("keys").alias("key")).join(
        broadcast_if_small(candidates, n_candidates), "key"
    )


def select_significant_keys(
    examples: DataFrame, matches: DataFrame, n_tested: int, folder: str
) -> DataFrame:
    """Return the `key` of each term significantly overrepresented in the examples, correcting for `n_tested` tests.

    `matches` has one (`example`, `key`, `share`, `evidence`) row per example and candidate term it contains. Terms
    specific to a small subgroup, such as a rare language, cannot reach significance across all examples. Selection is
    therefore repeated on the examples not covered by a selected term, until no term is significant. Weighting by
    `copies` is used only as a fallback, so that a text labelled positive many times still gets a term.
    """
    n_examples = examples.count()
    significant = matches.filter(
        F.col("evidence") > _significance_threshold(n_tested)
    ).select("example", "key", "evidence")
    newly_selected = top_k(
        significant, ["example"], [F.desc("evidence"), "key"], REDUNDANT_AFTER, "place"
    )
    selected = newly_selected = materialize_parquet(
        newly_selected.select("example", "key"), "picked", folder
    )
    uncovered = examples.select("example", "copies")
    while True:
        uncovered = materialize_parquet(
            uncovered.join(
                newly_selected.select("example").distinct(), "example", "left_anti"
            ),
            "unexplained",
            folder,
        )
        n_uncovered, n_copies = uncovered.agg(F.count("*"), F.sum("copies")).first()
        if (n_copies or 0) < _MIN_DOC_FREQUENCY:
            break
        matches = materialize_parquet(
            matches.drop("copies").join(F.broadcast(uncovered), "example"),
            "still-held",
            folder,
        )
        threshold = _significance_threshold(n_tested * n_uncovered / n_examples)
        newly_selected = materialize_parquet(
            _select_dominant_terms(matches, F.lit(1), n_uncovered, threshold),
            "picked",
            folder,
        )
        if newly_selected.isEmpty() and n_copies > n_uncovered:
            newly_selected = materialize_parquet(
                _select_dominant_terms(matches, F.col("copies"), n_copies, threshold),
                "picked",
                folder,
            )
        if newly_selected.isEmpty():
            break
        selected = selected.union(newly_selected)
    return selected.select("key").distinct()


def _select_dominant_terms(
    matches: DataFrame, weight: Column, total_weight: int, threshold: float
) -> DataFrame:
    """Return (`example`, `key`) for terms that exceed `threshold` and rank first in every example containing them.

    No two such terms share an example, so selecting them in one pass is equivalent to greedy selection.
    """
    score = _log_likelihood_ratio(F.sum(weight), F.col("share") * total_weight).alias(
        "here"
    )
    significant = (
        matches.groupBy("key", "share")
        .agg(score, F.count("*").alias("voters"))
        .filter(F.col("here") > threshold)
    )
    best_term = F.max(F.struct("here", "evidence", "key", "voters")).alias("best")
    best_per_example = (
        join_lookup(matches, significant.drop("share"), ["key"], "inner")
        .groupBy("example")
        .agg(best_term)
    )
    dominant_terms = (
        best_per_example.groupBy("best.key", "best.voters")
        .count()
        .filter("count = voters")
    )
    return join_lookup(
        matches, dominant_terms.select("key"), ["key"], "left_semi"
    ).select("example", "key")


def _count_example_terms(examples: DataFrame, families: Families) -> DataFrame:
    """Count the examples per `key` and `term`, both weighted (`seen`) and including duplicates (`with_copies`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                terms, keys, text_ids, term_ids = extract_hashed_terms(texts)
                doc_freqs = np.bincount(
                    term_ids, families.text_weights(texts)[text_ids], len(keys)
                ).astype(float)
                copies = np.bincount(
                    term_ids, batch["copies"][row_slice].to_numpy()[text_ids], len(keys)
                ).astype(np.int64)
                yield pa.record_batch(
                    {"key": keys, "term": terms, "seen": doc_freqs, "copies": copies}
                ).filter(doc_freqs > 0)

    partial_counts = examples.mapInArrow(
        count_partition, "key bigint, term string, seen double, copies bigint"
    )
    return partial_counts.groupBy("key", "term").agg(
        F.sum("seen").alias("seen"), F.sum("copies").alias("with_copies")
    )


def _count_corpus_terms(
    texts: DataFrame, key_filter: Broadcast, families: Families
) -> DataFrame:
    """Return the weighted document frequency (`others`) of each `key` that passes `key_filter`.

    The row with a null key has the total weight of all texts.
    """

    def merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(counts)
            .group_by("key", use_threads=False)
            .aggregate([("others", "sum")])
        )
        return totals.rename_columns({"others_sum": "others"}).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = []
        for _, text_slice in (
            item for batch in batches for item in iter_text_slices(batch["text"])
        ):
            _, keys, text_ids, term_ids = extract_hashed_terms(
                text_slice, key_filter.value
            )
            weights = families.text_weights(text_slice)
            doc_freqs = np.bincount(term_ids, weights[text_ids], len(keys)).astype(
                float
            )
            counts.append(
                pa.record_batch({"key": keys, "others": doc_freqs}).filter(
                    doc_freqs > 0
                )
            )
            counts.append(
                pa.record_batch(
                    {"key": pa.nulls(1, pa.int64()), "others": [weights.sum()]}
                )
            )
            if sum(map(len, counts)) > _COUNTS_HELD_BY_A_TASK:
                counts = merge_counts(counts)
                if sum(map(len, counts)) > _COUNTS_HELD_BY_A_TASK / 2:
                    yield from counts
                    counts = []
        if counts:
            yield from merge_counts(counts)

    return (
        texts.mapInArrow(count_partition, "key bigint, others double")
        .groupBy("key")
        .agg(F.sum("others").alias("others"))
    )


def _broadcast_key_filter(terms: DataFrame, count: int) -> Broadcast:
    """Broadcast a bitmap filter for `extract_hashed_terms`, with a bit set for the `key` of each of `count` terms."""
    bitmap = np.zeros(min(_MOST_SIEVE_CELLS, 4 << count.bit_length()), np.int64)
    cell_index = F.pmod(F.shiftright("key", 6), F.lit(len(bitmap))).alias("cell")
    cell_masks = (
        terms.groupBy(cell_index)
        .agg(F.bit_or(F.expr("shiftleft(1L, int(key & 63))")).alias("bits"))
        .toArrow()
    )
    bitmap[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return terms.sparkSession.sparkContext.broadcast(bitmap)


def _significance_threshold(n_tested: float) -> float:
    """Return the score that only about `_EXPECTED_FALSE_POSITIVES` of `n_tested` terms reach by chance."""
    return math.log(max(1, n_tested / _EXPECTED_FALSE_POSITIVES))


def _log_likelihood_ratio(seen: Column, expected: Column) -> Column:
    """Return the one-sided Poisson log-likelihood ratio for `seen` > `expected`, or 0 below `_MIN_DOC_FREQUENCY`."""
    ratio = seen * F.log(seen / expected) - (seen - expected)
    return F.when((seen > expected) & (seen >= _MIN_DOC_FREQUENCY), ratio).otherwise(
        0.0
    )
