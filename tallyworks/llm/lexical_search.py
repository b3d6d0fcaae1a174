"""Rank all documents against a table of queries using integer BM25 (k1 = 1.2, b = 0.25). Results are exact.

A score is the inner product of the query's term counts and the document's weighted, saturated term frequencies. Only
query terms matter, so one scan counts them in each text and one aggregation computes their IDF weights. Each task then
indexes its partition in ball trees of bounded size (see `ball_tree`) and keeps a local top k per query. Only those hits
are shuffled, never texts or posting lists, so frequent terms and heavily duplicated texts cause no skew.

Queries are processed in blocks of bounded size. Only a block's terms are collected to the driver and broadcast.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.ball_tree import (
    TopKSearch,
    SparseRows,
    build_tree,
    split_into_batches,
)
from tallyworks.llm.batches import (
    NOT_ALPHANUMERIC,
    build_list_array,
    bounds_to_segment_ids,
    split_words,
    iter_text_slices,
)
from tallyworks.llm.expressions import ascii_lower, split_non_empty
from tallyworks.operators.ordering import top_k, with_running_sums
from tallyworks.sources.generated import create_empty_table
from tallyworks.workspace import scratch_folder, materialize_parquet

_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_HIT_SCHEMA = "query bigint, doc_id bigint, score bigint"
_SEARCH_BATCH_TERMS = 16_384
_FIRST_MERGE_PARTITIONS = 256


class _CorpusStats(NamedTuple):
    """The number of documents with terms, their total length, and the IDF `weights` of a query block's terms."""

    documents: int
    length: int
    weights: np.ndarray

    def vectors(self, term_counts: pa.Table) -> SparseRows:
        """Convert `_count_terms` rows to sparse vectors of per-term BM25 score contributions."""
        terms, term_freqs = (
            pc.list_flatten(term_counts[name]).to_numpy().astype(np.int64)
            for name in ("terms", "times")
        )
        row_sizes = pc.list_value_length(term_counts["terms"]).to_numpy()
        length_norms = [
            100 - 25 + 25 * n * self.documents // self.length
            for n in term_counts["n_terms"].to_pylist()
        ]
        saturated_tf = (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + 12 * np.repeat(length_norms, row_sizes))
        )
        return SparseRows(
            np.append(0, np.cumsum(row_sizes)),
            terms,
            self.weights[terms] * saturated_tf,
        )


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    block_bytes: int = 4 << 20,
    tree_entries: int = 1 << 20,
    leaf_size: int = 16,
) -> DataFrame:
    """Return the top `k` (`doc_id`, `text`) rows per (`item_id`, `text`) query as `item_id`, `rank`, `doc_id`, `score`.

    Terms are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Given N documents with L terms
    in total, document length n, document frequency df and term frequency tf, each occurrence of a query term adds

        floor(1000 ln((2N + 2) / (2df + 1))) * (10**9 tf div (1000 tf + 12 (75 + 25 n N div L)))

    to the score. Only positive scores are returned. Ranks start at 1, and ties are broken by ascending `doc_id`.

    The corpus is scanned once per `block_bytes` of query text. A tree contains about `tree_entries` (document, term)
    pairs, and a leaf at most `leaf_size` documents. None of these three settings affects the result.

    Null or empty documents and queries have no terms, and long texts are not truncated. Rows are not deduplicated, so
    a duplicate document or query can appear twice. A document with a null id is included in the statistics but never
    returned; `item_id` may be null. Other columns are ignored, and the result is empty if either input is empty.
    """
    if min(k, block_bytes, tree_entries, leaf_size) < 1:
        raise ValueError("k and all sizes must be positive")
    spark = docs.sparkSession
    with scratch_folder(spark, "search") as folder:
        queries = _assign_query_blocks(items, block_bytes, folder)
        hits = [create_empty_table(spark, _HIT_SCHEMA)]
        for (block,) in queries.select("block").distinct().collect():
            query_ids, vectors, vocabulary = _collect_query_vectors(
                queries.filter(F.col("block") == block)
            )
            term_counts = materialize_parquet(
                _count_terms(docs, vocabulary), "counted", folder
            )
            hits.append(
                _top_k_per_partition(
                    term_counts,
                    query_ids,
                    vectors,
                    len(vocabulary),
                    k,
                    tree_entries,
                    leaf_size,
                )
            )

        # Merge in two stages so that no single task receives a query's hits from every partition of a large corpus.
        order = [F.desc("score"), "doc_id"]
        hits = reduce(DataFrame.union, hits).withColumn(
            "merger", F.spark_partition_id() % _FIRST_MERGE_PARTITIONS
        )
        ranked = top_k(
            top_k(hits, ["query", "merger"], order, k, "rank"),
            ["query"],
            order,
            k,
            "rank",
        )
        results = ranked.join(queries.select("query", "item_id"), "query")
        return materialize_parquet(
            results.select("item_id", "rank", "doc_id", "score"), "ranked"
        )


def _assign_query_blocks(items: DataFrame, block_bytes: int, folder: str) -> DataFrame:
    """Tokenize items into `terms`, drop those with none, and assign each a unique `query` id and a `block`."""
    tokenized = items.select(
        F.monotonically_increasing_id().alias("query"),
        "item_id",
        split_non_empty(ascii_lower(F.col("text")), _SEPARATOR).alias("terms"),
        F.octet_length("text").alias("bytes"),
    )
    tokenized = materialize_parquet(tokenized, "items", folder).filter(
        F.size("terms") > 0
    )
    running_totals = with_running_sums(
        tokenized.withColumn("all", F.lit(0)),
        ["all"],
        ["query"],
        {"so_far": F.col("bytes")},
    )
    return materialize_parquet(
        running_totals.withColumn(
            "block", F.expr(f"(so_far - bytes) div {block_bytes}")
        ),
        "queries",
        folder,
    )


def _collect_query_vectors(block: DataFrame) -> tuple[np.ndarray, SparseRows, pa.Array]:
    """Collect a block's query ids, their term count vectors, and the vocabulary that maps columns to terms."""
    counts = (
        block.select("query", F.explode("terms").alias("term"))
        .groupBy("query", "term")
        .count()
        .toArrow()
    )
    counts = counts.sort_by([("query", "ascending"), ("term", "ascending")])
    terms = counts["term"].combine_chunks().cast(pa.large_binary()).dictionary_encode()
    query_ids, offsets = np.unique(counts["query"].to_numpy(), return_index=True)
    vectors = SparseRows(
        np.append(offsets, len(counts)),
        terms.indices.to_numpy(),
        counts["count"].to_numpy(),
    )
    return query_ids, vectors, terms.dictionary


def _count_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each row's `doc_id`, `n_terms`, matching vocabulary indices (`terms`) and their frequencies (`times`)."""
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                words = split_words(texts, NOT_ALPHANUMERIC)
                term_ids = (
                    pc.index_in(words.vocabulary, broadcast_vocabulary.value)
                    .fill_null(-1)
                    .to_numpy()[words.codes]
                )
                pairs, term_freqs = np.unique(
                    (bounds_to_segment_ids(words.bounds) << 32 | term_ids)[
                        term_ids >= 0
                    ],
                    return_counts=True,
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "n_terms": np.diff(words.bounds),
                        "terms": build_list_array(
                            (pairs & 0xFFFFFFFF).astype(np.int32),
                            pairs >> 32,
                            len(texts),
                        ),
                        "times": build_list_array(
                            term_freqs.astype(np.int32), pairs >> 32, len(texts)
                        ),
                    }
                )

    schema = "doc_id bigint, n_terms bigint, terms array<int>, times array<int>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        count_batch_terms, schema
    )


def _compute_corpus_stats(term_counts: DataFrame, vocab_size: int) -> _CorpusStats:
    n_docs, total_length = term_counts.agg(
        F.count_if(F.col("n_terms") > 0), F.sum("n_terms")
    ).first()
    doc_freqs = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    weights = np.zeros(vocab_size, np.int64)
    weights[doc_freqs["term"].to_numpy()] = [
        math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for doc_freq in doc_freqs["count"].to_pylist()
    ]
    return _CorpusStats(n_docs, total_length, weights)


def _top_k_per_partition(
    term_counts: DataFrame,
    query_ids: np.ndarray,
    queries: SparseRows,
    vocab_size: int,
    k: int,
    tree_entries: int,
    leaf_size: int,
) -> DataFrame:
    """Return each partition's top `k` hits per query as `_HIT_SCHEMA` rows. Hits from earlier trees prune later ones."""
    payload = (
        query_ids,
        tuple(queries),
        tuple(_compute_corpus_stats(term_counts, vocab_size)),
    )
    broadcast = term_counts.sparkSession.sparkContext.broadcast(payload)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = broadcast.value[0]
        query_vectors = SparseRows(*broadcast.value[1])
        stats = _CorpusStats(*broadcast.value[2])
        query_batches = split_into_batches(query_vectors, _SEARCH_BATCH_TERMS)
        searchers = [
            TopKSearch(query_vectors.take(query_batch), vocab_size, k)
            for query_batch in query_batches
        ]
        for documents in _rebatch_by_term_count(batches, tree_entries):
            tree = build_tree(
                stats.vectors(documents), documents["doc_id"].to_numpy(), leaf_size
            )
            for searcher in searchers:
                searcher.visit(tree)
        for query_batch, searcher in zip(query_batches, searchers):
            query_indices, doc_ids, scores = searcher.results()
            yield pa.record_batch(
                {
                    "query": ids[query_batch][query_indices],
                    "doc_id": doc_ids,
                    "score": scores,
                }
            )

    return term_counts.filter("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(
        search_partition, _HIT_SCHEMA
    )


def _rebatch_by_term_count(
    batches: Iterable[pa.RecordBatch], target_terms: int
) -> Iterator[pa.Table]:
    """Rebatch `_count_terms` rows into tables, ending each at the row that brings it to at least `target_terms` terms."""
    buffer, remaining = [], target_terms
    for batch in batches:
        while len(batch):
            cumulative_terms = np.cumsum(
                pc.list_value_length(batch["terms"]).to_numpy()
            )
            n_rows = min(
                len(batch), int(np.searchsorted(cumulative_terms, remaining)) + 1
            )
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining = remaining - cumulative_terms[n_rows - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining = [], target_terms
    if buffer:
        yield pa.Table.from_batches(buffer)
