"""Test ranked search against brute-force scoring of every query-document pair."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import ball_tree, lexical_search
from tests.llm.support import (
    tokenize_alphanumeric,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)

CONFLICTING_COLUMNS = "query terms times score rank block bytes n_terms"


def items(spark, rows):
    return table(
        spark, "item_id string, text string", rows, f"{CONFLICTING_COLUMNS} doc_id"
    )


def brute_force_top_k(rows, item_rows, k):
    doc_tfs = [(doc_id, Counter(tokenize_alphanumeric(text))) for doc_id, text in rows]
    n_docs = sum(bool(doc_tf) for _, doc_tf in doc_tfs)
    n_tokens = sum(doc_tf.total() for _, doc_tf in doc_tfs)
    doc_freqs = Counter(term for _, doc_tf in doc_tfs for term in doc_tf)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * freq + 1)))
        for term, freq in doc_freqs.items()
    }

    def compute_bm25(query_tf, doc_tf):
        norm = 75 + 25 * doc_tf.total() * n_docs // n_tokens
        return sum(
            query_tf[term] * idf[term] * (10**9 * tf // (1000 * tf + 12 * norm))
            for term, tf in doc_tf.items()
        )

    for item_id, text in item_rows:
        query_tf = Counter(tokenize_alphanumeric(text))
        top_k = sorted(
            (-compute_bm25(query_tf, doc_tf), doc_id)
            for doc_id, doc_tf in doc_tfs
            if doc_id is not None
        )[:k]
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        )


def to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    return ball_tree.SparseRows(
        np.searchsorted(rows, np.arange(len(matrix) + 1)),
        columns,
        matrix[rows, columns],
    )


def run_and_verify_search(vectors, queries, k, leaf_size):
    """Return a search verified against the full matrix product. IDs descend so ties are not already sorted."""
    search = ball_tree.TopKSearch(to_sparse_rows(queries), vectors.shape[1], k)
    search.visit(
        ball_tree.build_tree(
            to_sparse_rows(vectors), -np.arange(len(vectors)), leaf_size
        )
    )
    ranked = [
        sorted((-score, -i) for i, score in enumerate(scores) if score)[:k]
        for scores in queries @ vectors.T
    ]
    assert [*zip(*search.results())] == [
        (query, doc_id, -neg_score)
        for query, top_k in enumerate(ranked)
        for neg_score, doc_id in top_k
    ]
    return search


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from([1, 10**6, 2**54]),
    st.integers(1, 5),
    st.integers(1, 6),
)
def test_search_is_exact_beyond_double_precision(seed, scale, k, leaf_size):
    rng = np.random.default_rng(seed)
    vectors = (scale + rng.integers(0, 3, (40, 6))) * (
        rng.random((40, 6)) < rng.choice([0.4, 1])
    )
    queries = rng.integers(0, 4, (5, 6))
    vectors[:, 0], queries[:, -1] = scale, 1
    run_and_verify_search(vectors, queries, k, leaf_size)


def test_prunes_irrelevant_subtrees():
    rng = np.random.default_rng(1)
    vectors = np.kron(np.eye(16, dtype=int), np.ones((64, 10), int)) * rng.integers(
        1, 1000, (1024, 160)
    )
    queries = np.kron(np.eye(16, dtype=int), np.ones((1, 10), int))
    assert (
        run_and_verify_search(
            rng.permutation(vectors), queries, k=5, leaf_size=8
        ).scored
        < 0.15 * 16 * 1024
    )


def test_upper_bound_uses_radius_for_orthogonal_vectors():
    leaf = ball_tree.build_tree(
        to_sparse_rows(100 * np.eye(25, dtype=int)), np.arange(25), leaf_size=25
    )
    (bound,) = ball_tree.upper_bounds(
        to_sparse_rows(np.ones((1, 25), int)), np.array([5.0]), leaf, np.full(25, -1)
    )
    assert bound == pytest.approx(100 + 5 * math.sqrt(96**2 + 24 * 4**2))


@pytest.mark.parametrize(
    "sizes",
    [{}, {"block_bytes": 600, "tree_entries": 500, "leaf_size": 3}],
    ids=["one", "many"],
)
def test_top_k_matches_brute_force_regardless_of_block_and_tree_count(spark, sizes):
    rows = [
        (i, generate_text(i, 1 + i % 70, 300) if i % 3 else "Many copies, many")
        for i in range(-50, 400)
    ] + make_edge_case_rows()
    item_rows = [(str(i), generate_text(-i, 1 + i % 12, 400)) for i in range(40)]
    item_rows += [
        ("tied", "COPIES"),
        ("twice", "said, said"),
        ("twice", "said, said"),
        (None, "école 猫 no id"),
    ]
    item_rows += [
        ("null", None),
        ("empty", " ?! "),
        ("unknown", "nowhere"),
        ("long", generate_text(5, 40_000, 30_000)),
    ]
    result_df = lexical_search.search(
        documents(spark, rows, CONFLICTING_COLUMNS).repartition(3),
        items(spark, item_rows),
        7,
        **sizes,
    )
    assert result_df.dtypes == [
        ("item_id", "string"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(
        brute_force_top_k(rows, item_rows, 7)
    )


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    docs_df = documents(spark, [(i, "all" if i else "all one") for i in range(600)])
    result_df = lexical_search.search(
        docs_df, items(spark, [("a", "all"), ("b", "all one")])
    )
    assert [row[:3] for row in result_df.collect()] == [("b", 1, 0)]


@pytest.mark.parametrize(
    "rows, item_rows",
    [([], [("a", "one")]), ([(1, "one")], []), ([(1, None)], [("a", "one")])],
)
def test_empty_input_returns_no_rows(spark, rows, item_rows):
    assert (
        lexical_search.search(documents(spark, rows), items(spark, item_rows)).collect()
        == []
    )
