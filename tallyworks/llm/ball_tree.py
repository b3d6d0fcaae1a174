"""Exact top-k inner-product search over sparse integer vectors, using a ball tree (Ram and Gray, 2012).

The score of any vector in a ball is bounded by the centroid's score plus the query norm times the radius. This bound is
loose for sparse queries, since most of the radius lies along axes where the query is zero, so each node also stores
per-axis radii and the tighter of the two bounds is used. Nodes are expanded best-first, and only for queries whose
k-th best score they could still reach. Bounds are doubles rounded upwards and scores are integers, so floating-point
error can cause extra work but never a missed result.
"""

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(float).eps


class SparseRows(NamedTuple):
    """A non-negative matrix in compressed sparse row (CSR) format, with no empty rows.

    Row `i` has `values[bounds[i]:bounds[i + 1]]` at the distinct indices in the same slice of `columns`.
    """

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def size(self) -> int:
        """The number of rows."""
        return len(self.bounds) - 1

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        row_lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        offsets = np.append(0, np.cumsum(row_lengths))
        entry_indices = np.repeat(
            self.bounds[row_indices] - offsets[:-1], row_lengths
        ) + np.arange(offsets[-1])
        return SparseRows(
            offsets, self.columns[entry_indices], self.values[entry_indices]
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum `entry_values` by row, given one scalar or array per stored entry."""
        return np.add.reduceat(entry_values, self.bounds[:-1])


class Ball(NamedTuple):
    """A tree node covering vectors within `radius` of `centroid`, restricted to the `columns` they use.

    An internal node has two children in `halves`; a leaf stores its vectors in `members`. No vector exceeds the
    centroid by more than `axis_radii` in any column. Column indices in `members` are positions in `columns`.
    """

    columns: np.ndarray
    centroid: np.ndarray
    radius: float
    axis_radii: np.ndarray
    halves: tuple["Ball", ...] = ()
    members: SparseRows | None = None
    ids: np.ndarray | None = None


def build_tree(vectors: SparseRows, ids: np.ndarray, leaf_size: int) -> Ball:
    """Build a ball tree from one or more vectors.

    Nodes are split recursively at the median, along the direction from the centroid to the farthest vector.
    """

    def build_node(rows: SparseRows, ids: np.ndarray, columns: np.ndarray) -> Ball:
        is_used = np.bincount(rows.columns, minlength=len(columns)) > 0
        rows, columns = (
            rows._replace(columns=(np.cumsum(is_used) - 1)[rows.columns]),
            columns[is_used],
        )
        values = rows.values.astype(float)
        centroid = np.bincount(rows.columns, values) / rows.size
        sq_norm_sums = rows.sums(values * values) + np.square(centroid).sum()
        # Add the margin before subtracting: cancellation error scales with the operands, not the result.
        sq_distances = _add_rounding_margin(sq_norm_sums, len(columns)) - 2 * rows.sums(
            values * centroid[rows.columns]
        )
        column_max = centroid.copy()
        np.maximum.at(column_max, rows.columns, values)
        node = Ball(
            columns, centroid, float(np.sqrt(sq_distances.max())), column_max - centroid
        )
        if rows.size <= leaf_size:
            return node._replace(members=rows, ids=ids)

        farthest = rows.take(sq_distances.argmax(keepdims=True))
        direction = -centroid
        direction[farthest.columns] += farthest.values
        splits = np.array_split(
            np.argsort(rows.sums(values * direction[rows.columns]), kind="stable"), 2
        )
        return node._replace(
            halves=tuple(
                build_node(rows.take(indices), ids[indices], columns)
                for indices in splits
            )
        )

    return build_node(
        vectors, ids, np.arange(vectors.columns.max() + 1, dtype=np.int32)
    )


class TopKSearch:
    """Track the top `k` vectors for each query across all visited trees.

    Only positive scores are returned, and ties go to the smaller id. `scored` counts the exact inner products computed.
    """

    def __init__(self, queries: SparseRows, dimensions: int, k: int):
        self.scored = 0
        self._queries = queries
        self._lengths = np.sqrt(queries.sums(np.square(queries.values.astype(float))))
        self._dimensions = dimensions
        self._scores = np.zeros((queries.size, k), np.int64)
        self._ids = np.zeros((queries.size, k), np.int64)

    def visit(self, tree: Ball) -> None:
        """Search one tree and update the top k, expanding the node with the highest bound-to-query-norm ratio first."""
        frontier, tiebreaker = [], count()
        lookup = np.full(self._dimensions, -1)

        def enqueue(node: Ball, query_indices: np.ndarray, queries: SparseRows) -> None:
            bounds = upper_bounds(queries, self._lengths[query_indices], node, lookup)
            priority = (bounds / np.maximum(self._lengths[query_indices], 1)).max()
            heapq.heappush(
                frontier, (-priority, next(tiebreaker), node, query_indices, bounds)
            )

        enqueue(tree, np.arange(self._queries.size), self._queries)
        while frontier:
            *_, node, query_indices, bounds = heapq.heappop(frontier)
            query_indices = query_indices[
                bounds >= np.maximum(self._scores[query_indices, -1], 1)
            ]
            if not len(query_indices):
                continue
            queries = self._queries.take(query_indices)
            for child in node.halves:
                enqueue(child, query_indices, queries)
            if not node.halves:
                self._keep_best(
                    query_indices,
                    _inner_products(
                        queries, _map_query_columns(queries, node, lookup), node
                    ),
                    node.ids,
                )

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, vector id and score of each result, ordered by query and then descending score."""
        query_indices, ranks = np.nonzero(self._scores)
        return (
            query_indices,
            self._ids[query_indices, ranks],
            self._scores[query_indices, ranks],
        )

    def _keep_best(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        self.scored += scores.size
        meets_threshold = scores.max(axis=1) >= np.maximum(
            self._scores[query_indices, -1], 1
        )
        query_indices = query_indices[meets_threshold]
        scores = scores[meets_threshold]
        ids = np.hstack([self._ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self._scores[query_indices], scores])
        top_indices = np.lexsort((ids, -scores))[:, : self._scores.shape[1]]
        self._scores[query_indices] = np.take_along_axis(scores, top_indices, 1)
        self._ids[query_indices] = np.take_along_axis(ids, top_indices, 1)


def upper_bounds(
    queries: SparseRows, norms: np.ndarray, node: Ball, lookup: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each query's score against any vector in the node.

    `norms` holds the queries' Euclidean norms. `lookup` is a scratch array with a -1 for every column.
    """
    local_columns = _map_query_columns(queries, node, lookup)
    centroid_scores = queries.sums(
        np.append(node.centroid, 0)[local_columns] * queries.values
    )
    axis_margins = queries.sums(
        np.append(node.axis_radii, 0)[local_columns] * queries.values
    )
    return _add_rounding_margin(
        centroid_scores + np.minimum(norms * node.radius, axis_margins), len(lookup)
    )


def split_into_batches(rows: SparseRows, entries_per_batch: int) -> list[np.ndarray]:
    """Split row indices into contiguous batches of about `entries_per_batch` entries, with at least one row each."""
    split_points = np.flatnonzero(np.diff(rows.bounds[:-1] // entries_per_batch)) + 1
    return np.split(np.arange(rows.size), split_points)


def _add_rounding_margin(sums: np.ndarray, max_terms: int) -> np.ndarray:
    """Pad sums of at most `max_terms` non-negative doubles by several times their worst-case rounding error."""
    return sums * (1 + 4 * (max_terms + 8) * _EPSILON)


def _map_query_columns(
    queries: SparseRows, node: Ball, lookup: np.ndarray
) -> np.ndarray:
    """Map each query entry's column to its index in `node.columns`, or -1. `lookup` is all -1 on entry and exit."""
    lookup[node.columns] = np.arange(len(node.columns))
    local_columns = lookup[queries.columns]
    lookup[node.columns] = -1
    return local_columns


def _inner_products(
    queries: SparseRows, local_columns: np.ndarray, leaf: Ball
) -> np.ndarray:
    """Return the matrix of integer inner products, with one row per query and one column per vector in the leaf."""
    vectors = leaf.members
    dense_matrix = np.zeros((len(leaf.columns) + 1, vectors.size), np.int64)
    dense_matrix[
        vectors.columns, np.repeat(np.arange(vectors.size), np.diff(vectors.bounds))
    ] = vectors.values
    return queries.sums(dense_matrix[local_columns] * queries.values[:, None])
