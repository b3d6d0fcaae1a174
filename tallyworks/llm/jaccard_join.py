"""Group documents by the Jaccard similarity of their word shingles, with no false negatives.

1. Documents with identical shingle sets are linked by digest and deduplicated to the one with the smallest id.
2. Each size band is split into tiles so that similar sets always share one (see `shingle_sets.compute_blocking_keys`).
   A tile is identified by its `hub`, the smallest document id with one of its keys. Most documents are in no tile.
3. Within a tile, bitmap signatures give an upper bound on overlap; candidates are verified by sorted intersection.
4. Large tiles are split into blocks that are processed independently, then compared pairwise (see `tile_blocks`).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.batches import build_list_array, sorted_distinct, iter_text_slices
from tallyworks.llm.components import connected_components, large_star
from tallyworks.llm.expressions import anti_join
from tallyworks.llm.shingle_sets import compute_blocking_keys, build_shingle_sets, slack
from tallyworks.llm.tile_blocks import find_tile_edges
from tallyworks.operators.skew import broadcast_if_small, join_lookup
from tallyworks.workspace import scratch_folder, materialize_parquet

_MAX_COMMON_SHINGLES = 2**17
_COMMON_SLICE_THRESHOLD = 3
_COMMON_TABLE_MASK = 2**22 - 1
_MIN_WEIGHT = 4096


def find_similarity_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest connected id) for each (`doc_id`, `text`) row.

    Text is split on ASCII whitespace and A to Z are lowercased. A text with fewer than `shingle_words` words is one
    shingle. Two documents are linked when their Jaccard similarity is at least `threshold`; shingles are compared by
    64-bit hash. `block_shingles` limits how much a task keeps in memory and never affects the result.

    A text that is null or has no words has no shingles or links. Long texts are not truncated. Each input row produces
    one output row; rows with the same `doc_id` are one document with the links of all its texts. A null `doc_id` has no
    links and a null component. Other columns are ignored, and empty input produces empty output. `docs` is scanned
    three times and must be deterministic.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("node"), "text")
    with scratch_folder(docs.sparkSession, "jaccard") as folder:
        common_shingles = _find_common_shingles(texts, shingle_words, folder)
        keyed_docs = materialize_parquet(
            _compute_blocking_keys(
                texts, shingle_words, min_similarity, common_shingles
            ),
            "keyed",
            folder,
        )
        valid_docs = keyed_docs.filter("node IS NOT NULL AND n_shingles > 0")
        representatives = materialize_parquet(
            valid_docs.groupBy("digest").agg(F.min("node").alias("root")),
            "firsts",
            folder,
        )
        exact_edges = join_lookup(
            valid_docs.select("node", "digest"), representatives, ["digest"]
        ).select("node", "root")

        members = materialize_parquet(
            _assign_tile_members(valid_docs, representatives, folder), "members", folder
        )
        shingle_sets = materialize_parquet(
            _build_member_shingle_sets(
                texts, members, shingle_words, min_similarity, folder
            ),
            "sets",
            folder,
        )
        near_edges = materialize_parquet(
            find_tile_edges(
                members, shingle_sets, min_similarity, block_shingles, folder
            ),
            "near",
            folder,
        )
        components = connected_components(exact_edges.unionByName(near_edges), folder)
        groups = keyed_docs.join(components, "node", "left").select(
            F.col("node").alias("doc_id"),
            "n_shingles",
            F.coalesce("root", "node").alias("component_id"),
        )
        return materialize_parquet(groups, "similarity-groups")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each group from `find_similarity_groups`, with all its columns.

    Retained rows are deduplicated on (`doc_id`, `text`). Rows with a null `doc_id` are always kept.
    """
    groups = find_similarity_groups(docs, shingle_words, threshold)
    is_representative = F.col("doc_id") == F.col("component_id")
    join_keys = {"doc_id": docs["doc_id"].cast("bigint")}
    duplicate_ids = materialize_parquet(
        groups.filter(is_representative)
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id"),
        "repeated",
    )
    unique_docs = anti_join(
        docs,
        groups.filter(~is_representative).select("doc_id").union(duplicate_ids),
        join_keys,
    )
    if not (count := duplicate_ids.count()):
        return unique_docs
    duplicate_docs = docs.join(
        broadcast_if_small(duplicate_ids, count),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_semi",
    )
    return unique_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))


def _find_common_shingles(
    texts: DataFrame, shingle_words: int, folder: str
) -> np.ndarray:
    """Find up to `_MAX_COMMON_SHINGLES` shingles with high document frequency. They affect tiling, never the result."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text_slice in iter_text_slices(batch["text"]):
                shingles, doc_freqs = np.unique(
                    np.concatenate(build_shingle_sets(text_slice, shingle_words)),
                    return_counts=True,
                )
                is_common = doc_freqs >= _COMMON_SLICE_THRESHOLD
                yield pa.record_batch(
                    {
                        "shingle": shingles[is_common].view(np.int64),
                        "holders": doc_freqs[is_common],
                    }
                )

    counts = texts.select("text").mapInArrow(
        count_shingles, "shingle bigint, holders bigint"
    )
    counts = materialize_parquet(
        counts.groupBy("shingle").agg(F.sum("holders").alias("holders")),
        "common",
        folder,
    )
    total = counts.agg(F.sum("holders")).first()[0] or 0
    common_shingles = counts.filter(
        F.col("holders") > total // _MAX_COMMON_SHINGLES
    ).select("shingle")
    return (
        common_shingles.toArrow()["shingle"].to_numpy() & _COMMON_TABLE_MASK
    ).astype(np.int32)


def _compute_blocking_keys(
    texts: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    common_shingles: np.ndarray,
) -> DataFrame:
    """Compute each row's shingle count, digest and blocking keys.

    Within a slice of texts, only the smallest node with a given key emits it; the others list that node in `leaders`.
    As a result, even a hot key shared by a third of all documents is shuffled only once per slice.
    """

    def compute_batch_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_common = np.zeros(_COMMON_TABLE_MASK + 1, bool)
        is_common[common_shingles] = True
        for batch in batches:
            for rows, text_slice in iter_text_slices(batch["text"]):
                nodes, shingle_sets = batch["node"][rows], build_shingle_sets(
                    text_slice, shingle_words
                )
                keys = [
                    (
                        compute_blocking_keys(
                            shingles,
                            is_common[shingles & _COMMON_TABLE_MASK],
                            threshold,
                        )
                        if has_id
                        else shingles[:0]
                    )
                    for shingles, has_id in zip(
                        shingle_sets, nodes.is_valid().to_pylist()
                    )
                ]
                yield pa.record_batch(
                    {
                        "node": nodes,
                        "n_shingles": [len(shingles) for shingles in shingle_sets],
                        "digest": [
                            xxhash.xxh3_128_digest(shingles)
                            for shingles in shingle_sets
                        ],
                        **_assign_key_leaders(nodes.fill_null(0).to_numpy(), keys),
                    }
                )

    schema = "node bigint, n_shingles bigint, digest binary, keys array<bigint>, leaders array<bigint>"
    return texts.mapInArrow(compute_batch_keys, schema)


def _assign_key_leaders(
    nodes: np.ndarray, keys_by_row: list[np.ndarray]
) -> dict[str, pa.Array]:
    n_rows = len(nodes)
    keys = np.concatenate(keys_by_row).view(np.int64)
    rows = np.repeat(np.arange(n_rows), [len(row_keys) for row_keys in keys_by_row])
    node_ids, ranks = np.unique(nodes, return_inverse=True)
    key_codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    min_ranks = np.full(len(keys), n_rows)
    np.minimum.at(min_ranks, key_codes, ranks[rows])
    leader_ranks = min_ranks[key_codes]
    is_leader = leader_ranks == ranks[rows]
    follower_rows, leader_indices = np.divmod(
        sorted_distinct((rows * n_rows + leader_ranks)[~is_leader]), n_rows
    )
    return {
        "keys": build_list_array(keys[is_leader], rows[is_leader], n_rows),
        "leaders": build_list_array(node_ids[leader_indices], follower_rows, n_rows),
    }


def _assign_tile_members(
    keyed_docs: DataFrame, representatives: DataFrame, folder: str
) -> DataFrame:
    """Return a (`hub`, `node`) row for each tile member other than the hub.

    A follower is assigned to all of its leader's tiles. A tile whose hub belongs to another tile is merged into it, so
    a group of near duplicates that shares many keys is shuffled roughly once. The hub is reassigned along with its
    members because it has not been compared with them yet.
    """
    node_keys = keyed_docs.select("node", F.explode("keys").alias("key"))
    leader_tiles = node_keys.select(
        F.min("node").over(Window.partitionBy("key")).alias("hub"), "node"
    )
    leader_tiles = materialize_parquet(
        leader_tiles.filter("hub != node").distinct(), "led", folder
    )
    followers = keyed_docs.select(F.explode("leaders").alias("leader"), "node")
    follower_tiles = followers.join(
        leader_tiles.toDF("hub", "leader"), "leader"
    ).select("hub", "node")
    members = leader_tiles.union(followers).union(follower_tiles)
    members = members.join(
        representatives.select(F.col("root").alias("node")), "node", "left_semi"
    )
    edges = materialize_parquet(
        members.select("node", F.col("hub").alias("root")).distinct(), "seated", folder
    )
    hubs = edges.select(F.col("root").alias("node")).distinct()
    reassigned_hubs = (
        edges.groupBy("node")
        .agg(F.min("root").alias("root"))
        .join(hubs, "node", "left_semi")
    )
    return (
        large_star(edges)
        .union(reassigned_hubs)
        .select(F.col("root").alias("hub"), "node")
        .distinct()
    )


def _build_member_shingle_sets(
    texts: DataFrame,
    members: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    folder: str,
) -> DataFrame:
    """Return `shingles`, `slack` and the block-sizing `weight` for every document that belongs to a tile."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_slice in iter_text_slices(batch["text"]):
                shingle_sets = build_shingle_sets(text_slice, shingle_words)
                yield pa.record_batch(
                    {
                        "node": batch["node"][rows],
                        "weight": [
                            max(len(shingles), _MIN_WEIGHT) for shingles in shingle_sets
                        ],
                        "slack": [
                            slack(len(shingles), threshold) for shingles in shingle_sets
                        ],
                        "shingles": [shingles.tobytes() for shingles in shingle_sets],
                    }
                )

    member_ids = materialize_parquet(
        members.select(F.explode(F.array("hub", "node")).alias("node")).distinct(),
        "wanted",
        folder,
    )
    member_texts = texts.join(
        broadcast_if_small(member_ids, member_ids.count()), "node", "left_semi"
    ).distinct()
    return member_texts.mapInArrow(
        shingle_batches, "node bigint, weight bigint, slack bigint, shingles binary"
    )
