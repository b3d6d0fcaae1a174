"""Compare the shingle sets within each tile in blocks of bounded size, regardless of the size of the tile.

Each block is first processed independently, together with the tile's hub. This resolves small tiles and connects most
of a large cluster of near-duplicates. Three lossless optimizations avoid quadratic comparison across the blocks of a
large tile:

- Members of the tile's largest component are not compared with each other.
- Each set is reduced to its remainder: shingles unique to it are only counted, and shingles common to most members
  are recorded only where they are missing. A templated page has a very small remainder.
- Remainders are assigned to blocks by slack, and a block pair is pruned unless its upper bounds allow a match.

A full set is therefore shuffled a fixed number of times per tile. Only remainders are replicated across block pairs.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import (
    bounds_to_segment_ids,
    iter_text_slices,
    get_utf8_buffers,
)
from tallyworks.llm.components import connected_components
from tallyworks.llm.expressions import one_based_range
from tallyworks.llm.shingle_sets import (
    slack_cost,
    merge_similar_groups,
    remainder,
    slack,
)
from tallyworks.operators.ordering import with_running_sums
from tallyworks.operators.skew import join_lookup
from tallyworks.workspace import materialize_parquet

_BLOCK_PAIR_KEYS = ["hub", "left", "right"]
_MIN_REMAINDER_WEIGHT = 256


def find_tile_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    block_weight: int,
    folder: str,
) -> DataFrame:
    """Return (`node`, `root`) edges that connect all similar sets within each tile.

    `members` has the `hub` and `node` of every non-hub member. `shingle_sets` has each node's `weight`, `slack` and
    `shingles`.
    """
    node_weights = shingle_sets.groupBy("node").agg(F.sum("weight").alias("weight"))
    n_blocks = F.ceil(F.sum("weight") / block_weight).cast("int").alias("blocks")
    tiles = materialize_parquet(
        members.join(node_weights, "node").groupBy("hub").agg(n_blocks), "tiles", folder
    )
    block_id = (F.pmod(F.xxhash64("node"), F.col("blocks")) + 1).cast("int")
    member_blocks = members.join(tiles, "hub").select(
        "hub", "node", block_id.alias("left")
    )
    hub_blocks = tiles.select(
        "hub", F.col("hub").alias("node"), F.explode(one_based_range(F.col("blocks")))
    )
    assignments = member_blocks.union(hub_blocks).withColumns(
        {"right": F.col("left"), "is_probe": F.lit(True), "group": F.col("node")}
    )
    edges = _compare(
        shingle_sets.join(assignments.hint("shuffle_hash"), "node"), threshold
    )

    large_tiles = tiles.filter("blocks > 1").select("hub")
    if large_tiles.isEmpty():
        return edges
    edges = connected_components(edges, folder)
    tile_members = (
        members.join(large_tiles, "hub")
        .unionByName(large_tiles.withColumn("node", F.col("hub")))
        .join(edges, "node", "left")
    )
    tile_members = materialize_parquet(
        tile_members.select("hub", "node", F.coalesce("root", "node").alias("group")),
        "crowd",
        folder,
    )
    tile_members = materialize_parquet(
        _filter_unresolved_tiles(tile_members), "unsettled", folder
    )
    if tile_members.isEmpty():
        return edges
    member_sets = shingle_sets.join(
        tile_members.hint("shuffle_hash"), "node"
    ).withColumn("member", F.xxhash64("node", "shingles"))
    remainders = materialize_parquet(
        _compute_remainders(
            materialize_parquet(member_sets, "crowd-sets", folder), threshold, folder
        ),
        "remainders",
        folder,
    )
    return edges.unionByName(
        _compare(_replicate_to_block_pairs(remainders, block_weight, folder), threshold)
    )


def _filter_unresolved_tiles(tile_members: DataFrame) -> DataFrame:
    """Keep the members of tiles with multiple groups, adding `n_members` and `is_main` (in the largest group)."""
    group_sizes_by_tile = tile_members.groupBy("hub", "group").count().groupBy("hub")
    tiles = group_sizes_by_tile.agg(
        F.sum("count").alias("n_members"),
        F.max(F.struct("count", "group")).alias("main"),
    )
    unresolved = join_lookup(
        tile_members, tiles.filter("main.count < n_members"), ["hub"], "inner"
    )
    return unresolved.withColumn("is_main", F.col("group") == F.col("main.group")).drop(
        "main"
    )


def _compute_remainders(
    seated: DataFrame, threshold: Fraction, folder: str
) -> DataFrame:
    """Return each member's remainder (`shingles`), its remaining `slack`, and the remainder's slack cost (`bulk`)."""
    counts = _count_shingle_frequencies(seated).filter(
        "holders = 1 OR 2 * holders > n_members"
    )
    counts = materialize_parquet(counts, "holders", folder)
    shingle_list = F.collect_list("shingle")
    unique_shingles = (
        counts.filter("holders = 1")
        .groupBy("hub", "member")
        .agg(shingle_list.alias("own"))
    )
    common_shingles = (
        counts.filter("holders > 1").groupBy("hub").agg(shingle_list.alias("usual"))
    )
    passthrough_cols = ["hub", "member", "group", "is_main"]

    def to_hash_array(values: pa.ListScalar) -> np.ndarray:
        return (
            values.values.to_numpy().view(np.uint64)
            if values.is_valid
            else np.zeros(0, np.uint64)
        )

    def reduce_to_remainders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            shingle_sets = [
                np.frombuffer(buffer, np.uint64)
                for buffer in batch["shingles"].to_pylist()
            ]
            unique_hashes = [*map(to_hash_array, batch["own"])]
            remainders = [
                *map(
                    remainder,
                    shingle_sets,
                    unique_hashes,
                    map(to_hash_array, batch["usual"]),
                )
            ]
            remainder_cols = {
                "shingles": [hashes.tobytes() for hashes in remainders],
                "slack": [
                    slack(len(hashes), threshold, len(unique))
                    for hashes, unique in zip(shingle_sets, unique_hashes)
                ],
                "bulk": [slack_cost(len(hashes), threshold) for hashes in remainders],
            }
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_cols} | remainder_cols
            )

    enriched = join_lookup(
        seated.join(unique_shingles, ["hub", "member"], "left"),
        common_shingles,
        ["hub"],
    )
    schema = "hub bigint, member bigint, group bigint, is_main boolean, shingles binary, slack bigint, bulk bigint"
    return enriched.select(*passthrough_cols, "shingles", "own", "usual").mapInArrow(
        reduce_to_remainders, schema
    )


def _count_shingle_frequencies(seated: DataFrame) -> DataFrame:
    """Return, per tile and `shingle`, the number of members containing it (`holders`) and one such `member`.

    Counts are pre-aggregated within each batch slice before the shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            data, offsets = get_utf8_buffers(batch["shingles"])
            exploded = batch.drop_columns("shingles").take(
                bounds_to_segment_ids(offsets // 8)
            )
            exploded = pa.table(
                exploded.append_column(
                    "shingle", pa.array(np.frombuffer(data.tobytes(), np.int64))
                )
            )
            grouped = exploded.group_by(
                ["hub", "n_members", "shingle"], use_threads=False
            )
            yield from grouped.aggregate(
                [("member", "count"), ("member", "min")]
            ).to_batches()

    schema = "hub bigint, n_members bigint, shingle bigint, member_count bigint, member_min bigint"
    partial_counts = seated.select("hub", "n_members", "member", "shingles").mapInArrow(
        count_partition, schema
    )
    aggregations = F.sum("member_count").alias("holders"), F.min("member_min").alias(
        "member"
    )
    return partial_counts.groupBy("hub", "n_members", "shingle").agg(*aggregations)


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice, _ in iter_text_slices(batch["shingles"])
    )


def _replicate_to_block_pairs(
    remainders: DataFrame, block_weight: int, folder: str
) -> DataFrame:
    """Assign remainders to blocks and replicate each one to every block pair in which it could match."""
    slack_col = F.col("slack")
    cost_col = F.col("bulk")
    members = remainders.withColumn(
        "reach", _bounds_struct(slack_col, slack_col - cost_col, slack_col + cost_col)
    )
    max_bounds = _bounds_struct(
        *[F.max(f"reach.{name}") for name in ("slack", "low", "high")]
    ).alias("best")
    members = join_lookup(
        members, members.groupBy("hub").agg(max_bounds), ["hub"]
    ).filter(_is_candidate_pair("reach", "best"))

    weight = F.greatest(
        (F.length("shingles") / 8).cast("bigint"), F.lit(_MIN_REMAINDER_WEIGHT)
    )
    members = materialize_parquet(members.drop("best"), "hopeful", folder)
    members = with_running_sums(
        members, ["hub", "is_main"], [-slack_col, "member"], {"so_far": weight}
    )
    block_id = F.expr(f"(so_far - 1) div {block_weight} * 2 + int(is_main)")
    members = materialize_parquet(
        members.withColumn("block", block_id), "blocked", folder
    )

    blocks = materialize_parquet(
        members.groupBy("hub", "block", "is_main").agg(max_bounds), "blocks", folder
    )
    block_pairs = (
        blocks.filter("NOT is_main").alias("one").join(blocks.alias("other"), "hub")
    )
    symmetric_pairs_expr = "stack(2, one.block, other.block, other.best, other.block, one.block, one.best) (block, partner, best)"
    candidate_pairs = (
        block_pairs.filter(_is_candidate_pair("one.best", "other.best"))
        .selectExpr("hub", symmetric_pairs_expr)
        .distinct()
    )
    return (
        members.join(candidate_pairs, ["hub", "block"])
        .filter(_is_candidate_pair("reach", "best"))
        .withColumns(
            {
                "left": F.least("block", "partner"),
                "right": F.greatest("block", "partner"),
            }
        )
        .withColumn("is_probe", F.col("block") <= F.col("partner"))
    )


def _bounds_struct(slack_col: Column, low: Column, high: Column) -> Column:
    return F.struct(slack_col.alias("slack"), low.alias("low"), high.alias("high"))


def _is_candidate_pair(left_col: str, right_col: str) -> Column:
    """Check that two remainders' combined slack covers their difference in `bulk`, a lower bound on their distance."""
    field_pairs = [("slack", "slack"), ("low", "high"), ("high", "low")]
    return (
        F.least(
            *[
                F.col(f"{left_col}.{left_field}") + F.col(f"{right_col}.{right_field}")
                for left_field, right_field in field_pairs
            ]
        )
        >= 0
    )


def _compare(seated: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare the sets in each (`left`, `right`) block pair of a tile and return (`node`, `root`) edges."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        edges = []
        for _, pair_rows in groupby(
            rows, lambda row: [row[name] for name in _BLOCK_PAIR_KEYS]
        ):
            pair_rows = sorted(
                pair_rows, key=lambda row: (not row["is_probe"], row["group"])
            )
            shingles = [np.frombuffer(row["shingles"], np.uint64) for row in pair_rows]
            slacks, groups, is_probe = np.array(
                [(row["slack"], row["group"], row["is_probe"]) for row in pair_rows]
            ).T
            edges.extend(
                merge_similar_groups(
                    shingles, slacks, groups, is_probe.sum(), threshold
                )
            )
        nodes, roots = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"node": nodes, "root": roots})

    seated = seated.select(*_BLOCK_PAIR_KEYS, "is_probe", "group", "slack", "shingles")
    return (
        seated.repartition(*_BLOCK_PAIR_KEYS)
        .sortWithinPartitions(*_BLOCK_PAIR_KEYS)
        .mapInArrow(compare_partition, "node bigint, root bigint")
    )
