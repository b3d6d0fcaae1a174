"""Merkle trees as tables of aligned blocks, with built-in functions only.

A block is a subtree of a few levels, and keeps each level as one string of hex digests. A parent is then the hash of a
fixed-width substring, and a node's siblings are the substrings on either side of it. The blocks' roots are the nodes of
the next tier of blocks, and so on until each tree has a single one. No task ever holds more of a tree than a block.

Nodes are rows of `tree` (a non-null key), `position` (from 0), `n_nodes` (of that tree on that level) and `digest`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST_CHARS = 64

# From the lowest level up, the siblings to the left and to the right of a node's ancestor.
PROOF_TYPE = "array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class TreeShape:
    """Every `arity` consecutive nodes have a parent. A block has `block_levels` levels, which changes no digest."""

    arity: int = 16
    block_levels: int = 2

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "A parent needs room for two children, and a block needs a level"
            )

    @property
    def block_nodes(self) -> int:
        """How many nodes the lowest level of a full block has."""
        return self.arity**self.block_levels

    def tiers(self, n_nodes: int) -> int:
        """How many tiers of blocks reduce `n_nodes` to one."""
        return (
            1
            if n_nodes <= self.block_nodes
            else 1 + self.tiers(-(-n_nodes // self.block_nodes))
        )


def build_blocks(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """One row of `tree`, `block`, `n_nodes`, `levels` and `digest`, the block's root, per aligned block of nodes.

    A run is hashed, even a run of one, as long as its tree has several nodes on that level.
    """
    run_chars = shape.arity * DIGEST_CHARS
    in_order = F.sort_array(F.collect_list(F.struct("position", "digest")))["digest"]
    blocks = nodes.groupBy("tree", _block_index(shape), "n_nodes").agg(
        F.array_join(in_order, "").alias("level0")
    )
    for height in range(shape.block_levels):
        level = F.col(f"level{height}")
        starts = F.sequence(F.lit(1), F.octet_length(level), F.lit(run_chars))
        parents = F.array_join(
            F.transform(
                starts, lambda at: F.sha2(F.substring(level, at, run_chars), 256)
            ),
            "",
        )
        blocks = blocks.withColumn(
            f"level{height + 1}",
            F.when(_has_parents(height, shape), parents).otherwise(level),
        )
    levels = F.array([f"level{height}" for height in range(shape.block_levels)]).alias(
        "levels"
    )
    return blocks.select(
        "tree",
        "block",
        "n_nodes",
        levels,
        F.col(f"level{shape.block_levels}").alias("digest"),
    )


def is_root_block(shape: TreeShape) -> Column:
    """Whether a block is the only one of its tree in its tier, so that its digest is the tree's root."""
    return F.col("n_nodes") <= shape.block_nodes


def build_next_tier(blocks: DataFrame, shape: TreeShape, *carried: Column) -> DataFrame:
    """The roots of the blocks that are no crowns, as the nodes of the next tier."""
    n_blocks = F.expr(f"(n_nodes - 1) div {shape.block_nodes} + 1").alias("n_nodes")
    return blocks.filter(~is_root_block(shape)).select(
        "tree", F.col("block").alias("position"), n_blocks, "digest", *carried
    )


def with_proofs(
    nodes: DataFrame, tiers: Sequence[DataFrame], crowns: DataFrame, shape: TreeShape
) -> DataFrame:
    """Add to rows that have a `tree` and a `position` in the lowest of `tiers` their `proof`, of `PROOF_TYPE`.

    `crowns` gives for each `tree` the `proof` that goes on from its root, and any further columns to hand down. Proofs
    are extended from the top, once per block, so that a node's own is made last and is never shuffled.
    """
    blocks, *higher = tiers
    proven = blocks.filter(is_root_block(shape)).join(crowns, "tree")
    if higher:
        inner = build_next_tier(blocks, shape, F.struct("*").alias("below")).drop(
            "n_nodes", "digest"
        )
        inner = with_proofs(inner, higher, crowns, shape)
        proven = proven.unionByName(
            inner.select("below.*", *crowns.drop("tree").columns)
        )

    heights = range(shape.block_levels)
    steps = F.array([_siblings(height, shape) for height in heights])
    own_steps = F.slice(
        steps, 1, sum(_has_parents(height, shape).cast("int") for height in heights)
    )
    joined = nodes.select("*", _block_index(shape)).join(
        proven.drop("digest"), ["tree", "block"]
    )
    return joined.withColumn("proof", F.concat(own_steps, "proof")).drop(
        "block", "n_nodes", "levels"
    )


def compute_root_from_proof(digest: Column | str, proof: Column | str) -> Column:
    """The root that a node's digest and its proof lead to. Null if either is."""
    return F.aggregate(
        proof,
        digest,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def _block_index(shape: TreeShape) -> Column:
    return F.expr(f"position div {shape.block_nodes}").alias("block")


def _has_parents(height: int, shape: TreeShape) -> Column:
    return F.col("n_nodes") > shape.arity**height


def _siblings(height: int, shape: TreeShape) -> Column:
    """The substrings that flank a node's ancestor within its run, on one level of its block."""
    level = F.col("levels")[height]
    at = F.expr(f"int(position % {shape.block_nodes} div {shape.arity**height})")
    before = at % shape.arity
    return F.struct(
        F.substring(
            level, (at - before) * DIGEST_CHARS + 1, before * DIGEST_CHARS
        ).alias("left"),
        F.substring(
            level,
            (at + 1) * DIGEST_CHARS + 1,
            (shape.arity - 1 - before) * DIGEST_CHARS,
        ).alias("right"),
    )
