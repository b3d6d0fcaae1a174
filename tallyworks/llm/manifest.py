"""Merkle manifests for datasets: an overall root, a subroot per source, and an inclusion proof per row.

Each source's rows, sorted by `doc_id`, are the leaves of a tree whose root is the `subroot`. The subroots, sorted by
source with nulls first, are the leaves of the top-level tree that produces the `root`. Texts are hashed map-side and
never shuffled, and a source of any size is distributed across tasks (see `merkle_blocks`).

A manifest is a folder of Parquet tables. The `summary` table is written last and serves as the completion marker.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.text import quoted
from tallyworks.llm.merkle_blocks import (
    PROOF_TYPE,
    TreeShape,
    build_blocks,
    compute_root_from_proof,
    is_root_block,
    build_next_tier,
    with_proofs,
)
from tallyworks.operators.ordering import with_row_numbers
from tallyworks.operators.skew import join_lookup
from tallyworks.sources import files
from tallyworks.workspace import new_run_folder, scratch_folder, materialize_parquet

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the hex SHA-256 of a row's fields, each encoded as `<UTF-8 byte length>:<text>`, or `-` if null."""
    texts = [F.col(quoted(name)).cast("string") for name in fields]
    encoded = [
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    ]
    return F.sha2(F.concat(*encoded), 256)


@dataclass(frozen=True)
class Manifest:
    """A manifest stored in `folder`. `root` is None if the manifest is empty."""

    spark: SparkSession
    folder: str
    root: str | None
    fields: tuple[str, ...]
    shape: TreeShape
    n_rows: int
    n_sources: int
    largest_source: int

    def entries(self) -> DataFrame:
        """Return each row's `doc_id`, `source`, zero-based `position` within the source, and `leaf` digest."""
        return _read(self.spark, self.folder, "entries").select(
            "doc_id", "source", "position", "leaf"
        )

    def sources(self) -> DataFrame:
        """Return each `source` with its zero-based `position` and `subroot`.

        Comparing these rows shows exactly which sources differ between two manifests.
        """
        return _read(self.spark, self.folder, "sources").select(
            "source", "position", "subroot"
        )

    def proofs(self, entries: DataFrame | None = None) -> DataFrame:
        """Add `subroot`, `root` and `proof` to the given subset of `entries()`, or to all entries by default.

        `proof` is the inclusion proof expected by `compute_root_from_proof`.
        """
        root_proof = _read(self.spark, self.folder, "summary").select(
            "tree", F.array().cast(PROOF_TYPE).alias("proof")
        )
        sources = _read(self.spark, self.folder, "sources").drop("n_nodes")
        sources = with_proofs(
            sources, self._tiers("sources", self.n_sources), root_proof, self.shape
        )

        rows = (self.entries() if entries is None else entries).select(
            "*", _source_tree_key()
        )
        subroot_proofs = sources.select(_source_tree_key(), "subroot", "proof")
        rows = with_proofs(
            rows,
            self._tiers("entries", self.largest_source),
            subroot_proofs,
            self.shape,
        )
        return rows.drop("tree").withColumn("root", F.lit(self.root).cast("string"))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the dataset against the manifest, returning `proofs()` plus `folded_root` and `verified`.

        `folded_root` is recomputed from an entry's proof and the leaf digest of the `docs` row with the same `doc_id`,
        and is null if that row is missing. If several rows match, an unmodified one is preferred, then the one with the
        smallest digest. Entries with a null `doc_id` match only unmodified rows. Duplicate counts are not checked.
        """
        leaves = materialize_parquet(
            docs.select("doc_id", leaf_digest(self.fields).alias("leaf")).distinct(),
            "copied-leaves",
        )
        by_id = leaves.groupBy("doc_id").agg(F.min("leaf").alias("found_leaf"))
        by_leaf = leaves.select("leaf", F.col("leaf").alias("intact_leaf")).distinct()
        entries = join_lookup(
            join_lookup(self.entries(), by_id, ["doc_id"]), by_leaf, ["leaf"]
        )
        entries = entries.withColumn(
            "found_leaf", F.coalesce("intact_leaf", "found_leaf")
        ).drop("intact_leaf")
        recomputed = self.proofs(entries).withColumn(
            "folded_root", compute_root_from_proof("found_leaf", "proof")
        )
        return recomputed.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        ).drop("found_leaf")

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the distinct `doc_id` and `leaf` of rows in `docs` that are not in the manifest (new or modified)."""
        leaves = docs.select(
            "doc_id", leaf_digest(self.fields).alias("leaf")
        ).distinct()
        return leaves.join(
            self.entries().select("leaf").distinct(), "leaf", "left_anti"
        ).select("doc_id", "leaf")

    def _tiers(self, name: str, max_nodes: int) -> list[DataFrame]:
        return [
            _read(self.spark, self.folder, f"{name}-blocks-{tier}")
            for tier in range(self.shape.tiers(max_nodes))
        ]


def build_manifest(
    docs: DataFrame,
    folder: str | None = None,
    fields: Sequence[str] = FIELDS,
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Build a manifest of `docs` and write it to a new `folder`, in shared storage by default.

    `docs` must have `doc_id`, `source` and the columns in `fields`; other columns are ignored. Any field may be null,
    and null hashes differently from an empty string. Long texts are not truncated. Every row becomes a leaf, including
    duplicates. Within a source, null ids sort first and ties on `doc_id` are broken by leaf digest. A null `source` is
    treated as its own source. Empty input produces a manifest with no entries or root.
    """
    spark = docs.sparkSession
    folder = folder or new_run_folder(spark, "manifest")
    with scratch_folder(spark, "leaves") as scratch:
        row_id = F.monotonically_increasing_id().alias("serial")
        leaves = materialize_parquet(
            docs.select("doc_id", "source", leaf_digest(fields).alias("leaf"), row_id),
            "leaves",
            scratch,
        )
        sizes = (
            leaves.groupBy("source")
            .count()
            .agg(F.sum("count"), F.count("*"), F.max("count"))
            .first()
        )
        n_rows, n_sources, max_rows = (size or 0 for size in sizes)
        entries = _assign_positions(
            leaves.select("*", _source_tree_key()),
            ["doc_id", "leaf", "serial"],
            always_slice=True,
        )
        entries = _write(entries.drop("serial", "tree"), folder, "entries")

    nodes = entries.select("*", _source_tree_key(), F.col("leaf").alias("digest"))
    subroots = _reduce_to_roots(nodes, shape, max_rows, folder, "entries")
    sources = subroots.select("tree.source", F.col("digest").alias("subroot")).select(
        "*", _top_tree_key()
    )
    sources = _write(_assign_positions(sources, ["source"]), folder, "sources")
    roots = _reduce_to_roots(
        sources.withColumnRenamed("subroot", "digest"),
        shape,
        n_sources,
        folder,
        "sources",
    )

    metadata = {
        "fields": list(fields),
        **vars(shape),
        "n_rows": n_rows,
        "n_sources": n_sources,
        "largest": max_rows,
    }
    summary = roots.agg(F.max("digest").alias("root"), _top_tree_key())
    _write(
        summary.withColumns({name: F.lit(value) for name, value in metadata.items()}),
        folder,
        "summary",
    )
    return open_manifest(spark, folder)


def open_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load the manifest that `build_manifest` wrote to `folder`."""
    summary = _read(spark, folder, "summary").first()
    shape = TreeShape(summary.arity, summary.block_levels)
    return Manifest(
        spark,
        folder,
        summary.root,
        tuple(summary.fields),
        shape,
        summary.n_rows,
        summary.n_sources,
        summary.largest,
    )


def _source_tree_key() -> Column:
    """Return the key of a source's tree. Wrapping `source` in a struct makes it a null-safe join key."""
    return F.struct("source").alias("tree")


def _top_tree_key() -> Column:
    return F.lit(0).alias("tree")


def _assign_positions(
    nodes: DataFrame, order_by: Sequence[str], always_slice: bool = False
) -> DataFrame:
    numbered = with_row_numbers(
        nodes, ["tree"], order_by, "position", "n_nodes", always_slice
    )
    return numbered.withColumn("position", F.col("position") - 1)


def _reduce_to_roots(
    nodes: DataFrame, shape: TreeShape, max_nodes: int, folder: str, name: str
) -> DataFrame:
    """Write every tier of blocks and return each `tree` with its root `digest`."""
    roots = []
    for tier in range(shape.tiers(max_nodes)):
        blocks = _write(build_blocks(nodes, shape), folder, f"{name}-blocks-{tier}")
        roots.append(blocks.filter(is_root_block(shape)).select("tree", "digest"))
        nodes = build_next_tier(blocks, shape)
    return reduce(DataFrame.union, roots)


def _write(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(
        files.escape_glob(f"{folder}/{name}")
    )


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.escape_glob(f"{folder}/{name}"))
