"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.skew import join_lookup
from tallyworks.workspace import materialize_parquet


def connected_components(
    input_edges: DataFrame, checkpoint_dir: str | None = None
) -> DataFrame:
    """Map each node to the smallest ID in its component, given edges between non-null `node` and `root` IDs.

    The smallest ID itself has no output row. The iteration count is roughly logarithmic in component size. Neighbours
    are only aggregated and joined, never collected into a list, so arbitrarily skewed node degrees are supported. Each
    iteration is materialized in `checkpoint_dir`, which defaults to the shared directory.
    """
    oriented = input_edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = materialize_parquet(
        oriented.filter("node != root").distinct(), "links", checkpoint_dir
    )
    while not _is_star_forest(edges):
        edges = materialize_parquet(large_star(edges), "links", checkpoint_dir)
        edges = materialize_parquet(_small_star(edges), "links", checkpoint_dir)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    node_flags = endpoints.groupBy("id").agg(
        (F.bool_or("has_root") & (F.count("*") > 1)).alias("is_tangled")
    )
    return node_flags.filter("is_tangled").count() == 0


def large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour. Requires `node` > `root` on every edge."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return join_lookup(edges, min_neighbours, ["root"]).select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        join_lookup(edges, min_neighbours, ["node"])
        .select(source.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )
