"""Helpers for skewed data, where a single key may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.text import quoted

ROWS_PER_TASK_SETTING = "spark.tallyworks.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the per-task row limit for a single group, which is also the broadcast threshold for narrow rows."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scanned or materialized DataFrame across all cores if it has fewer partitions than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *map(quoted, df.columns))
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def broadcast_if_small(lookup: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint to a table of fixed-width rows if its row count bound `at_most` is within the threshold."""
    return (
        F.broadcast(lookup)
        if at_most <= get_rows_per_task(lookup.sparkSession)
        else lookup
    )


def force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Force the next join to be a sort-merge join. Use when both sides grow with the input.

    Spark estimates table size from compressed files and ignores the rows added by `explode`, so it may treat millions
    of narrow rows as a small table and collect them on the driver for a broadcast.
    """
    return df.hint("merge")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that AQE can split skewed partitions, even when `lookup` is aggregated on `keys`.

    A plain join would reuse the aggregate's partitioning, which prevents skew join optimization. Null-safe equality
    forces a new shuffle on both sides; null keys still never match because they are dropped from `lookup`.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    lookup = lookup.dropna(subset=list(keys)).withColumnsRenamed(key_aliases)
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup, join_conditions, how).drop(*key_aliases.values())


def repeat_rows(
    df: DataFrame, count_col: str = "copies", at_most: int | None = None
) -> DataFrame:
    """Repeat each row by the count in `count_col`, numbering the copies in `copy_no`.

    Only rows whose count exceeds the per-task limit are shuffled. Finding them takes a second scan of `df`, which is
    skipped if `at_most`, an upper bound on the counts, is within that limit.
    """
    chunk_size = get_rows_per_task(df.sparkSession)
    count = F.col(count_col)
    start = F.col("_first_copy")
    small_df = df.filter(count.between(1, chunk_size)).withColumn(
        "_first_copy", F.lit(1)
    )
    skewed_df = df.filter(count > chunk_size).withColumn(
        "_first_copy", F.explode(F.sequence(F.lit(1), count, F.lit(chunk_size)))
    )
    chunks = (
        small_df
        if at_most is not None and at_most <= chunk_size
        else small_df.union(skewed_df.repartition(*skewed_df.columns))
    )
    numbered = chunks.withColumn(
        "copy_no", F.explode(F.sequence(start, F.least(count, start + chunk_size - 1)))
    )
    return numbered.drop(count_col, "_first_copy")
