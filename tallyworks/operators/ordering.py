"""Ranking and running sums that stay distributed when group sizes are skewed.

Sort order is ascending, with nulls first. Negate a numeric column to sort it in descending order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.text import quoted
from tallyworks.operators.skew import get_rows_per_task
from tallyworks.workspace import materialize

_SLICES_PER_PARTITION = 4
_MONOTONIC_ID_ROW_BITS = 33


def explode_numbered(
    df: DataFrame, array_col: str, position_col: str, element_col: str
) -> DataFrame:
    """Explode `array_col` into `element_col` and a 1-based `position_col`, dropping the array.

    Uses an outer explode because Spark adds a size filter to an inner one, which evaluates an expensive array twice.
    """
    exploded = df.select(
        "*", F.posexplode_outer(array_col).alias(position_col, element_col)
    ).drop(array_col)
    return exploded.filter(F.isnotnull(position_col)).withColumn(
        position_col, F.col(position_col) + 1
    )


def top_k(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based rank in `rank_col`.

    No task receives more than `k` rows of a group per partition. For small `k`, Spark applies the limit to each input
    partition before the shuffle. For large `k` it does not, so groups are first salted by hash and limited per salt.
    """

    def limit_per_group(input_df: DataFrame, *keys: Column | str) -> DataFrame:
        ranked = input_df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        return ranked.filter(F.col(rank_col) <= k)

    get_conf = df.sparkSession.conf.get
    if k > int(get_conf("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(
            F.xxhash64(*map(quoted, df.columns)),
            F.lit(int(get_conf("spark.sql.shuffle.partitions"))),
        )
        df = limit_per_group(df, *group_by, salt)
    return limit_per_group(df, *group_by)


def with_row_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    row_number_col: str,
    size: str | None = None,
    always_slice: bool = False,
) -> DataFrame:
    """Add 1-based row numbers per group and an optional group `size` column. `order_by` must have no ties."""
    totals = {size: F.lit(1)} if size else None
    return with_running_sums(
        df,
        group_by,
        order_by,
        {row_number_col: F.lit(1)},
        totals,
        always_slice=always_slice,
    )


def with_running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    running: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
    max_rows: int | None = None,
    always_slice: bool = False,
) -> DataFrame:
    """Add `running` sums through the current row, including ties, and `totals` over the whole group.

    Uses a plain window if every group fits in a task. Otherwise, large groups are range-partitioned into slices: each
    slice is windowed independently and then offset by the sums of the preceding slices. Tied rows share a slice, so
    pre-aggregate if there can be many ties. The summed values must not be null. `df` is read more than once, so it
    must be deterministic, and should be materialized if expensive. `max_rows` is a known upper bound on its row count;
    if that fits in a task, the group size check is skipped. `always_slice` distributes groups evenly even when each
    would fit in a single task.
    """
    totals = totals or {}
    threshold = 0 if always_slice else get_rows_per_task(df.sparkSession)
    max_group_size = row_count = max_rows
    if max_rows is None or max_rows > threshold:
        max_group_size, row_count = (
            df.groupBy(*group_by).count().agg(F.max("count"), F.sum("count")).first()
        )
    if (max_group_size or 0) <= threshold:
        return _with_window_sums(df, group_by, order_by, running, totals)

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = _assign_slices(
        df, group_by, order_by, row_count, _SLICES_PER_PARTITION * num_partitions
    )
    local_sums = _with_window_sums(
        sliced, [*group_by, "_slice"], order_by, running, totals
    )
    offsets = _compute_slice_offsets(sliced, running, totals)
    return (
        local_sums.join(F.broadcast(offsets), ["_group", "_slice"], "left")
        .withColumns(
            {
                name: F.col(name) + F.coalesce(f"_other_{name}", F.lit(0))
                for name in [*running, *totals]
            }
        )
        .select(*map(quoted, df.columns), *running, *totals)
    )


def _with_window_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    running: Mapping[str, Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    running_window = Window.partitionBy(*group_by).orderBy(*order_by)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *[
            F.sum(value).over(running_window).alias(name)
            for name, value in running.items()
        ],
        *[
            F.sum(value).over(group_window).alias(name)
            for name, value in totals.items()
        ],
    )


def _assign_slices(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    row_count: int,
    num_slices: int,
) -> DataFrame:
    """Add `_slice`, the number of its group's range boundaries at or before a row, and `_is_cut`, true if any exist.

    About `num_slices` rows are sampled by hash as boundaries, so groups get them in proportion to their size and task
    retries select the same ones. Capping their number bounds the broadcast size and does not affect the result.
    """
    keyed = df.withColumns(
        {"_group": F.struct(*group_by), "_order": F.struct(*order_by)}
    )
    sample_hash = F.xxhash64("_group", "_order")
    search_steps = (2 * num_slices).bit_length()
    boundaries = (
        keyed.select("_group", "_order")
        .filter(F.pmod(sample_hash, max(1, row_count // num_slices)) == 0)
        .orderBy(sample_hash, "_group", "_order")
        .limit(2**search_steps - 1)
        .groupBy("_group")
        .agg(F.sort_array(F.collect_list("_order")).alias("_cuts"))
    )
    sliced = keyed.join(F.broadcast(boundaries), "_group", "left")
    sliced = sliced.withColumns({"_is_cut": F.isnotnull("_cuts"), "_slice": F.lit(0)})
    for step in reversed(range(search_steps)):
        candidate_slice = F.col("_slice") + 2**step
        reached_boundary = F.get("_cuts", candidate_slice - 1) <= F.col("_order")
        sliced = sliced.withColumn(
            "_slice",
            F.when(reached_boundary, candidate_slice).otherwise(F.col("_slice")),
        )
    # The generator acts as an optimization barrier. Without it, the optimizer traces filters and join keys back through
    # the projections, and the expressions triple in size with each step of the binary search.
    return sliced.withColumn("_slice", F.explode(F.array("_slice"))).drop(
        "_cuts", "_order"
    )


def _compute_slice_offsets(
    sliced: DataFrame, running: Mapping[str, Column], totals: Mapping[str, Column]
) -> DataFrame:
    """Compute each slice's offsets from the other slices in its group. Returns at most two rows per boundary."""
    group_window = Window.partitionBy("_group")
    slice_sums = (
        sliced.filter("_is_cut")
        .groupBy("_group", "_slice")
        .agg(
            *[F.sum(value).alias(name) for name, value in {**running, **totals}.items()]
        )
    )
    windows = {
        **dict.fromkeys(running, group_window.orderBy("_slice")),
        **dict.fromkeys(totals, group_window),
    }
    offsets = [
        (F.sum(name).over(window) - F.col(name)).alias(f"_other_{name}")
        for name, window in windows.items()
    ]
    return slice_sums.select("_group", "_slice", *offsets)


def sort_with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], row_number_col: str
) -> DataFrame:
    """Sort globally and add 1-based row numbers in a single shuffle. The order is preserved on write.

    Rows are numbered within each sorted partition; only one count per partition is collected to compute the offsets.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _MONOTONIC_ID_ROW_BITS).cast("int")
    partition_sizes = dict(numbered.groupBy(partition_id).count().collect())
    starts = [1]
    for index in range(max(partition_sizes, default=0)):
        starts.append(starts[-1] + partition_sizes.get(index, 0))
    offsets = F.expr(f"array({', '.join(f'{start}L' for start in starts)})")
    return numbered.withColumn(
        row_number_col, offsets[partition_id] + F.col("_id") % 2**_MONOTONIC_ID_ROW_BITS
    ).drop("_id")
