"""Compute a running sum that is clamped between two bounds after every row, such as a battery or tank level.

No window function supports this, so it is computed as a parallel prefix scan. Any sequence of rows reduces to a clamped
shift (add an offset, then clamp), and two clamped shifts compose into another. Small blocks of rows are reduced
recursively, then each block's starting level is propagated back down. No task holds more than one block of a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_clamped_running_sum(
    df: DataFrame,
    group_keys: Sequence[str],
    position_col: str,
    delta: Column,
    start_level: int,
    bounds: tuple[int, int],
    block_size: int = 128,
) -> DataFrame:
    """Add `level`, the running sum of the integer `delta` from `start_level`, clamped to `bounds` after each row.

    `position_col` must number each group's rows from 1 without gaps. Positions, group keys and deltas must be non-null.
    `df` is read several times, so it should be materialized. `block_size` does not affect the result.
    """
    row_shift = _clamped_shift(delta, *map(F.lit, bounds))
    shifts = df.withColumns(
        {"_position": F.col(position_col) - 1, "_effect": row_shift}
    )
    max_group_size = df.agg(F.max(position_col)).first()[0] or 0
    levels = _with_block_start_level(
        shifts,
        group_keys,
        max_group_size,
        F.lit(start_level).cast("bigint"),
        block_size,
    )
    return levels.withColumn("level", _apply_shift(F.col("_before"), row_shift)).drop(
        "_position", "_effect", "_before"
    )


def _with_block_start_level(
    df: DataFrame,
    group_keys: Sequence[str],
    max_group_size: int,
    start_level: Column,
    block_size: int,
) -> DataFrame:
    df = df.withColumn("_block", F.expr(f"_position div {block_size}"))
    block_keys = [*group_keys, "_block"]
    if max_group_size > block_size:
        ordered_shifts = F.sort_array(F.collect_list(F.struct("_position", "_effect")))[
            "_effect"
        ].alias("effects")
        block_shift = F.aggregate(
            F.slice("effects", 2, block_size), F.col("effects")[0], _compose_shifts
        ).alias("_effect")
        blocks = (
            df.groupBy(*block_keys)
            .agg(ordered_shifts)
            .select(*group_keys, F.col("_block").alias("_position"), block_shift)
        )
        blocks = _with_block_start_level(
            blocks,
            group_keys,
            -(-max_group_size // block_size),
            start_level,
            block_size,
        )
        df = df.join(
            blocks.select(*group_keys, "_position", "_before").toDF(
                *block_keys, "_before"
            ),
            block_keys,
        )
        start_level = F.col("_before")
    preceding_window = (
        Window.partitionBy(*block_keys)
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    df = df.withColumn("_earlier", F.collect_list("_effect").over(preceding_window))
    return df.withColumn(
        "_before", F.aggregate("_earlier", start_level, _apply_shift)
    ).drop("_block", "_earlier")


def _clamped_shift(shift: Column, low: Column, high: Column) -> Column:
    return F.struct(shift, low, high).cast(
        "struct<shift: bigint, low: bigint, high: bigint>"
    )


def _apply_shift(level: Column, effect: Column) -> Column:
    return F.least(F.greatest(level + effect["shift"], effect["low"]), effect["high"])


def _compose_shifts(first: Column, then: Column) -> Column:
    return _clamped_shift(
        first["shift"] + then["shift"],
        _apply_shift(first["low"], then),
        _apply_shift(first["high"], then),
    )
