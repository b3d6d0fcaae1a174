"""DataFrames generated from arguments rather than read from files."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(StructType.fromDDL(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


def from_parallel_lists(
    spark: SparkSession, column_values: Mapping[str, Sequence[Any]], schema: str
) -> DataFrame:
    """A small table from one list of values per column. Raises if the lists differ in length."""
    lengths = {name: len(values) for name, values in column_values.items()}
    if len(set(lengths.values())) > 1:
        raise ValueError(f"The lists differ in length: {lengths}")
    columns = [
        F.array(
            [F.lit(value).cast(column.dataType) for value in column_values[column.name]]
        )
        .cast(f"array<{column.dataType.simpleString()}>")
        .alias(column.name)
        for column in StructType.fromDDL(schema)
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.arrays_zip(*columns)))


@dataclass(frozen=True)
class NoisyLine:
    """The line `y = slope * x + intercept` from `x_from` to `x_to`, with Gaussian noise of standard deviation `noise`."""

    slope: float = 2.5
    intercept: float = -1.0
    noise: float = 2.0
    x_from: float = -10.0
    x_to: float = 10.0


def generate_line_points(
    spark: SparkSession, num_points: int, line: NoisyLine = NoisyLine(), seed: int = 42
) -> DataFrame:
    """Generate evenly spaced points, including both endpoints, as `point_no`, `x`, exact `y_line` and noisy `y`.

    The noise is derived from a hash of the seed and the point index, so unlike `randn` it is deterministic regardless
    of the number of partitions.
    """
    if num_points < 2 or line.x_from == line.x_to:
        raise ValueError("A series needs at least two points with different x")
    point_no = F.col("id")
    x = line.x_from + (line.x_to - line.x_from) * point_no / (num_points - 1)
    y_line = line.slope * x + line.intercept
    y = y_line + line.noise * _standard_normal(point_no, seed)
    return spark.range(num_points).select(
        point_no.alias("point_no"), x.alias("x"), y_line.alias("y_line"), y.alias("y")
    )


def _standard_normal(key: Column, seed: int) -> Column:
    """Sample a standard normal value by applying the Box-Muller transform to two hashes scaled to (0, 1]."""
    u1, u2 = (
        (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, F.lit(salt)), 11) + 1)
        / 2.0**53
        for salt in (1, 2)
    )
    return F.sqrt(-2 * F.log(u1)) * F.cos(2 * math.pi * u2)
