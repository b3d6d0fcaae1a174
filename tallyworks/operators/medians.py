"""Exact and approximate medians, and median imputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import finite_or_null
from tallyworks.operators.ordering import with_running_sums
from tallyworks.operators.skew import broadcast_if_small, join_lookup
from tallyworks.workspace import materialize

_MAX_MERGE_BUCKETS = 256


def exact_medians(
    df: DataFrame, group_by: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute the exact `median` of each group's non-null values, averaging the middle two for an even count.

    Spark's built-in `median` holds all of a group's distinct values in one task. This implementation counts each value
    and locates the median with a distributed running sum. `weight` names an optional frequency weight column.
    """
    counts = materialize(
        _value_counts(df.filter(F.isnotnull(value_col)), group_by, value_col, weight)
    )
    return _medians_from_counts(counts, group_by, value_col)


def _value_counts(
    df: DataFrame, group_by: Sequence[str], value_col: str, weight: str | None
) -> DataFrame:
    return df.groupBy(*group_by, value_col).agg(
        F.sum(weight or F.lit(1)).alias("_rows")
    )


def _medians_from_counts(
    counts: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    max_rows: int | None = None,
) -> DataFrame:
    frequency = F.col("_rows")
    cumulative = F.col("_reached")
    total = F.col("_total")
    ranked = with_running_sums(
        counts,
        group_by,
        [value_col],
        {"_reached": frequency},
        {"_total": frequency},
        max_rows,
    )
    middle_rows = ranked.filter(
        (2 * cumulative >= total) & (2 * (cumulative - frequency) <= total)
    )
    return middle_rows.groupBy(*group_by).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median")
    )


def fill_with_medians(
    df: DataFrame, value_col: str, group_col: str, weight: str | None = None
) -> DataFrame:
    """Impute nulls in `value_col` with the group median, falling back to the overall median.

    The overall median is computed after group-level imputation, which skips rows with a null group key. `value_col` is
    cast to double, and `filled_from` records each value's source: "given", the name of the group column, "overall", or
    "none" if the table has no non-null values.
    """
    original = F.col(value_col).cast("double")
    counts = materialize(_value_counts(df, [group_col], value_col, weight))
    max_rows = counts.count()
    group_medians = broadcast_if_small(
        materialize(
            _medians_from_counts(counts.dropna(), [group_col], value_col, max_rows)
        ),
        max_rows,
    )

    group_imputed = join_lookup(counts, group_medians, [group_col]).select(
        F.lit(value_col).alias("column"),
        F.coalesce(original, "median").alias("filled"),
        "_rows",
    )
    imputed_counts = _value_counts(
        group_imputed.dropna(), ["column"], "filled", "_rows"
    )
    overall_row = _medians_from_counts(
        materialize(imputed_counts), ["column"], "filled", max_rows
    ).first()
    fallback = F.lit(overall_row["median"] if overall_row else None)

    source = F.when(original.isNotNull(), "given").when(
        F.isnotnull("median"), group_col
    )
    return (
        join_lookup(df, group_medians, [group_col])
        .withColumn(
            "filled_from", source.otherwise("overall" if overall_row else "none")
        )
        .withColumn(value_col, F.coalesce(original, "median", fallback))
        .drop("median")
    )


def approximate_medians(
    df: DataFrame,
    group_by: Sequence[str],
    features: Sequence[str],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the exact `value_count` and the `approx_median` of finite values per group and feature, in one pass.

    The estimate is always an input value, and its relative rank error is at most `rank_error`.
    """
    structs = [
        F.struct(
            F.lit(name).alias("feature"), finite_or_null(F.col(name)).alias("value")
        )
        for name in features
    ]
    keys = [*group_by, "feature"]
    num_quantiles = round(1 / rank_error)
    quantiles = weighted_quantiles(
        df.select(*group_by, F.inline(F.array(structs))), keys, "value", num_quantiles
    )
    group_window = Window.partitionBy(*keys)
    is_upper_half = 2 * F.sum("weight").over(group_window.orderBy("value")) >= F.sum(
        "weight"
    ).over(group_window)
    return (
        quantiles.withColumn("upper", F.when(is_upper_half, F.col("value")))
        .groupBy(*keys)
        .agg(
            F.expr(f"sum(weight) div {num_quantiles}").alias("value_count"),
            F.min("upper").alias("approx_median"),
        )
    )


def weighted_quantiles(
    df: DataFrame, group_by: Sequence[str], value_col: str, num_quantiles: int
) -> DataFrame:
    """Return weighted quantiles that approximate each group's distribution to within `1 / num_quantiles`.

    Partial sketches are merged in at most `_MAX_MERGE_BUCKETS` buckets per group, so no task merges a sketch from every
    input split. Each bucket yields `num_quantiles` evenly spaced quantiles, with its non-null count as their `weight`.
    """
    percentiles = F.expr(
        f"array({', '.join(f'{(i + 0.5) / num_quantiles!r}D' for i in range(num_quantiles))})"
    )
    return (
        df.withColumn("_merger", F.spark_partition_id() % _MAX_MERGE_BUCKETS)
        .groupBy(*group_by, "_merger")
        .agg(
            F.count(value_col).alias("weight"),
            F.percentile_approx(value_col, percentiles, 2 * num_quantiles).alias(
                "_quantiles"
            ),
        )
        .select(*group_by, F.explode_outer("_quantiles").alias(value_col), "weight")
    )
