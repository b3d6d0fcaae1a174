"""Column-level profiling and type inference."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

from tallyworks.functions.numbers import NUMBER_PATTERN, INTEGER_PATTERN
from tallyworks.functions.text import quoted

CELL_TYPES = ["empty", "integer", "float", "text"]

_STORAGE_TYPES = {"bigint": LongType(), "double": DoubleType(), None: StringType()}
_MAX_SAFE_BIGINT_DIGITS = 18
_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_TIMESTAMP_FORMAT = f"{_TIMESTAMP_NTZ_FORMAT}XXX"

# A sketch retaining 2**14 hashes is exact up to 16,384 distinct values, with a standard error of 0.8% beyond that.
_SKETCH_SIZE_BITS = 14
_PARTIAL_MERGE_BUCKETS = 512


def count_and_head(
    scan_df: DataFrame, order_by: Sequence[str], n: int
) -> tuple[int, list[Row]]:
    """Return the row count of a file scan and its first `n` rows sorted by `order_by`, in a single pass."""
    # Use a named metric: in Spark 4.1, an Observation prevents the session's fitted models from being serialized.
    head_df = scan_df.observe("scanned", F.count("*")).orderBy(*order_by).limit(n)
    head_rows = head_df.collect()
    return (
        head_df._jdf.queryExecution().observedMetrics().apply("scanned").getLong(0),
        head_rows,
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Return the `row_count` of each distinct `value` (as a string or null) per column. `column_no` is 1-based.

    All columns are handled in one scan and one shuffle, keyed by column and value.
    """
    strings = F.array(
        [
            _to_canonical_string(col, field.dataType)
            for col, field in zip(_quoted_columns(df), df.schema)
        ]
    )
    counts = (
        df.select(F.posexplode(strings).alias("index", "value"))
        .groupBy("index", "value")
        .count()
    )
    return counts.select(
        *_column_name_and_position("index", df.columns),
        "value",
        F.col("count").alias("row_count"),
    )


def _to_canonical_string(col: Column, data_type: DataType) -> Column:
    """Map each value to a unique string. A plain cast distinguishes signed zeros and conflates repeated DST hours."""
    match data_type.typeName():
        case "double" | "float":
            return (col + F.lit(0).cast(data_type)).cast("string")
        case "timestamp":
            return F.date_format(col, _TIMESTAMP_FORMAT)
        case "binary":
            return F.hex(col)
        case "array" | "map" | "struct":
            return F.to_json(
                col,
                {
                    "timestampFormat": _TIMESTAMP_FORMAT,
                    "timestampNTZFormat": _TIMESTAMP_NTZ_FORMAT,
                },
            )
    return col.cast("string")


def column_profile(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Compute the `row_count`, `non_null` count and exact number of `distinct_values` for each column.

    Pass precomputed `value_counts` as `counts` to avoid scanning `df`.
    """
    value_metrics = (value_counts(df) if counts is None else counts).select(
        (F.col("column_no") - 1).alias("index"),
        "row_count",
        F.when(F.isnotnull("value"), F.col("row_count")).otherwise(0).alias("non_null"),
        F.isnotnull("value").cast("int").alias("distinct_values"),
    )
    indices = df.sparkSession.range(len(df.columns), numPartitions=1)
    metric_cols = value_metrics.columns[1:]
    return (
        value_metrics.unionByName(
            indices.select(F.col("id").cast("int").alias("index")),
            allowMissingColumns=True,
        )
        .groupBy("index")
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_cols])
        .select(*_column_name_and_position("index", df.columns), *metric_cols)
    )


def unpivot_cells(df: DataFrame, key: Column) -> DataFrame:
    """Unpivot `df` to long format: `key`, `column_no`, `column_name`, `column_type` and `cell` as a string."""
    cell_structs = [
        F.struct(
            F.lit(position).alias("column_no"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("column_type"),
            col.cast("string").alias("cell"),
        )
        for position, ((name, dtype), col) in enumerate(
            zip(df.dtypes, _quoted_columns(df)), start=1
        )
    ]
    return df.select(key, F.inline(F.array(cell_structs)))


def infer_types(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Infer the narrowest of `CELL_TYPES` that fits all values of each string column, with row and null counts."""

    def summarize(position: int, name: str, col: Column) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            _narrowest_type(col).alias("inferred_type"),
            F.count("*").alias("row_count"),
            F.count_if(col.isNull()).alias("null_cells"),
        )

    summaries = [
        summarize(position, *column)
        for position, column in enumerate(zip(names, _quoted_columns(df)), start=1)
    ]
    return df.agg(F.array(summaries).alias("summaries")).select(F.inline("summaries"))


def infer_storage_types(df: DataFrame) -> list[DataType]:
    """Infer the storage type of each string column from all of its values, in one pass.

    Integer columns map to bigint, or remain strings if any value overflows, since a double would lose precision.
    Other numeric columns and all-null columns map to double. Everything else remains a string.

    The columns are unpivoted, so the same small aggregation handles a table of any width.
    """
    unpivoted = df.select(
        F.posexplode(F.array(_quoted_columns(df))).alias("index", "cell")
    )
    cell = F.col("cell")
    # Failed casts are slow, so only try the few values that are long enough to overflow.
    may_overflow = (F.octet_length(cell) > _MAX_SAFE_BIGINT_DIGITS) & cell.rlike(
        INTEGER_PATTERN
    )
    narrowest = _narrowest_type(cell)
    fits_bigint = F.count_if(may_overflow & cell.try_cast("bigint").isNull()) == 0
    dtype = F.when(narrowest.isin("empty", "float"), "double").when(
        (narrowest == "integer") & fits_bigint, "bigint"
    )
    dtypes = dict(unpivoted.groupBy("index").agg(dtype).collect())
    return [
        _STORAGE_TYPES[dtypes.get(index, "double")] for index in range(len(df.columns))
    ]


def _narrowest_type(col: Column) -> Column:
    type_index = (
        F.when(col.isNull(), 0)
        .when(col.rlike(INTEGER_PATTERN), 1)
        .when(col.rlike(NUMBER_PATTERN), 2)
        .otherwise(3)
    )
    return F.lit(CELL_TYPES)[F.coalesce(F.max(type_index), F.lit(0))]


def _column_name_and_position(index_col: str, names: Sequence[str]) -> list[Column]:
    return [
        F.lit(names)[F.col(index_col)].alias("column_name"),
        (F.col(index_col) + 1).alias("column_no"),
    ]


def _quoted_columns(df: DataFrame) -> list[Column]:
    return [df[quoted(name)] for name in df.columns]


def approximate_distinct_counts(
    df: DataFrame,
    group_by: Sequence[str],
    metrics: Mapping[str, Sequence[Sequence[str]]],
) -> DataFrame:
    """Compute the exact `row_count` and an approximate distinct count for each of `metrics`, per group.

    Each metric counts the distinct values in a union of column tuples: `[["a", "b"]]` counts pairs, and
    `[["a"], ["b"]]` counts values in either column. Tuples containing a null are skipped. Row order and duplicates do
    not affect the estimates. Partial sketches are merged in two stages, so no task merges one from every input split.
    """

    def build_sketch(columns: Sequence[str]) -> Column:
        all_non_null = reduce(operator.and_, map(F.isnotnull, columns))
        return F.theta_sketch_agg(
            F.when(all_non_null, F.xxhash64(*columns)), _SKETCH_SIZE_BITS
        )

    def union_sketches(left: Column, right: Column) -> Column:
        return F.theta_union(left, right, _SKETCH_SIZE_BITS)

    return (
        df.withColumn("_merger", F.spark_partition_id() % _PARTIAL_MERGE_BUCKETS)
        .groupBy(*group_by, "_merger")
        .agg(
            F.count("*").alias("row_count"),
            *[
                reduce(union_sketches, map(build_sketch, tuples)).alias(name)
                for name, tuples in metrics.items()
            ],
        )
        .groupBy(*group_by)
        .agg(
            F.sum("row_count").alias("row_count"),
            *[
                F.theta_sketch_estimate(
                    F.theta_union_agg(name, _SKETCH_SIZE_BITS)
                ).alias(name)
                for name in metrics
            ],
        )
    )
