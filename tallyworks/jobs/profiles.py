"""Table profiling jobs. Reports have fixed keys and a bounded size for any data; full results are written to tables."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.text import quoted
from tallyworks.jobs.result import JobResult, finish_job
from tallyworks.operators import profiling
from tallyworks.operators.ordering import top_k
from tallyworks.sources import files
from tallyworks.sources.tables import write_table
from tallyworks.workspace import new_run_folder

MAX_REPORT_VALUES = 1000
_MAX_REPORT_VALUE_CHARS = 80


def report_distinct_values(
    df: DataFrame, column: str, report_key: str
) -> dict[str, Any]:
    """Summarize a column's distinct non-null values as three report entries.

    `{report_key}_table` is the path of a table in shared storage with every value and its `row_count`.
    `{report_key}_count` is the distinct count, and `{report_key}` lists the sorted values, up to `MAX_REPORT_VALUES`.
    """
    value_col = F.col(quoted(column))
    path = new_run_folder(df.sparkSession, report_key)
    counts_df = write_table(
        df.filter(value_col.isNotNull())
        .groupBy(value_col)
        .agg(F.count("*").alias("row_count")),
        path,
    )
    values = [row[0] for row in counts_df.orderBy(value_col).head(MAX_REPORT_VALUES)]
    return {
        report_key: values,
        f"{report_key}_count": counts_df.count(),
        f"{report_key}_table": path,
    }


def profile_table(
    spark: SparkSession, table_path: str, output_dir: str, commonest: int = 5
) -> JobResult:
    """Compute value counts for every column of a Parquet table in a single scan.

    Writes the counts to `values`, which is the job's result table, and per-column statistics to `columns`. The report
    contains the table's shape, those statistics, and each column's top `commonest` values by frequency, truncated.
    """
    files.require_disjoint_paths(spark, output_dir, table_path)
    df = spark.read.parquet(table_path)
    counts_df = write_table(profiling.value_counts(df), f"{output_dir}/values")
    profile_df = write_table(
        profiling.column_profile(df, counts_df), f"{output_dir}/columns"
    )
    column_stats = profile_df.orderBy("column_no").collect()
    top_df = top_k(
        counts_df.dropna(subset="value"),
        ["column_no"],
        [F.desc("row_count"), "value"],
        commonest,
        "place",
    )
    top_rows = (
        top_df.withColumn("value", F.left("value", F.lit(_MAX_REPORT_VALUE_CHARS)))
        .orderBy("place")
        .collect()
    )
    return finish_job(
        "profile_table",
        counts_df,
        rows=column_stats[0].row_count,
        columns=len(column_stats),
        non_null={row.column_name: row.non_null for row in column_stats},
        distinct_values={row.column_name: row.distinct_values for row in column_stats},
        commonest={
            name: [row.value for row in top_rows if row.column_name == name]
            for name in df.columns
        },
    )
