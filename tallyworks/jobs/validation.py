"""Split any table into accepted and rejected rows using numeric validation rules."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs.result import JobResult, finish_job
from tallyworks.operators.validation import PROBLEM_TYPES, Rule, validate_numbers
from tallyworks.sources import files
from tallyworks.sources.tables import write_table
from tallyworks.workspace import run_concurrently


def validate_table(
    spark: SparkSession, table_path: str, output_dir: str, rules: Sequence[str] = ()
) -> JobResult:
    """Check columns of a Parquet table against rules like "marks=0..100", or "marks!=0..100" to require a value.

    One pass, without a shuffle, writes every row with its `numbers` and `problems` to `outcome=accepted` or
    `outcome=rejected`. The report counts both, and each kind of problem in each checked column.
    """
    files.require_disjoint_paths(spark, output_dir, table_path)
    df = spark.read.parquet(table_path)
    if "outcome" in map(str.lower, df.columns):
        raise ValueError(
            f"{table_path}: the column 'outcome' would be overwritten; rename it"
        )
    parsed_rules = [Rule.parse(rule) for rule in rules]
    outcome = F.when(F.size("problems") == 0, "accepted").otherwise("rejected")
    validated_df = write_table(
        validate_numbers(df, parsed_rules).withColumn("outcome", outcome),
        output_dir,
        "outcome",
    )
    problems_df = validated_df.filter("outcome = 'rejected'").select(
        F.inline("problems")
    )
    outcome_counts, problem_counts = run_concurrently(
        spark,
        validated_df.groupBy("outcome").count().collect,
        problems_df.groupBy("column_name", "status").count().collect,
    )
    counts_by_column = {
        rule.column: dict.fromkeys(PROBLEM_TYPES, 0) for rule in parsed_rules
    }
    for column, status, count in problem_counts:
        counts_by_column[column][status] = count
    return finish_job(
        "validate_table",
        validated_df,
        **{"accepted": 0, "rejected": 0, **dict(outcome_counts)},
        problems=counts_by_column,
    )
