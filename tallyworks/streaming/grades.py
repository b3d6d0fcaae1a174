"""Streaming job over manually entered marks that handles out-of-order corrections and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.jobs.grades import merge_marks, stored_gradebook
from tallyworks.operators import grading
from tallyworks.sources.stored_table import DEFAULT_NUM_BUCKETS, StoredTable
from tallyworks.streaming.runner import foreach_batch


def get_grades_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the overall grades table written by `maintain_overall_grades`."""
    schema = "student_id bigint, subjects bigint, average double, grade string"
    return StoredTable(spark, f"{folder}/grades", schema, ["student_id"])


def maintain_overall_grades(
    entries: DataFrame, folder: str, buckets: int = DEFAULT_NUM_BUCKETS
) -> DataStreamWriter:
    """Upsert each micro-batch into the gradebook, then recompute grades for students whose stored marks changed."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_marks(batch_df, folder, batch_id, buckets)
        gradebook = stored_gradebook(batch_df.sparkSession, folder)
        grades = get_grades_table(batch_df.sparkSession, folder)
        grades.follow(batch_id, gradebook, grading.average_grades)

    return foreach_batch(entries, folder, upsert_batch)
