"""Shared sources, sinks and helpers for the streaming jobs.

Each job returns a `DataStreamWriter` with no trigger set: start it to run indefinitely, or pass it to
`run_available_now`. The checkpoint is stored in the job's folder, so restarting with the same folder resumes the job.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.functions.hashing import row_fingerprint
from tallyworks.operators.skew import get_rows_per_task
from tallyworks.sources import tables
from tallyworks.sources.stored_table import StoredTable
from tallyworks.workspace import scratch_folder

BatchHandler = Callable[[DataFrame, int], None]


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the schema of `table`."""
    return (
        spark.readStream.schema(tables.SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


@contextmanager
def replay(
    spark: SparkSession, data_dir: str, table: str, batches: int = 3
) -> Iterator[DataFrame]:
    """Replay a stored table as a stream of micro-batches, valid only inside the `with` block.

    A table with too few files is first rewritten to a temporary folder.
    """

    def count_rows_and_files(path: str) -> tuple[int, int]:
        df = tables.read_parquet(spark, path, table)
        return df.select(F.count("*"), F.countDistinct("_metadata.file_path")).first()

    path = tables.table_path(data_dir, table)
    row_count, file_count = count_rows_and_files(path)
    with scratch_folder(spark, "replay") as folder:
        if file_count < batches:
            path, rows_per_file = f"{folder}/{table}", min(
                math.ceil(row_count / batches), get_rows_per_task(spark)
            )
            tables.load(spark, data_dir, table).write.option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(path)
            _, file_count = count_rows_and_files(path)
        yield read_parquet_stream(
            spark, path, table, max(1, math.ceil(file_count / batches))
        )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data with the `availableNow` trigger, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_files(
    stream_df: DataFrame, folder: str, table_name: str
) -> DataStreamWriter:
    """Append each row exactly once to the Parquet table `table_name` in the job's folder."""
    return stream_df.writeStream.format("parquet").options(
        path=f"{folder}/{table_name}", checkpointLocation=f"{folder}/checkpoint"
    )


def foreach_batch(
    stream_df: DataFrame, folder: str, handler: BatchHandler
) -> DataStreamWriter:
    """Pass each micro-batch of a stateless stream to `handler`, with a batch ID that is stable across retries."""
    return stream_df.writeStream.foreachBatch(handler).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )


def upsert_aggregates(
    aggregated_df: DataFrame, folder: str, table: StoredTable
) -> DataStreamWriter:
    """Upsert a streaming aggregate into `table`. Each micro-batch writes only the groups it updated."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.last_load() == batch_id:
            # This batch was written before a restart. Spark still has to compute it to commit its own state.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.put(batch_id, updates_df)

    return foreach_batch(aggregated_df, folder, upsert_batch).outputMode("update")


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream without a watermark. The state store holds only a fingerprint per distinct row.

    Streaming `dropDuplicates` has no partial aggregation and would shuffle every duplicate of a row to one task,
    so each Arrow batch is deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch["_fingerprint"]), batch["_fingerprint"])
            )

    keyed_df = stream_df.withColumn("_fingerprint", row_fingerprint(stream_df.columns))
    return (
        keyed_df.mapInArrow(deduplicate_batches, keyed_df.schema)
        .dropDuplicates(["_fingerprint"])
        .drop("_fingerprint")
    )
