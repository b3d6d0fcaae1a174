"""Read JSON documents and write JSON Lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.json_records import to_json_object
from tallyworks.sources import files, tables


def read_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each JSON document as one row with `file_id` and `json_text`.

    `path` is a `.json` file, a directory of them, or a Parquet table that already has those columns. For JSON files,
    `file_id` is a hash of the path, which is also returned as `file_path`.
    """
    if not (path.endswith(".json") or files.exists(spark, f"{path}/*.json")):
        return tables.read_parquet(spark, path, "animal_metadata")
    raw_df = spark.read.text(path, wholetext=True, pathGlobFilter="*.json")
    documents = raw_df.select("_metadata.file_path", F.col("value").alias("json_text"))
    return documents.unionByName(
        _list_empty_files(spark, path), allowMissingColumns=True
    ).select(F.xxhash64("file_path").alias("file_id"), "file_path", "json_text")


def _list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Find zero-byte files, which Spark lists but returns no rows for, without opening any files."""
    binary_df = spark.read.format("binaryFile").load(path, pathGlobFilter="*.json")
    all_paths = files.list_input_files(binary_df).select(
        F.regexp_replace("value", r"\Afile:/+", "file:/").alias("file_path")
    )
    return all_paths.subtract(binary_df.select("_metadata.file_path"))


def write_json_records(df: DataFrame, record: Column, path: str) -> None:
    """Write the `record` column in the splittable JSON Lines format, overwriting any previous output."""
    files.require_replaceable(df.sparkSession, path)
    df.select(to_json_object(record)).write.mode("overwrite").text(path)
