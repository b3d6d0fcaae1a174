"""Schemas and readers for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources import files
from tallyworks.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
_MIN_SPLIT_BYTES = 4 << 20


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, which is expected to have at least the columns listed in `SCHEMAS`."""
    return spark.read.parquet(table_path(data_dir, name))


def load_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table whose rows are expensive to process. Repartition it if it is too small for one split per core."""
    file_system, path = files.resolve_path(spark, table_path(data_dir, name))
    parallelism = spark.sparkContext.defaultParallelism
    df = load(spark, data_dir, name)
    is_small = (
        file_system.getContentSummary(path).getLength() < parallelism * _MIN_SPLIT_BYTES
    )
    return df.repartition(parallelism) if is_small else df
