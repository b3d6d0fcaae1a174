"""File utilities built on the Hadoop FileSystem API, so they work on any file system that Spark can read."""

import re

from pyspark.sql import DataFrame, SparkSession

_NEITHER_PART_NOR_HIDDEN = "{[^p_.]*,p,p[^a]*,pa,pa[^r]*,par,par[^t]*,part,part[^-]*}"


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = resolve_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path exists or a glob pattern has any matches."""
    file_system, path = resolve_path(spark, pattern)
    return bool(file_system.globStatus(path))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the input file paths of `df` in a `value` column, without transferring them to Python."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(paths, spark._jvm.Encoders.STRING()).toDF(),
        spark,
    )


def mean_file_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or the mean file size in a directory, in bytes. Returns 0 for a missing path."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return 0
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getLength() // max(1, summary.getFileCount())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.create(hadoop_path).close()


def require_disjoint_paths(spark: SparkSession, output: str, *inputs: str) -> None:
    """Raise if an input equals, contains or is inside `output`, since an overwrite would delete or corrupt it."""

    def qualify_path(path: str) -> str:
        file_system, hadoop_path = resolve_path(spark, path)
        return file_system.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    target = qualify_path(output)
    for path in inputs:
        source = qualify_path(path)
        if source.startswith(target) or target.startswith(source):
            raise ValueError(f"The output {output} overlaps the input {path}")


def require_replaceable(
    spark: SparkSession, output: str, own_names: str = r"\w+=.*"
) -> None:
    """Raise if `output` exists and is not a Spark output directory, so a mistyped path cannot delete unrelated files.

    A Spark output directory contains only `part-*` files, hidden files, and entries matching the regex `own_names`.
    """
    file_system, path = resolve_path(spark, output)
    non_part_paths = glob(spark, f"{escape_glob(output)}/{_NEITHER_PART_NOR_HIDDEN}")
    unexpected_paths = [
        entry
        for entry in non_part_paths
        if not re.fullmatch(own_names, entry.rpartition("/")[2])
    ]
    if unexpected_paths or file_system.isFile(path):
        raise FileExistsError(
            f"{(unexpected_paths or [output])[0]} is no earlier output, so it is not replaced"
        )
