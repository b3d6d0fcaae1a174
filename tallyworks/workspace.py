"""Shared storage for checkpoints and intermediate files, and a helper to run Spark actions concurrently."""

import atexit
import functools
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. It must be configured unless Spark runs locally."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _get_process_temp_folder()


@functools.cache
def _get_process_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tallyworks-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in shared storage for a run."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Create a temporary folder in shared storage and delete it on exit. All reads must finish inside the block."""
    folder = new_run_folder(spark, name)
    file_system, path = files.resolve_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so it can be reused without recomputation. Survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize_parquet(
    df: DataFrame, name: str, folder: str | None = None
) -> DataFrame:
    """Like `materialize`, but write compressed Parquet so later reads benefit from column pruning.

    The files are written to a unique path under `folder`, which defaults to the shared folder.
    """
    spark = df.sparkSession
    path = f"{folder or get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(files.escape_glob(path))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order. Raises if any action fails."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
