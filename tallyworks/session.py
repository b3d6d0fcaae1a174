"""SparkSession setup with defaults tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

PYTHON_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
PYTHON_BATCH_BYTES = 6 << 20


def build_session(
    app_name: str = "tallyworks", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `settings` extend and override the defaults."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def limit_python_batches(
    spark: SparkSession, batch_bytes: int = PYTHON_BATCH_BYTES
) -> None:
    """Limit Arrow batches sent to Python to `batch_bytes`, unless already configured. Does not affect results.

    Spark's default is 64 MB, and each running task holds several copies of a batch off-heap.
    """
    if spark.conf.get(PYTHON_BATCH_SETTING, None) is None:
        spark.conf.set(PYTHON_BATCH_SETTING, batch_bytes)
