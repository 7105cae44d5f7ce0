"""SparkSession setup and the shared scratch directory for intermediate data."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from docklake.storage import Storage

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

REQUIRED_SETTINGS = {
    # Accept JSON objects with duplicate keys instead of treating them as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the default INT96, these timestamps carry statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Required to read Parquet files with nanosecond timestamps.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
}

# Defaults, applied only to settings that the session has not already set.
PREFERRED_SETTINGS = {
    # A reading compresses to a few bytes, so Spark's smallest tasks would hold a million rows and leave cores idle.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # For the same reason, Spark would underestimate table sizes and broadcast millions of rows.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Let AQE scale a cached micro-batch's partition count, and so its output file count, to its size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Arrow input and result batches are off-heap in both the JVM and Python, and string data fills them to the limit.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # A task that writes to a few partitions keeps a file open for each, instead of sorting all its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# Applied to sessions that this library creates.
STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming jobs build the same plans for every micro-batch. Cache their generated code, and skip the JVM
    # calls that record each expression's Python call site.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "docklake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Storage endpoints and credentials come from the cluster configuration."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required SQL settings and any unset defaults to an existing session."""
    defaults = {
        name: value
        for name, value in PREFERRED_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in (REQUIRED_SETTINGS | defaults).items():
        spark.conf.set(name, value)
    return spark


def get_threshold(df: DataFrame, config_key: str, default: int) -> int:
    """Read the session's size threshold at which an operator switches strategy. It never affects results."""
    return int(df.sparkSession.conf.get(config_key, str(default)))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, which has no other machines, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="docklake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/docklake/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, write_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, truncating its lineage. The data survives executor loss.

    Parquet is used instead of a row-based checkpoint so that later reads can prune columns and the
    optimizer sees the actual size. The files are deleted when the application ends.
    """
    spark = df.sparkSession
    scratch_dir = Storage(spark).scratch_folder(f"{get_shared_folder(spark)}/docklake")
    df.write.mode("append").options(**(write_options or {})).parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that short jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrapping per item gives each action its own copy of the caller's job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
