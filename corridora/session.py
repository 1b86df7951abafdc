"""SparkSession setup, shared directory resolution, and utilities for running Spark jobs."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
# Avoid a sort when writing only a few partitions, such as valid and quarantined rows.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

_MIN_TASKS = 16
_MIN_BYTES_PER_TASK = 64 << 10
_MAX_BYTES_PER_TASK = 128 << 20
_BYTES_PER_ROW_GROUP = 16 << 20

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **CONCURRENT_WRITER_SETTINGS,
}
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with ``settings``, using the library's SQL defaults for unset keys."""
    builder = SparkSession.builder.appName("corridora")
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    _set_if_unset(spark, _SQL_DEFAULTS)
    return spark


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block, without overriding keys that are already set."""
    applied_keys = _set_if_unset(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def qualified(spark: SparkSession, directory: str) -> str:
    """Return ``directory`` as a fully qualified URI that resolves identically on every node."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(directory)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all nodes, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return qualified(spark, shared_dir)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="corridora-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/corridora-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory to truncate lineage and survive executor loss."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if not (sc.getCheckpointDir() or "").startswith(shared_dir):
        sc.setCheckpointDir(shared_dir)
    # The shuffle files are not needed afterwards and would accumulate in iterative jobs.
    with preferring(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return df.select("*").checkpoint()


def materialize_to_disk(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but store large rows as compressed Parquet for columnar reads."""
    scratch_path = new_scratch_path(df.sparkSession)
    df.write.option("parquet.block.size", _BYTES_PER_ROW_GROUP).parquet(
        scratch_path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(scratch_path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block."""
    # Let AQE coalesce partitions; otherwise even a small cached result keeps them all.
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with preferring(df.sparkSession, coalesce_settings):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def repartition_if_small(
    df: DataFrame, bytes_per_task: int = _MAX_BYTES_PER_TASK
) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work.

    An input of at least ``bytes_per_task`` per core already uses all cores and is not shuffled.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if estimated_bytes >= parallelism * bytes_per_task:
        return df
    # The estimate is the compressed size, so even a tiny input may benefit from several tasks.
    return df.repartition(
        min(parallelism, max(_MIN_TASKS, estimated_bytes // _MIN_BYTES_PER_TASK))
    )


def prevent_auto_broadcast(df: DataFrame) -> DataFrame:
    """Prevent Spark from automatically broadcasting DataFrames derived from ``df``.

    For example, Spark would otherwise broadcast file contents based on the size of their listing.
    """
    return df.union(df.sparkSession.createDataFrame([], df.schema))


def compute_task_count(
    num_rows: int, num_cores: float, min_rows: int, max_rows: int
) -> int:
    """Return a task count that saturates ``num_cores``, subject to per-task row limits."""
    return math.ceil(max(1, min(num_cores, num_rows / min_rows), num_rows / max_rows))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
