"""Spark session setup, tuning configuration and checkpoint helpers."""

import contextlib
import functools
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from touchline.sources.files import remove_temp_dir

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
BROADCAST_BYTES_CONF = "spark.touchline.broadcastBytes"
CHUNK_ROWS_CONF = "spark.touchline.chunkRows"
TASK_ROWS_CONF = "spark.touchline.taskRows"
SORT_ROWS_CONF = "spark.touchline.sortRows"
FIT_PATTERNS_CONF = "spark.touchline.fitPatterns"
MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = threading.Lock()

T = TypeVar("T")


def build_session(app_name: str = "touchline") -> SparkSession:
    """Build the CLI's Spark session. Master, memory and partitions come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config(
            "spark.sql.optimizer.dynamicPartitionPruning.reuseBroadcastOnly", "false"
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured table size, in bytes, to broadcast or sort without chunking."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 * 2**20)))


def get_chunk_rows(spark: SparkSession) -> int:
    """Return the chunk size, in rows, used to split large groups in windows and joins."""
    return int(spark.conf.get(CHUNK_ROWS_CONF, "65536"))


def heap_bytes(spark: SparkSession) -> int:
    """Return the smaller of the driver and executor heap sizes, which bounds a model's size."""
    driver_heap = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    sc = spark._jsc.sc()
    return (
        driver_heap if sc.isLocal() else min(driver_heap, sc.executorMemory() * 2**20)
    )


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum group size, in rows, that a Python task may hold in memory."""
    return int(spark.conf.get(TASK_ROWS_CONF, "250000"))


def get_sort_partition_rows(spark: SparkSession) -> int:
    """Return the target average row count per partition when shuffling for a sort."""
    return int(spark.conf.get(SORT_ROWS_CONF, "400000"))


def get_max_fit_patterns(spark: SparkSession) -> int:
    """Return the per-task limit on distinct binned rows (about 60 bytes each) for tree fitting."""
    return int(spark.conf.get(FIT_PATTERNS_CONF, "4000000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution cannot resize.

    Spark's default is too high for one machine, so local mode falls back to `defaultParallelism`.
    """
    sc = spark.sparkContext
    if spark.conf.get(SHUFFLE_PARTITIONS_CONF, None) is None and sc.master.startswith(
        "local"
    ):
        return sc.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))


@contextlib.contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextlib.contextmanager
def preferring(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily set a session config value, unless it is already set."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def limit_arrow_batches(spark: SparkSession, max_bytes: int = 2 * 2**20) -> None:
    """Limit Arrow batches sent to Python to `max_bytes`, unless a limit is already configured.

    Spark reads this config at query execution time, so it is left set for the session.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, max_bytes)


def fixed_shuffle_partitions(spark: SparkSession) -> contextlib.AbstractContextManager:
    """Use `get_shuffle_partitions` state partitions for streams started in this context."""
    return setting(spark, SHUFFLE_PARTITIONS_CONF, get_shuffle_partitions(spark))


def limit_file_split_size(
    spark: SparkSession, max_bytes: int
) -> contextlib.AbstractContextManager:
    """Limit input partitions to `max_bytes` for file scans that run in this context."""
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() <= max_bytes:
        return contextlib.nullcontext()
    return setting(spark, MAX_PARTITION_BYTES_CONF, max_bytes)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    `spark.checkpoint.dir` must be accessible to all executors. It is optional only in local
    mode, which falls back to a temporary directory that lasts for the lifetime of the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        checkpoint_dir = _get_process_temp_dir().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir`, defaulting to a unique path under the checkpoint directory."""
    return out_dir or f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"


@contextlib.contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path under the checkpoint directory and delete it on exit."""
    temp_dir = resolve_output_dir(spark, None)
    try:
        yield temp_dir
    finally:
        remove_temp_dir(spark, temp_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and have Spark delete its upstream shuffle files immediately.

    Otherwise they remain until garbage collection and increase disk usage during later steps.
    """
    with _CONF_LOCK, setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        cleanup_enabled_df = df.select("*")
    return materialize(cleanup_enabled_df)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently to make use of idle cores.

    All steps run to completion, even if one of them fails.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="touchline-", ignore_cleanup_errors=True)
