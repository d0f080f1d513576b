"""Spark session setup, shared temporary storage and concurrent job execution."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.folders import Folder

Result = TypeVar("Result")

CHECKPOINT_DIR = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

# Mapped transforms build and compile many expressions. These settings cut that cost, but only apply to a new session.
STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
RUNTIME_DEFAULTS = {
    # Split skewed join partitions at lower thresholds, even if that introduces an extra shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows are expensive to process relative to their size, so even small files and shuffles are worth parallelizing.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Rows sent to Python workers contain whole files or texts, and each batch is copied several times in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # The JVM won't JIT-compile a larger method, and a wide mapping would generate one and run several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(app_name: str = "forecourt") -> SparkSession:
    """Get or create a session. The master, resource sizing and checkpoint directory come from the cluster config."""
    return tune_session(
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply :data:`RUNTIME_DEFAULTS` without overriding existing settings. They affect performance, not results."""
    apply_defaults(spark, RUNTIME_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply ``defaults`` to config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return spark.sparkContext.getCheckpointDir()


def create_temp_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create a temporary folder under the checkpoint root. The folder is deleted when the application exits."""
    folder = (
        Folder(spark, get_checkpoint_root(spark))
        / "forecourt"
        / f"{purpose}-{uuid.uuid4().hex}"
    )
    folder.file_system.mkdirs(folder.hadoop_path)
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary table and read it back, so the data is computed once and survives executor loss."""
    return _through_table(rows, create_temp_folder(rows.sparkSession, "table"))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    jobs = {str(index): partial(materialize, df) for index, df in enumerate(dfs)}
    return list(run_concurrently(dfs[0].sparkSession, jobs).values())


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Context manager version of :func:`materialize` that deletes the temporary table on exit."""
    folder = create_temp_folder(rows.sparkSession, "staged")
    try:
        yield _through_table(rows, folder)
    finally:
        folder.file_system.delete(folder.hadoop_path, True)
        folder.file_system.cancelDeleteOnExit(folder.hadoop_path)


def _through_table(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.parquet(folder.path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def once(job: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize ``job`` so that it runs on the first call. Concurrent callers block until the result is ready."""
    lock, cached_job = threading.Lock(), cache(job)

    def get_result() -> Result:
        with lock:
            return cached_job()

    return get_result


def run_concurrently(
    spark: SparkSession,
    jobs: Mapping[str, Callable[[], Result]],
    at_once: int = CONCURRENT_JOBS,
) -> dict[str, Result]:
    """Run independent Spark actions concurrently, so that one job's straggler tasks don't leave the cluster idle."""
    if at_once == 1 or len(jobs) == 1:
        return {name: job() for name, job in jobs.items()}
    with ThreadPoolExecutor(at_once) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
