"""Spark session setup, shared scratch storage, and concurrent execution of independent jobs."""

import atexit
import io
import shutil
import sys
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from typing import Any, TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelane.storage.files import FileSystem

SHARED_DIR_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

# Settings that Spark reads only when a session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The jobs reuse a few hundred query plans, so cache and share their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Above 2,000 shuffle partitions Spark records only average block sizes, which would hide skew from a busy day.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}
# Without its native library Hadoop spawns a process for every local file, which vfork makes cheaper.
LOCAL_LINUX_JVM_OPTIONS = "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=vfork"

# Performance settings that don't affect results. Each is applied only if it isn't already set.
TUNING_SETTINGS = {
    # The JVM won't JIT-compile methods above this size, which casting all-string files would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let a task that writes to only a few partitions stream its rows instead of sorting and spilling them.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}
LOCAL_TUNING_SETTINGS = {
    # In local mode, launching a partition discovery job costs more than listing the directories directly.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "500",
}
CLUSTER_TUNING_SETTINGS = {
    # Keep streaming state that never expires on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

Item = TypeVar("Item")
Result = TypeVar("Result")
DataFrameWithMetrics = tuple[DataFrame, dict[str, Any]]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()
_ship_library_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("farelane").config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
        if _is_local(master) and sys.platform == "linux":
            builder = builder.config(
                "spark.driver.defaultJavaOptions", LOCAL_LINUX_JVM_OPTIONS
            )
    return builder.config(map=dict(settings or {})).getOrCreate()


def apply_tuning_settings(spark: SparkSession) -> None:
    """Apply the tuning settings that aren't already set on the session."""
    for setting, value in (
        TUNING_SETTINGS
        | (
            LOCAL_TUNING_SETTINGS
            if _is_local(spark.sparkContext.master)
            else CLUSTER_TUNING_SETTINGS
        )
    ).items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate tables, which must be accessible to every executor.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only a local session may leave it unset,
    falling back to a temporary directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not _is_local(sc.master):
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="farelane-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Ship this package to executors so tasks can import it. Skipped when run from an archive, which Spark has."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_library_lock:
        if sc in _contexts_with_library or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        fs = FileSystem(spark, path)
        fs.create(path, buffer.getvalue())
        sc.addPyFile(fs.qualified(path))
        _contexts_with_library.add(sc)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique scratch path and delete it on exit."""
    path = new_scratch_path(spark, label)
    try:
        yield path
    finally:
        FileSystem(spark, path).remove(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back.

    The result survives executor loss, has truncated lineage, and has size statistics that
    Spark can use to decide whether to broadcast it.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: Column
) -> DataFrameWithMetrics:
    """Like :func:`materialize`, but also compute the named aggregates in the same pass."""
    return _write_and_reload_with_metrics(
        rows, new_scratch_path(rows.sparkSession, label), metrics
    )


@contextmanager
def materialized_briefly(
    rows: DataFrame, label: str, /, **metrics: Column
) -> Iterator[DataFrameWithMetrics]:
    """Like :func:`materialize_with_metrics`, but delete the copy on exit so long-running jobs don't leak storage."""
    with temporary_folder(rows.sparkSession, label) as path:
        yield _write_and_reload_with_metrics(rows, path, metrics)


class Scratch:
    """Context manager that stores intermediate tables in the shared directory and deletes them on exit.

    Data needed after the ``with`` block must be written elsewhere first, for example by :func:`materialize`.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._folder = new_scratch_path(spark, label)
        self._files = FileSystem(spark, self._folder)
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._files.remove(self._folder)

    def store(self, rows: DataFrame) -> DataFrame:
        return self.store_measuring(rows)[0]

    def store_measuring(
        self, rows: DataFrame, /, **metrics: Column
    ) -> DataFrameWithMetrics:
        path = f"{self._folder}/{uuid.uuid4().hex}"
        stored_df, metric_values = _write_and_reload_with_metrics(rows, path, metrics)
        self._paths[stored_df] = path
        return stored_df, metric_values

    def advance(self, rows: DataFrame, /, **metrics: Column) -> DataFrameWithMetrics:
        """Checkpoint an iteration and delete all earlier tables. Outside a ``with`` block, the last one is kept."""
        previous_dfs = list(self._paths)
        result = self.store_measuring(rows, **metrics)
        for stored_df in previous_dfs:
            self.release(stored_df)
        return result

    def release(self, stored_df: DataFrame) -> None:
        """Delete a table that is no longer needed."""
        self._files.remove(self._paths.pop(stored_df))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on the items concurrently, so one job's straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def _is_local(master: str) -> bool:
    return master.startswith("local")


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_and_reload_with_metrics(
    rows: DataFrame, path: str, metrics: Mapping[str, Column]
) -> DataFrameWithMetrics:
    if not metrics:
        return _write_and_reload(rows, path), {}
    observation = Observation()
    stored_df = _write_and_reload(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        path,
    )
    return stored_df, observation.get
