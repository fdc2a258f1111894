"""Utilities for Spark sessions, scratch storage, caching and materialization."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from types import ModuleType
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from dueboard.folders import Folder

T = TypeVar("T")
R = TypeVar("R")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
ROWS_PER_TASK_SETTING = "spark.dueboard.rowsPerTask"

_DEFAULT_ROWS_PER_TASK = 250_000
_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions from very large mailboxes, even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Workbooks are many small files; the default 4 MB open cost would limit a task to 32 files.
    "spark.sql.files.openCostInBytes": "256k",
    # A single job run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The library also works with any session."""
    builder = SparkSession.builder.appName("dueboard")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, as set by ``spark.checkpoint.dir``.

    Falls back to the SparkContext checkpoint directory, then to a warehouse subdirectory. On a
    cluster, a directory must be configured if the warehouse is on a local disk, which the
    executors cannot access.
    """
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return configured_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if not _is_local(spark) and Folder(spark, warehouse_dir).uri().startswith("file:"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"{warehouse_dir.rstrip('/')}/dueboard-scratch"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the checkpoint directory as Parquet and read it back.

    The result has truncated lineage, survives executor loss, and has accurate size statistics,
    so Spark broadcasts it only if it is actually small.
    """
    return _round_trip_parquet(
        df, new_scratch_path(df.sparkSession, label), df.sparkSession
    )


@contextmanager
def materialized(
    df: DataFrame, read_session: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Context manager version of ``materialize`` that deletes the files on exit.

    The data is read back with ``read_session``, which defaults to the session of ``df``.
    """
    spark = read_session or df.sparkSession
    with Folder(spark, get_checkpoint_dir(spark)).temporary() as temp_dir:
        yield _round_trip_parquet(df, temp_dir.path, spark)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` for the duration of a ``with`` block. Lost blocks are recomputed."""
    if df.is_cached:
        yield df
        return
    # Allow adaptive query execution (AQE) to coalesce the small partitions of a cached plan.
    aqe_settings = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with settings_applied(df.sparkSession, aqe_settings):
        df.persist()
    try:
        force_evaluation(df)
        yield df
    finally:
        df.unpersist()


def force_evaluation(df: DataFrame) -> None:
    """Evaluate ``df`` for its side effects by writing to the no-op sink."""
    df.write.format("noop").mode("append").save()


def run_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark actions concurrently, waiting for all before raising any error."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], None]) -> Iterator[None]:
    """Run a Spark action in a background thread during a ``with`` block and wait for it on exit."""
    with ThreadPoolExecutor() as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
    future.result()


def default_partition_count(spark: SparkSession) -> int:
    """Return the partition count for work that AQE cannot size: Python tasks and streaming state.

    Uses the larger of the shuffle partition setting and the core count, since a cluster may
    scale out. Local mode cannot, so there the count is capped at twice the number of cores.
    """
    cores = spark.sparkContext.defaultParallelism
    num_partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores)
    return min(num_partitions, 2 * cores) if _is_local(spark) else num_partitions


def partition_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a partition count targeting ``spark.dueboard.rowsPerTask`` rows per partition.

    The result is at least ``default_partition_count``. Use this for stages that need far more
    memory than their shuffle size, which is what AQE uses to size partitions.
    """
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )
    return max(default_partition_count(spark), ceil(row_count / rows_per_task))


def register_pickle_by_value(module: ModuleType) -> None:
    """Pickle a self-contained module by value so that it ships with the tasks that use it.

    Executors then need only PySpark and Arrow, not an installation of this package.
    """
    cloudpickle.register_pickle_by_value(module)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def _round_trip_parquet(
    df: DataFrame, path: str, read_session: SparkSession
) -> DataFrame:
    df.write.parquet(path)
    return read_session.read.schema(df.schema).parquet(path)
