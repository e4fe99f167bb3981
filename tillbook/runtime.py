"""Utilities for Spark sessions, shared scratch storage and concurrent jobs."""

import atexit
import functools
import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

# Workers allocate arrays many times the batch size, so Spark's default of 64 MB is too large.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"

Item = TypeVar("Item")
Result = TypeVar("Result")

# Names of the folders created within each active `clearing_scratch` block.
_scratch_scopes: list[list[str]] = []

# Maps each DataFrame returned by `materialize` to the name of its backing folder.
_folder_names: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# DataFrames materialized by this thread in its innermost `temporary_tables` block.
_temporary_frames: ContextVar[list[DataFrame]] = ContextVar("temporary")


def create_local_session(
    cores: int = 8, memory: str = "8g", **settings: str
) -> SparkSession:
    """Create a local-mode session for development and tests."""
    defaults = {
        "spark.driver.memory": memory,
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Compile generated code once and reuse it across repeated jobs and micro-batches.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(cores),
        # Listing local folders on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tillbook")
    return builder.config(map=defaults | settings).getOrCreate()


def get_cli_session() -> SparkSession:
    """Return the active or `spark-submit` session, falling back to a local one."""
    if SparkSession.getActiveSession() or "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return create_local_session(os.cpu_count() or 1)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for repartitioning small inputs before expensive work.

    Adaptive query execution does not coalesce partitions when their count is set explicitly.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def configure_workers(spark: SparkSession) -> None:
    """Set low-memory defaults for Python workers and add this package to their PYTHONPATH.

    Existing session settings take precedence. The path only works for executors that share this
    checkout; others need the package installed.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    environment = spark.sparkContext.environment
    # Arrow's default allocator retains memory that NumPy could otherwise reuse.
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    folder = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return _get_temp_dir()


@functools.cache
def _get_temp_dir() -> str:
    folder = tempfile.mkdtemp(prefix="tillbook-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared folder."""
    name = f"tillbook-{label}-{uuid.uuid4().hex}"
    for scope in _scratch_scopes:
        scope.append(name)
    return f"{shared_folder(spark)}/{name}"


@contextmanager
def clearing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit. Consume job results inside the block."""
    _scratch_scopes.append([])
    try:
        yield
    finally:
        for name in _scratch_scopes.pop():
            Folder(spark, shared_folder(spark)).remove(name)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared folder and read it back, so the result survives executor loss.

    Unlike a checkpoint, a Parquet table is compressed, supports column pruning and provides
    accurate size statistics for downstream joins.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _folder_names[materialized_df] = path.rpartition("/")[2]
    _temporary_frames.get([]).append(materialized_df)
    return materialized_df


def materialize_with_cleanup(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate tables it materialized."""
    with temporary_tables():
        materialized_df = materialize(compute(), label)
        _temporary_frames.get().remove(materialized_df)
    _temporary_frames.get([]).append(materialized_df)
    return materialized_df


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables that this thread materialized inside the block."""
    materialized_dfs: list[DataFrame] = []
    token = _temporary_frames.set(materialized_dfs)
    try:
        yield
    finally:
        _temporary_frames.reset(token)
        release_materialized(*(df for df in materialized_dfs if df in _folder_names))


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. Do not read them again."""
    for df in dfs:
        spark = df.sparkSession
        Folder(spark, shared_folder(spark)).remove(_folder_names.pop(df))


@contextmanager
def job_pool(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits jobs to a session-aware thread pool; wait for them on exit."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        yield lambda job, *args: pool.submit(
            inheritable_thread_target(spark)(job), *args
        )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item concurrently, so small Spark jobs do not block each other.

    All jobs run to completion; the first error, if any, is raised afterwards.
    """
    with job_pool(spark) as submit:
        futures = [submit(job, item) for item in items]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently using `map_concurrently`."""
    return map_concurrently(spark, lambda step: step(), steps)
