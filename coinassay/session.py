"""Spark session setup and helpers for materializing intermediate results in a shared directory."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from coinassay.storage import files

T = TypeVar("T")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Duplicate keys are valid JSON, but Spark rejects them by default. When allowed, the last value is used.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# These settings do not affect results; they speed up jobs and make the output files easier to read.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Starting a streaming query clones the session. With isolation, each clone would recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, directory listing and task startup are cheap, and GC pauses are acceptable.
LOCAL_MODE_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.sql.ui.explainMode": "simple",
    "spark.buffer.pageSize": "4m",
}

MAX_FILES_PER_CORE = 16

# Maps each DataFrame returned by ``materialize`` to its backing directory.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    local_settings = LOCAL_MODE_SETTINGS if master and _is_local_mode(master) else {}
    builder = SparkSession.builder.appName("coinassay")
    builder = builder.config(
        map={**JSON_SETTINGS, **SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local_mode(master: str) -> bool:
    return master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local_mode(sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="coinassay-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``rows`` to the shared directory and read them back, so they survive executor loss.

    Unlike a checkpoint, the result starts a new plan with accurate size statistics; an inherited estimate
    would be squared by each self-join in a loop. Also returns the metrics observed during the write: the
    row count, under ``rows``, and any additional ``metrics``.
    """
    spark = rows.sparkSession
    observation = Observation()
    path = new_scratch_path(spark, "rows")
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    rows.observe(observation, count("*").alias("rows"), *metric_columns).write.parquet(
        path
    )
    materialized = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized] = path
    return materialized, observation.get


def materialize_small(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a shuffle result that is small relative to its partition count.

    If the shuffle partition count is very high, repartition to one file per core to avoid many small files.
    """
    spark = rows.sparkSession
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_overpartitioned = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) > MAX_FILES_PER_CORE * cores
    )
    return materialize(
        rows.repartition(cores) if is_overpartitioned else rows, **metrics
    )


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete ``materialize`` outputs, ignoring other DataFrames. Call only after all dependent results are written."""
    for df in dfs:
        if path := _MATERIALIZED_PATHS.pop(df, None):
            files.remove(df.sparkSession, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on executor disks for the duration of the context. Lost partitions are recomputed.

    The cache is populated eagerly, because concurrent scans would each compute any uncached partitions.
    """
    try:
        rows.persist(StorageLevel.DISK_ONLY).select().write.format("noop").mode(
            "append"
        ).save()
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently, waiting for all of them to finish before raising the first failure."""
    # A new thread has no active session, so Spark would compare its plans using default settings and miss the cache.
    set_active_session = getattr(
        spark._jvm, "org.apache.spark.sql.SparkSession"
    ).setActiveSession
    with ThreadPoolExecutor(
        len(jobs), initializer=set_active_session, initargs=(spark._jsparkSession,)
    ) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
