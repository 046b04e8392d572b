"""Spark session setup, job configuration and the cluster's shared directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from abasto.errors import ConfigurationError

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"
ROWS_PER_TASK = "spark.abasto.rowsPerTask"
BROADCAST_BYTES = "spark.abasto.broadcastBytes"
BATCH_BYTES = "spark.abasto.batchBytes"
CONCURRENT_JOBS = "spark.abasto.concurrentJobs"

DEFAULT_LIMITS = {
    ROWS_PER_TASK: 200_000,
    BROADCAST_BYTES: 32 * 1024**2,
    BATCH_BYTES: 256 * 1024**3,
    CONCURRENT_JOBS: 6,
}

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing and window functions are CPU-intensive, so even a small shuffle should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` override them."""
    builder = SparkSession.builder.appName("abasto")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def limit(spark: SparkSession, key: str) -> int:
    """Return the configured limit for ``key``, falling back to ``DEFAULT_LIMITS``."""
    return int(spark.conf.get(key, str(DEFAULT_LIMITS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ConfigurationError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="abasto-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/abasto/{name}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` in executor memory or on disk for the duration of the block.

    Unlike a checkpoint, the cache is columnar and preserves partitioning and ordering. Reads after
    the block recompute the data. A DataFrame that the caller already cached stays cached.
    """
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    try:
        frame.persist().count()
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(limit(spark, CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
