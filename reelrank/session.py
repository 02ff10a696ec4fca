"""Spark session configuration, the shared working directory, and concurrent job submission."""

from __future__ import annotations

import atexit
import contextvars
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The hottest keys are salted; adaptive query execution handles any remaining skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Reference count: a session appears once per active `eager_shuffle_cleanup` block that uses the override, in any thread.
_shuffle_cleanup_sessions: list[SparkSession] = []
_shuffle_cleanup_lock = threading.Lock()


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended configuration and any ``overrides`` applied."""
    return (
        SparkSession.builder.appName("reelrank")
        .config(map=SPARK_CONF | (overrides or {}))
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder that lasts as long as the program.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="reelrank-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for expensive stages: the number of shuffle partitions, but at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each query in the block ends, unless the session is configured otherwise.

    By default they remain until garbage collection runs on the driver, so they accumulate in iterative jobs.
    """
    with _shuffle_cleanup_lock:
        if (
            uses_override := spark in _shuffle_cleanup_sessions
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        ):
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
            _shuffle_cleanup_sessions.append(spark)
    try:
        yield
    finally:
        if uses_override:
            with _shuffle_cleanup_lock:
                _shuffle_cleanup_sessions.remove(spark)
                if spark not in _shuffle_cleanup_sessions:
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply ``func`` to each item in its own thread so the Spark jobs run concurrently, returning results in order."""
    items = list(items)
    with ThreadPoolExecutor(len(items) or 1) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(func),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]
