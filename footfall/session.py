"""Spark session settings. These only tune performance; all jobs are correct on a default session."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with a hot key compress well, so partition size understates the processing cost.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let streaming and iterative jobs reuse generated code instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Reference count of active `preferring` blocks per session and setting.
_preferences: Counter[tuple[int, str]] = Counter()
_preferences_lock = Lock()


def build_session(
    app_name: str = "footfall",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, skipping any that the user has set explicitly.

    Blocks may overlap across threads; a setting is unset when the last block using it exits.
    """
    session_id = id(spark)
    with _preferences_lock:
        keys = [
            k
            for k in settings
            if _preferences[session_id, k] or spark.conf.get(k, None) is None
        ]
        for key in keys:
            spark.conf.set(key, settings[key])
            _preferences[session_id, key] += 1
    try:
        yield
    finally:
        with _preferences_lock:
            for key in keys:
                _preferences[session_id, key] -= 1
                if not _preferences[session_id, key]:
                    del _preferences[session_id, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
