"""SparkSession setup for the CLI and helpers for running jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings affect only performance and cleanup, not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillsight", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def get_min_storage_memory_bytes(spark: SparkSession) -> int:
    """Return a lower bound on the total storage memory across executors, in bytes."""
    executors = spark._jsc.sc().statusTracker().getExecutorInfos()
    sizes = sorted(executor.totalOnHeapStorageMemory() for executor in executors)
    # The driver is listed too but can't be identified, so drop the largest entry. The driver
    # caches data only when it is the sole entry.
    return sum(sizes[:-1] or sizes)


def run_concurrently(
    spark: SparkSession, *tasks: Callable[[], Result], max_workers: int | None = None
) -> list[Result]:
    """Run independent jobs, all at once or ``max_workers`` at a time; return results in order."""
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(
        max(len(tasks) if max_workers is None else max_workers, 1)
    ) as pool:
        futures = [pool.submit(with_session(task)) for task in tasks]
        return [future.result() for future in futures]
