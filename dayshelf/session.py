"""Spark session set-up and concurrent submission of independent jobs."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A refresh compiles several hundred classes; with the default of 100 it would keep recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Raw data compresses so well that the default minimum split size, 4 MiB, holds close to a million rows to parse.
    "spark.sql.files.openCostInBytes": "256k",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

STORAGE_SETTINGS = {
    # Without this, shuffle files from completed writes accumulate until their plans are garbage collected.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A movement row takes about 5 bytes on disk, 20 in a shuffle and 200 in memory. With Spark's default sizes, one
    # task would read all files of a large tenant, and every sort and aggregation would spill.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # A task that writes to few partition directories keeps a writer open for each, avoiding a sort by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}
# A Parquet file can only be split across tasks at row group boundaries.
WRITE_OPTIONS = {"parquet.block.size": str(8 << 20)}

_settings_lock = Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_temporary_setting_keys: dict[SparkSession, list[str]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; resource sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("dayshelf").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY,
            _parallelism_settings(spark)[_LISTING_PARALLELISM_KEY],
        )
    return spark


@contextmanager
def storage_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any :data:`STORAGE_SETTINGS` that are not already set on the session.

    The settings don't affect results. Contexts may overlap across threads; the last one to exit unsets the settings.
    """
    with _settings_lock:
        if not _active_context_counts[spark]:
            settings = STORAGE_SETTINGS | _parallelism_settings(spark)
            _temporary_setting_keys[spark] = [
                key for key in settings if spark.conf.get(key, None) is None
            ]
            for key in _temporary_setting_keys[spark]:
                spark.conf.set(key, settings[key])
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                for key in _temporary_setting_keys.pop(spark):
                    spark.conf.unset(key)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small jobs don't leave the cluster idle.

    Returns the results in step order. Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _parallelism_settings(spark: SparkSession) -> dict[str, int]:
    cores = spark.sparkContext.defaultParallelism
    return {
        # By default, listing many directories starts one task per directory.
        _LISTING_PARALLELISM_KEY: max(32, cores),
        # Adaptive execution can coalesce shuffle partitions but not split them, so start with many small ones.
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            64 * cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
    }
