"""SparkSession setup and concurrent execution of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Static settings that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With one class loader for all sessions, generated code is compiled once and then reused.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Runtime defaults, applied unless already set by the cluster or the caller.
TUNING_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Skew is detected by compressed size, and the rows of a hot key compress unusually well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use a shuffled hash join to avoid sorting facts when every dimension partition fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sketch aggregation falls back to sort-based aggregation above this many groups per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
}


def build_session(
    app_name: str = "reelcart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session tuned for the jobs. Leave ``master`` unset under ``spark-submit``.

    Any other session gives the same results. On large data, adaptive query execution must stay
    enabled (the default), since joins rely on it to split skewed partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    set_if_unset(spark, TUNING_SETTINGS)
    return spark


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the ``settings`` that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action on a few items concurrently, so small stages do not leave cores idle."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
