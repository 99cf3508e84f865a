"""Spark session creation and concurrent job submission."""

import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The last four settings reduce overhead for small jobs by avoiding partition discovery jobs,
# codegen recompilation, per-session class loading, and call site capture for every column.
LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session. On a cluster, configure Spark through spark-submit."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("closebell")
    return builder.config(map={**LOCAL_SETTINGS, **(settings or {})}).getOrCreate()


def job_session() -> SparkSession:
    """Return the active session, falling back to the spark-submit session, then a local one."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return SparkSession.getActiveSession() or local_session()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    Each step can use task slots that the others leave idle. If a step fails, the others finish
    before its exception is raised, so no write is still in progress when the caller handles it.
    """
    inherit_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_properties(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[..., Any], *iterables: Iterable
) -> list[Any]:
    """Map ``func`` over equal-length iterables using ``run_concurrently``."""
    return run_concurrently(
        spark, *(partial(func, *args) for args in zip(*iterables, strict=True))
    )
