"""Spark session configuration and helpers for running independent actions concurrently."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark reports average shuffle block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Iterative jobs and grid searches run more distinct plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streaming queries keep every event id in state, so store it on disk rather than on the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. If `master` is omitted, defer to spark-submit."""
    builder = SparkSession.builder.appName("latentshelf").config(
        map={**SPARK_CONFIG, **(config_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently, taken from its default parallelism."""
    return spark.sparkContext.defaultParallelism


def choose_task_count(
    spark: SparkSession, total_work: int, min_per_task: int, max_per_task: int
) -> int:
    """Choose a task count that respects `max_per_task`, rounding up to full waves as far as `min_per_task` allows."""
    min_tasks = max(1, math.ceil(total_work / max_per_task))
    n_cores = get_core_count(spark)
    return max(
        min_tasks,
        min(math.ceil(min_tasks / n_cores) * n_cores, total_work // min_per_task),
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 8
) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    The actions inherit the caller's job group, scheduler pool and context. The first failure is raised once
    running actions have finished; pending actions are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
