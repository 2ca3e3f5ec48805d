"""Spark session setup, per-task limits and concurrency helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


class TaskLimit(NamedTuple):
    """A per-task size limit that can be overridden in the Spark configuration."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the configured limit, or the default if unset."""
        value = int(spark.conf.get(self.setting, str(self.default)))
        if value < 2:
            raise ValueError(f"{self.setting} must be at least 2, not {value}")
        return value


# Maximum vectors per search task, rows per key in a join task, and ratings per ID in a fit task.
BLOCK_ROWS = TaskLimit("spark.earshot.blockRows", 1 << 17)
KEY_ROWS = TaskLimit("spark.earshot.keyRows", 10_000)
ID_RATINGS = TaskLimit("spark.earshot.idRatings", 1 << 19)

# Disable the Spark UI and progress bars, and reduce overhead for the many short jobs in a small run.
_LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_local_session(cores: int | str = "*", memory: str = "8g") -> SparkSession:
    """Get or create a local session. On a cluster, use the one configured by ``spark-submit``."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("earshot")
        .config("spark.driver.memory", memory)
        .config(map=_LOCAL_SETTINGS)
        .getOrCreate()
    )
    spark.conf.set("spark.sql.shuffle.partitions", get_task_slots(spark))
    return spark


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of concurrent task slots, based on Spark's default parallelism."""
    return spark.sparkContext.defaultParallelism


def ceil_div(dividend: int, divisor: int) -> int:
    """Return ``dividend / divisor`` rounded up to an integer."""
    return -(-dividend // divisor)


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item, submitting Spark jobs concurrently for better cluster utilization.

    Results are returned in input order. On failure, calls that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results."""
    return map_concurrently(spark, lambda step: step(), steps)
