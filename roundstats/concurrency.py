"""Helpers for submitting independent Spark jobs concurrently, as MLlib tuning does, and for sizing partitions."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

_LEAST_ROWS_PER_TASK = 20_000
_MOST_ROWS_PER_TASK = 500_000

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run `job` for each item in the caller's job group and scheduler pool, and return the results in order.

    Concurrent jobs keep the cluster busy while one of them plans its next stage or waits on a straggler task.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run the given jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that lets each task sort in memory and, given enough rows, uses every core.

    The minimum is two, because Spark does not treat a single partition as partitioned by key.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _LEAST_ROWS_PER_TASK
    )
    return max(2, parallelism, math.ceil(n_rows / _MOST_ROWS_PER_TASK))
