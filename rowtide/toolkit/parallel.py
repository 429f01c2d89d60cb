"""Helpers that improve cluster utilization for small jobs and scans."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_CONCURRENT_ACTIONS = 8
_MAX_TASKS_PER_SPLIT = 8
_MIN_TASK_BYTES = 256 * 1024


def run_concurrently(*actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results.

    All actions finish before the first failure, if any, is raised.
    """
    inherit_context = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(inherit_context(action)) for action in actions]
    return [future.result() for future in futures]


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle, ahead of expensive per-row work.

    A scan that already has enough splits, as any large one does, is returned unchanged.
    """
    splits = scan.rdd.getNumPartitions()
    cores = scan.sparkSession.sparkContext.defaultParallelism
    tasks = min(
        cores,
        splits * _MAX_TASKS_PER_SPLIT,
        estimate_size_bytes(scan) // _MIN_TASK_BYTES,
    )
    return scan.repartition(tasks) if tasks > 2 * splits else scan


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a Spark job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
