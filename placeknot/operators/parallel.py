"""Helpers that improve cluster utilization for small jobs and inputs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Event
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return results in order. Skip pending actions after a failure."""
    failed = Event()

    def run_unless_failed(action: Callable[[], Any]) -> Any:
        try:
            return None if failed.is_set() else action()
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_unless_failed), action)
            for action in actions
        ]
        return [future.result() for future in futures]


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition the input only if it has fewer partitions than cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
