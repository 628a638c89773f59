"""Run independent writes concurrently on the cluster."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel[Result](
    spark: SparkSession, *jobs: Callable[[], Result]
) -> list[Result]:
    """Run each job in its own thread and return the results. Exceptions propagate only after all jobs finish."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
