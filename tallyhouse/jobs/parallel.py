"""Run a job's independent writes concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run Spark ``actions`` concurrently, wait for all of them, and return their results in order.

    This lets one action use the cores left idle by another's final stage. The actions inherit the
    caller's job group and tags. The first failure in submission order is re-raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
