"""Submit independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run ``jobs`` concurrently, so that small jobs do not leave the cluster idle, and return their results.

    Jobs inherit the caller's job group and scheduler pool. All jobs finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
