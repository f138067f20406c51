"""Helpers for creating a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when that adds an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A multi-stage job generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a fact table's monthly partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Recording the Python call site of every Column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MAX_PARALLEL_ACTIONS = 10


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on them, so any session works."""
    builder = SparkSession.builder.appName("millwright").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    Returns the results in input order. If any action fails, the first error is raised after all have finished.
    """
    with ThreadPoolExecutor(_MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
