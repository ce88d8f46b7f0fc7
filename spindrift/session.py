"""SparkSession setup and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results; the library also works with an externally created session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 6


def build_session(
    app_name: str = "spindrift", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving master, memory and shuffle sizes to the cluster or caller."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL setting, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(key, previous_value)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply a Spark action to each item in a thread pool and return the results in input order.

    A single model fit or small write leaves most of the cluster idle between stages.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent job steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)
