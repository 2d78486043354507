"""Spark session setup, column expression caching and concurrent job execution."""

from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, wraps
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Enable GB18030 encoding support in Spark's CSV reader.
    "spark.sql.legacy.javaCharsets": "true",
    # Capturing the Python call site of every column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. The library itself works with any session."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def built_once(build: Callable[[], Any]) -> Callable[[], Any]:
    """Cache the column expressions returned by ``build``, since building each one takes many JVM calls.

    The expressions reference JVM objects, so they are rebuilt when the SparkContext changes.
    """
    cached_build = lru_cache(maxsize=1)(lambda context: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Hashable, Callable[[], Any]]
) -> dict[Hashable, Any]:
    """Run independent Spark actions concurrently and return their results keyed by job name.

    The final stages of a report have few tasks, so running reports sequentially would leave executors idle.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}
