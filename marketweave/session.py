"""SparkSession setup, temporary config overrides and concurrent job execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming and iterative jobs repeatedly generate the same plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "marketweave",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which the library requires."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``options`` to the session. Streams started in the block retain them."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Actions inherit the caller's context and job group, so stopping a stream cancels them. If one
    fails, its exception is raised after the others finish.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


@contextmanager
def in_background(spark: SparkSession, action: Callable[[], object]) -> Iterator[None]:
    """Run a Spark action in a background thread and wait for it when the block exits."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
    future.result()
