"""SparkSession defaults and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tidyledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, overridden by `settings`."""
    conf = SparkConf().setAll(
        list({**RECOMMENDED_SETTINGS, **(settings or {})}.items())
    )
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, so that one job's stragglers do not leave the cluster idle.

    Waits for all actions to finish before returning or raising, so a retry never races an in-flight write.
    """
    with ThreadPoolExecutor(max_workers=16) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
