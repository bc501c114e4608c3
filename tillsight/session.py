"""Spark session defaults and a helper to run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect query results.
DEFAULT_SETTINGS = {
    # Split skewed partitions in joins and partitioned writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Without this, shuffle block sizes are averaged above 2000 partitions, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Avoid sorting payments in joins where the other side's partitions are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    # Hash-aggregate the sketches for every month and industry instead of sorting payments.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Report runs and micro-batches cycle through far more generated classes than the default 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Settings passed here or to spark-submit override the defaults."""
    overrides = [("spark.ui.showConsoleProgress", "false"), *(settings or {}).items()]
    # SparkConf can only read spark-submit settings once the JVM is running.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAppName("tillsight").setAll(overrides)
    for name, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(name, value)
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` on each item in a thread pool, so that small Spark jobs share the cluster.

    Calls inherit the caller's job group, scheduler pool and scratch scope. The first failure
    in item order is raised after all calls have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
