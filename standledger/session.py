"""Spark session configuration and helpers for running Spark jobs concurrently."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A flux row takes about four bytes in Parquet, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # One compile generates a few hundred classes, and the reports share most of them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Explain output and call-site capture are expensive for plans with a column per indicator.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "standledger") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, which do not affect results."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def parallelism(spark: SparkSession) -> int:
    """Return the target task count for a large stage, allowing for a cluster still scaling up."""
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return cores if is_local(spark) else max(cores, shuffle_partitions)


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap partition discovery parallelism to avoid one task per folder, unless already set."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, parallelism(spark))


def run_concurrently(
    spark: SparkSession, tasks: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently so that stragglers don't idle the cluster.

    Waits for all tasks before returning or raising. Tasks inherit the caller's job group.
    """
    if len(tasks) <= 1:
        return {key: task() for key, task in tasks.items()}
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(task))
            for key, task in tasks.items()
        }
    return {key: future.result() for key, future in futures.items()}


class ThreadSafeCache:
    """A cache that computes each key's value once, even under concurrent access."""

    def __init__(self) -> None:
        self._locks: dict[Hashable, threading.Lock] = {}
        self._values: dict = {}

    def get(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._values:
                self._values[key] = compute()
            return self._values[key]
