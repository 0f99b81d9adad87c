"""Spark session creation and scoped configuration overrides."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MIB = 1024 * 1024

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default encoding, this one has statistics that let timestamp filters skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    # Otherwise each stream would recompile the same code and start its own Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Lets a task write to several partition directories concurrently instead of sorting first.
CONCURRENT_WRITERS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# By default, AQE splits a join partition only at five times the median size, and only if that adds
# no shuffle. With few partitions, even a key with a third of all rows stays below that threshold.
SPLIT_SKEWED_JOINS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Cluster sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if is_single_machine(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        # With Spark's default, a stream would commit 200 state partitions in every micro-batch.
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings inside the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the settings that are not explicitly configured on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def splitting_skewed_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Let AQE split skewed join partitions across tasks for joins run inside the block."""
    return scoped_settings(spark, filter_unset_settings(spark, SPLIT_SKEWED_JOINS))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions inside the block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Sequence[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, for Spark jobs too small to use all cores."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the session."""
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def partitions_for(spark: SparkSession, data_bytes: float) -> int:
    """Choose a partition count for work that AQE cannot resize, such as streaming state.

    Small inputs get one partition per 2 MiB, up to one per core. Larger inputs get one per 64 MiB,
    up to four times the cluster's parallelism.
    """
    cores = spark.sparkContext.defaultParallelism
    target_partitions = max(
        2, min(data_bytes / (2 * MIB), cores), data_bytes / (64 * MIB)
    )
    return min(math.ceil(target_partitions), 4 * get_parallelism(spark))
