"""Shared helpers for streaming session window aggregations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.storage.filesystem import FileSystem
from millrace.storage.folders import read_folder


def read_with_open_sessions(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Union a stopped stream's closed sessions with ``transform`` applied to its open sessions."""
    closed_df = read_folder(spark, folder)
    if not FileSystem(spark).names(f"{checkpoint}/commits"):
        return closed_df
    open_df = spark.read.format("statestore").load(checkpoint).select("value.*")
    return closed_df.unionByName(transform(open_df))
