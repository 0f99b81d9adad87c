"""A rate source counter for testing jobs and sinks without input data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def live_counter(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """Return an unbounded stream of ``tick_value``, counting from 0, and ``tick_time``."""
    rate_df = spark.readStream.load(format="rate", rowsPerSecond=rows_per_second)
    return rate_df.select(
        col("value").alias("tick_value"), col("timestamp").alias("tick_time")
    )
