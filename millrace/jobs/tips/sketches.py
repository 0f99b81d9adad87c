"""Approximate aggregations over the tip stream using fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import utc_day
from millrace.jobs.tips.records import select_tips
from millrace.operators.skew import find_frequent_keys
from millrace.storage.keyed import KeyedTable
from millrace.streaming import sinks
from millrace.streaming.settings import StreamSettings

# 2**14 buckets take 8 KiB and give a standard error of 0.8%.
USER_SKETCH_BITS = 14

# Far enough below 1% that sketch error cannot exclude a business with 1% of all tips.
HEAVY_HITTER_THRESHOLD = 0.008


def daily_user_sketches(records: DataFrame) -> DataFrame:
    """Compute the tip count and a HyperLogLog sketch of users per UTC arrival date."""
    tips = select_tips(records, "user_id", "received_at").dropna()
    # Hash the ID because the sketch ignores empty strings, which count as a user here.
    user_sketch = hll_sketch_agg(xxhash64("user_id"), USER_SKETCH_BITS)
    return tips.groupBy(utc_day("received_at").alias("day")).agg(
        count("*").alias("tip_count"), user_sketch.alias("users")
    )


def estimate_distinct_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, and merge the daily sketches for the ``all`` period."""
    periods = explode(array(col("day").cast("string"), lit("all")))
    return (
        daily_sketches.withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.sum("tip_count").alias("tip_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def track_heavy_businesses(
    records: DataFrame,
    table: KeyedTable,
    settings: StreamSettings,
    share: float = HEAVY_HITTER_THRESHOLD,
) -> StreamingQuery:
    """Maintain a table of businesses with approximately ``share`` or more of all tips so far."""
    heavy_hitters = find_frequent_keys(
        select_tips(records, "business_id"), "business_id", share
    )
    return sinks.to_snapshot(
        heavy_hitters.withColumnRenamed("approx_rows", "approx_tips"), table, settings
    )
