"""Ordering and ranking operators that avoid sorting all rows of a key in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from millrace.session import get_parallelism
from millrace.storage.folders import save


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, using map-side partial aggregation."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return (
        rows.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*rows.columns)
    )


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based rank in ``place``.

    For limits of up to 1000, Spark applies the limit in each task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(col("place") <= limit)


def with_position(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    staging_dir: str,
    weight: str | None = None,
) -> DataFrame:
    """Add a global 1-based row number. The result reads from the new directory ``staging_dir``.

    Rows are range-partitioned by ``order_by``, numbered in parallel and materialized, which fixes
    the sampled partition bounds. Only the per-partition counts are then accumulated and broadcast.

    With a ``weight`` column, the position is the cumulative weight including the current row.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
    indexed_df = sorted_df.withColumns(id_cols)
    size = count("*")
    if weight is not None:
        size = F.sum(weight)
        indexed_df = indexed_df.withColumn(
            "_row", size.over(Window.partitionBy("_range").orderBy("_row"))
        )
    staged_df = save(indexed_df, staging_dir)
    stats_df = staged_df.groupBy("_range").agg(
        size.alias("n"), F.max("_row").alias("last")
    )
    offset = F.sum("n").over(Window.orderBy("_range")) - col("last")
    joined_df = staged_df.join(
        broadcast(stats_df.select("_range", offset.alias("_shift"))), "_range"
    )
    return joined_df.select(*rows.columns, (col("_row") + col("_shift")).alias(name))


def with_count_at_most(
    rows: DataFrame, name: str, array_col: str, value_col: str, max_size: int
) -> DataFrame:
    """Add the count of elements <= ``value_col`` in a sorted array, or 0 for a null array.

    Uses a binary search with one projection per step. Unlike a higher-order function, it stays
    in generated code, where an array from a broadcast table is not copied for each row.
    """
    rows = rows.withColumn(name, lit(0))
    for power in reversed(range(max_size.bit_length())):
        next_count = col(name) + (1 << power)
        is_at_most = get(array_col, next_count - 1) <= col(value_col)
        rows = rows.withColumn(name, when(is_at_most, next_count).otherwise(col(name)))
    return rows


def with_successor(
    rows: DataFrame, keys: Sequence[str], order_col: str, name: str
) -> DataFrame:
    """Add the next greater value of ``order_col`` per key, or null for the last row.

    The keys and ``order_col`` must be non-null and unique in combination.

    A fixed-size, hash-based sample of rows provides boundaries that split each key into buckets.
    A key gets boundaries in proportion to its row count, which keeps buckets small. Buckets are
    sorted independently. Each boundary is an actual row, so it is the successor of the last row
    in the preceding bucket.
    """
    num_boundaries = 4 * get_parallelism(rows.sparkSession)
    row_hash = xxhash64(*keys, order_col)
    boundaries_df = (
        rows.groupBy(pmod(row_hash, lit(num_boundaries)))
        .agg(min_by(struct(*keys, order_col), row_hash).alias("_row"))
        .select("_row.*")
        .groupBy(*keys)
        .agg(sort_array(collect_list(order_col)).alias("_fences"))
    )
    joined_df = rows.join(broadcast(boundaries_df), list(keys), "left")
    indexed_df = with_count_at_most(
        joined_df, "_passed", "_fences", order_col, num_boundaries
    )
    bucketed_df = indexed_df.select(
        *rows.columns, get("_fences", "_passed").alias("_fence")
    )
    next_value = lead(order_col).over(
        Window.partitionBy(*keys, "_fence").orderBy(order_col)
    )
    return bucketed_df.withColumn(name, coalesce(next_value, "_fence")).drop("_fence")


def max_before(rows: DataFrame, time_col: str, value_col: str, name: str) -> DataFrame:
    """For each distinct timestamp, return the maximum ``value_col`` over strictly earlier rows.

    Hours are processed in parallel. Only the hourly maxima go through the global window.
    """
    max_df = rows.groupBy(time_col).agg(F.max(value_col).alias("_peak"))
    max_df = max_df.withColumn("_hour", floor(unix_seconds(time_col) / 3600))
    prior_hours = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    prior_max_df = (
        max_df.groupBy("_hour")
        .agg(F.max("_peak").alias("_peak"))
        .select("_hour", F.max("_peak").over(prior_hours).alias("_carried"))
    )
    prior_rows = (
        Window.partitionBy("_hour")
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        max_df.withColumn("_within", F.max("_peak").over(prior_rows))
        .join(prior_max_df, "_hour")
        .select(time_col, greatest("_within", "_carried").alias(name))
    )
