"""Helpers for materializing, sampling and joining DataFrames in multi-pass jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, min_by, struct, xxhash64

from millrace.llm.batches import temp_column_name
from millrace.session import splitting_skewed_joins
from millrace.storage.folders import save
from millrace.storage.workspace import create_workspace, scratch_workspace

# With a few numeric columns per row, this limit gives a hash table of about 50 MB.
MAX_BROADCAST_ROWS = 500_000

# Materializes a DataFrame by writing it to shared storage and reading it back.
Store = Callable[[DataFrame], DataFrame]


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function to materialize tables that survive executor loss and are deleted on exit.

    Within the context, joins between materialized tables split skewed keys across tasks.
    """
    table_ids = count()
    with scratch_workspace(spark) as scratch_dir, splitting_skewed_joins(spark):
        yield lambda rows: save(rows, f"{scratch_dir}/{next(table_ids)}")


def persist_result(rows: DataFrame) -> DataFrame:
    """Materialize rows that a job's result depends on, so they outlive its intermediate tables."""
    return save(rows, f"{create_workspace(rows.sparkSession)}/rows")


def broadcast_if_small(materialized: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is within the row limit."""
    return (
        broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def join_by_key(
    rows: DataFrame, key: Column, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a materialized table with one row per ``key``, using null-safe equality.

    Non-key columns of ``lookup`` overwrite any with the same name, except in semi and anti joins.
    """
    left_key = temp_column_name()
    right_key = temp_column_name()
    payload = temp_column_name()
    value_columns = (
        []
        if how in ("semi", "anti")
        else [name for name in lookup.columns if name != "key"]
    )
    right = lookup.select(
        col("key").alias(right_key), struct(*value_columns).alias(payload)
    )
    join_condition = col(left_key).eqNullSafe(col(right_key))
    joined = rows.withColumn(left_key, key).join(
        broadcast_if_small(right), join_condition, how
    )
    unpacked = joined.withColumns({name: col(payload)[name] for name in value_columns})
    return unpacked.drop(left_key, right_key, payload)


def apply_dedup_decisions(
    rows: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Apply materialized decisions: keep one row per ``key`` marked ``kept`` and drop the others.

    Rows without a decision pass through unchanged, so only duplicate rows are aggregated.
    """
    unmatched = join_by_key(rows, key, decisions, "anti")
    kept_keys = decisions.filter("kept")
    if kept_keys.isEmpty():
        return unmatched
    row_struct = struct("*")
    min_hash_row = min_by(row_struct, xxhash64(row_struct.cast("string"))).alias("row")
    deduplicated = (
        join_by_key(rows, key, kept_keys, "semi")
        .groupBy(key.alias("key"))
        .agg(min_hash_row)
    )
    return unmatched.union(deduplicated.select("row.*"))


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest key hashes, ordered by hash."""
    normalized_hash = xxhash64(key) / 2.0**64 + 0.5
    fraction = 2 * max_rows / max(rows.count(), 1)
    return (
        rows.filter(normalized_hash <= fraction)
        .orderBy(normalized_hash)
        .limit(max_rows)
    )
