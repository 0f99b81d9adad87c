"""Joins and comparisons for batch DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

# A hash table of two million 64-bit values uses well under 100 MB on each executor.
MAX_BROADCAST_VALUES = 2_000_000


def semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose join keys occur in ``right_df``, using null-safe equality."""
    return _null_safe_filter_join(left_df, right_df, keys, "left_semi")


def anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose join keys do not occur in ``right_df``, using null-safe equality."""
    return _null_safe_filter_join(left_df, right_df, keys, "left_anti")


def _null_safe_filter_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    keys_df = right_df.select(*(col(key).alias(f"_other_{key}") for key in keys))
    return left_df.join(
        keys_df, [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys], how
    )


def prefilter_for_join(
    df: DataFrame, keys_df: DataFrame, max_broadcast: int = MAX_BROADCAST_VALUES
) -> DataFrame:
    """Prefilter a large table for a join on the columns of ``keys_df``, keeping all matching rows.

    If ``keys_df`` has at most ``max_broadcast`` rows, their hashes are broadcast, so the table is
    scanned but only potential matches are shuffled. Otherwise, ``df`` is returned unchanged.
    """
    if keys_df.count() > max_broadcast:
        return df
    key_hash = xxhash64(*keys_df.columns)
    hashes_df = keys_df.select(key_hash.alias("_hash"))
    return df.join(broadcast(hashes_df), key_hash == col("_hash"), "left_semi")


def find_new_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    max_broadcast: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Return distinct incoming rows that are not in ``existing_df``, using null-safe equality.

    Both sides share a single aggregation, which partially deduplicates before the shuffle.
    """
    existing_df = prefilter_for_join(
        existing_df.select(*incoming_df.columns), incoming_df, max_broadcast
    )
    combined_df = incoming_df.withColumn("_held", lit(False)).union(
        existing_df.withColumn("_held", lit(True))
    )
    flagged_df = combined_df.groupBy(*incoming_df.columns).agg(
        F.max("_held").alias("_held")
    )
    return flagged_df.filter(~col("_held")).drop("_held")
