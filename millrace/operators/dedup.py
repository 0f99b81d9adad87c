"""Streaming deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, session_window, struct, xxhash64

from millrace.functions.times import format_interval
from millrace.operators.skew import SALT_BUCKETS
from millrace.operators.windows import Windows, in_windows, with_bounds, with_watermark


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Keep one arbitrary, complete row per key. Null keys compare equal.

    Streaming deduplication shuffles all rows of a key to one task without partial aggregation.
    To limit skew, a first pass salts each key by ``salt_columns``, which should distinguish its
    rows, so the second pass sees at most ``salt_buckets`` rows per key. Set ``salt_buckets`` to 1
    to skip the first pass when the input is known to have no hot keys.
    """
    if df.isStreaming and salt_buckets > 1:
        df = (
            _with_salt(df, salt_columns, salt_buckets)
            .dropDuplicates([*keys, "_slice"])
            .drop("_slice")
        )
    return df.dropDuplicates(list(keys))


def deduplicate_per_window(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    windows: Windows,
    salt_columns: Sequence[str],
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Keep one row per key and window, emitted as soon as it arrives."""
    windowed_df = in_windows(df, time_column, windows)
    return with_bounds(
        deduplicate(windowed_df, [*keys, "window"], salt_columns, salt_buckets)
    )


def first_per_session(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    gap: timedelta,
    watermark_delay: timedelta,
) -> DataFrame:
    """Return the earliest row per key and session, where consecutive rows are at most ``gap`` apart.

    The row is returned as ``first``, a struct of the time and non-key columns; ties go to the
    smallest struct. The result is independent of batch boundaries. A stream emits the row and
    evicts its state once the watermark passes the last duplicate's time plus ``gap``.
    """
    value_columns = [name for name in df.columns if name not in (*keys, time_column)]
    session = session_window(time_column, format_interval(gap))
    first_row = F.min(struct(time_column, *value_columns)).alias("first")
    return (
        with_watermark(df, time_column, watermark_delay)
        .groupBy(*keys, session)
        .agg(first_row)
    )


def _with_salt(
    df: DataFrame, salt_columns: Sequence[str], salt_buckets: int
) -> DataFrame:
    return df.withColumn("_slice", pmod(xxhash64(*salt_columns), lit(salt_buckets)))
