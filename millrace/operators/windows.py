"""Tumbling, sliding and session windows for both streaming and batch DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from millrace.functions.times import format_interval

BOUNDS = ("window_start", "window_end")


@dataclass(frozen=True)
class Windows:
    """Epoch-aligned windows with an inclusive start and an exclusive end.

    Attributes:
        length: The window duration.
        slide: The interval between window starts, or None for tumbling windows.
        delay: How far the watermark trails the latest event time. A stream evicts windows that end
            at or before the watermark and drops their late rows. If None, state is never evicted.
    """

    length: timedelta
    slide: timedelta | None = None
    delay: timedelta | None = None


def with_watermark(df: DataFrame, time_col: str, delay: timedelta) -> DataFrame:
    """Set a watermark that all rows advance, including those filtered out downstream.

    Spark pushes downstream filters and inferred join null checks below the watermark, which then
    stalls while only filtered-out rows arrive. Adding ``observe`` blocks this predicate pushdown
    and also reports each input's latest event time in the query progress.
    """
    watermarked_df = df.withWatermark(time_col, format_interval(delay))
    return (
        watermarked_df.observe(time_col, F.max(time_col).alias("latest"))
        if df.isStreaming
        else watermarked_df
    )


def in_windows(df: DataFrame, time_col: str, windows: Windows) -> DataFrame:
    """Replace ``time_col`` with a ``window`` struct, emitting one row per containing window.

    The watermark is set on ``time_col`` because one set on the struct never advances. The window
    inherits it. ``time_col`` is dropped since stateful operators allow only one event-time column.
    """
    if windows.delay is not None:
        df = with_watermark(df, time_col, windows.delay)
    window = F.window(
        time_col,
        format_interval(windows.length),
        format_interval(windows.slide or windows.length),
    )
    return df.withColumn("window", window).drop(time_col)


def with_bounds(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Flatten a window struct into leading ``window_start`` and ``window_end`` columns."""
    return df.select(
        col(window_col)["start"].alias("window_start"),
        col(window_col)["end"].alias("window_end"),
        *(name for name in df.columns if name != window_col),
    )


def tag_windows(df: DataFrame, time_col: str, windows: Windows) -> DataFrame:
    """Add the bounds of each window containing a row. This is stateless and drops no rows."""
    with_time_df = df.withColumn("_time", col(time_col))
    windowed_df = in_windows(
        with_time_df, "_time", Windows(windows.length, windows.slide)
    )
    return with_bounds(windowed_df).select(*df.columns, *BOUNDS)


def count_per_window(
    df: DataFrame,
    time_col: str,
    windows: Windows,
    count_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count rows per window and key. Partial aggregation keeps a hot window from causing skew."""
    windowed_df = in_windows(df.select(time_col, *keys), time_col, windows)
    return with_bounds(
        windowed_df.groupBy("window", *keys).agg(count("*").alias(count_col))
    )
