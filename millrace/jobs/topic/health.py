"""Topic health checks: offset gaps and delivery latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    bitwise_not,
    col,
    count,
    expr,
    getbit,
    inline,
    percentile_approx,
    sequence,
    shiftleft,
    shiftrightunsigned,
    unix_micros,
)

from millrace.operators.ordering import with_successor

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def offset_gaps(records: DataFrame) -> DataFrame:
    """Find the missing offset ranges between consecutive records in each partition."""
    ranges = with_successor(
        _find_contiguous_offset_ranges(records), ["partition_no"], "first", "next_first"
    )
    missing_count = col("next_first") - col("last") - 1
    return ranges.filter(missing_count > 0).select(
        "partition_no",
        (col("last") + 1).alias("first_missing"),
        (col("next_first") - 1).alias("last_missing"),
        missing_count.alias("missing_count"),
    )


def delay_quantiles(records: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate send-to-receive latency quantiles per partition, in microseconds.

    The quantiles come from sketches that each task builds locally. Every estimate is an observed
    value, with a rank error of at most ``rank_error`` times the partition's record count.
    """
    delay = unix_micros("received_at") - unix_micros("sent_at")
    summary = records.groupBy("partition_no").agg(
        count("*").alias("record_count"),
        percentile_approx(delay, list(QUANTILES.values()), round(1 / rank_error)).alias(
            "found"
        ),
        F.max(delay).alias("max_delay"),
    )
    quantiles = (
        col("found")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return summary.select("partition_no", "record_count", *quantiles, "max_delay")


def _find_contiguous_offset_ranges(records: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` offset of each contiguous range, split at multiples of 64.

    Each task packs blocks of 64 consecutive offsets into 64-bit bitmaps before the shuffle.
    """
    base, bits = col("base"), col("bits")
    bitmaps = records.groupBy(
        "partition_no", expr("msg_offset & ~63").alias("base")
    ).agg(bit_or(expr("shiftleft(1L, int(msg_offset & 63))")).alias("bits"))

    def get_boundary_offsets(neighbour_bits: Column) -> Column:
        boundary_bits = bits.bitwiseAND(bitwise_not(neighbour_bits))
        return F.filter(
            sequence(base, base + 63),
            lambda _, index: getbit(boundary_bits, index) == 1,
        )

    first_offsets = get_boundary_offsets(shiftleft(bits, 1)).alias("first")
    last_offsets = get_boundary_offsets(shiftrightunsigned(bits, 1)).alias("last")
    return bitmaps.select(
        "partition_no", inline(arrays_zip(first_offsets, last_offsets))
    )
