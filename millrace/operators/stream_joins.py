"""Stream-stream joins with watermark-bounded state.

The join key always includes a time bucket, so a row is only compared with rows of the same key
that are close in time, and one key's backlog is spread across all state partitions. Keys that
overload a task even within minutes are also salted, using the bursts configured for each side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    date_trunc,
    explode,
    lit,
    pmod,
    unix_micros,
    window,
    window_time,
)

from millrace.functions.times import format_interval
from millrace.operators.skew import Burst, assign_salt, explode_salts
from millrace.operators.windows import Windows, in_windows, with_bounds, with_watermark

# Larger time buckets duplicate fewer rows in state, but need more comparisons for a hot key.
_RANGES_PER_SLOT = 4


@dataclass(frozen=True)
class JoinSide:
    """One side of a join.

    Attributes:
        rows: The streaming DataFrame.
        time: The name of the event-time column.
        bursts: The keys and time ranges to salt. These determine state partitioning, so a restart
            may only add bursts that start beyond the join range of all rows processed so far.
            Bursts can be added to an empty list, but not if the stream was started with None.
    """

    rows: DataFrame
    time: str
    bursts: Sequence[Burst] | None = None


def join_in_window(
    left: JoinSide, right: JoinSide, key: str, windows: Windows, how: str = "inner"
) -> DataFrame:
    """Join rows with the same key whose event times fall in the same tumbling window.

    Matches are emitted immediately. With ``how="left"``, an unmatched row is emitted once the
    watermark, which follows the slower stream, has passed the end of its window.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a window join is 'inner' or 'left', not {how!r}")
    if windows.slide is not None or windows.delay is None:
        raise ValueError("a window join needs tumbling windows with a watermark delay")
    left, right = (
        replace(s, rows=in_windows(s.rows, s.time, windows)) for s in (left, right)
    )
    if how != "left" or right.bursts is None:
        return _window_join(left, right, key, how)
    # Salting the right side replicates left rows, and an outer join would emit every unmatched
    # replica. Find unmatched rows separately by joining against a count per key and window.
    right_counts = JoinSide(
        right.rows.groupBy(key, "window").agg(count("*").alias("_partners")), "window"
    )
    unmatched_df = _window_join(left, right_counts, key, "left").filter(
        col("_partners").isNull()
    )
    matched_df = _window_join(left, right, key, "inner")
    return matched_df.unionByName(
        unmatched_df.drop("_partners"), allowMissingColumns=True
    )


def join_within(
    left: JoinSide, right: JoinSide, key: str, tolerance: timedelta, delay: timedelta
) -> DataFrame:
    """Join rows with the same key whose event times differ by at most ``tolerance``."""
    watermarked_sides = [
        replace(s, rows=with_watermark(s.rows, s.time, delay)) for s in (left, right)
    ]
    return _range_join(
        *watermarked_sides, key, tolerance, tolerance, lit(True), "inner"
    )


def aggregate_within(
    left: JoinSide,
    right: JoinSide,
    key: str,
    tolerance: timedelta,
    delay: timedelta,
    expects_partner: Column,
    group_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Left join within ``tolerance``, then aggregate by key, left event time and ``group_cols``.

    Only left rows satisfying ``expects_partner`` are joined. All groups for a left event time are
    emitted together, once the watermark has passed the join range. An unmatched left row produces
    a group of nulls, and a row near a burst may produce one as well.
    """
    left, right = (
        replace(s, rows=with_watermark(s.rows, s.time, delay)) for s in (left, right)
    )
    filtered_left = replace(left, rows=left.rows.filter(expects_partner))
    joined_df = _range_join(
        filtered_left, right, key, tolerance, tolerance, lit(True), "left"
    )
    return (
        joined_df.drop(right.time).groupBy(key, left.time, *group_cols).agg(*aggregates)
    )


def anti_join_within(
    left: JoinSide,
    right: JoinSide,
    key: str,
    tolerance: timedelta,
    grace: timedelta,
    expects_partner: Column,
) -> DataFrame:
    """Return left rows that satisfy ``expects_partner`` but have no key match within ``tolerance``.

    A row is emitted once both streams are more than ``tolerance + grace`` past its event time.
    Rows may arrive out of order by up to half the grace period.

    The other half is the window length used to pre-aggregate the right side to each key's first
    and last event time. A left row is then compared with only a few aggregates, regardless of how
    many rows they represent.
    """
    half_grace = grace / 2
    if not timedelta(0) < half_grace <= 2 * tolerance:
        raise ValueError(
            "the grace must be positive and at most four times the tolerance"
        )
    right_micros = unix_micros(right.time)
    intervals_df = (
        with_watermark(right.rows.select(key, right.time), right.time, half_grace)
        .groupBy(key, window(right.time, format_interval(half_grace)))
        .agg(F.min(right_micros).alias("_first"), F.max(right_micros).alias("_last"))
        .select(key, "_first", "_last", window_time("window").alias("_span_end"))
    )
    # Watermarks have millisecond precision, so a sub-millisecond remainder would delay a row.
    truncated_df = left.rows.withColumn(
        "_millisecond", date_trunc("millisecond", left.time)
    )
    filtered_df = with_watermark(truncated_df, "_millisecond", half_grace).filter(
        expects_partner
    )
    # An interval is no longer than the join range, so any overlap includes one of its endpoints.
    left_micros = unix_micros(left.time)
    tolerance_micros = tolerance // timedelta(microseconds=1)
    overlaps = (col("_first") <= left_micros + tolerance_micros) & (
        col("_last") >= left_micros - tolerance_micros
    )
    joined_df = _range_join(
        replace(left, rows=filtered_df, time="_millisecond"),
        JoinSide(intervals_df, "_span_end"),
        key,
        before=tolerance,
        after=tolerance + half_grace,
        condition=overlaps,
        how="left",
    )
    return joined_df.filter(col("_first").isNull()).select(*left.rows.columns)


def _prepare_join_sides(
    left: JoinSide,
    right: JoinSide,
    key: str,
    event_times: Sequence[Column],
    tolerance: timedelta = timedelta(0),
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both DataFrames, salted as needed, and the join keys including any salt columns.

    The ``event_times`` of matching rows must differ by at most ``tolerance``.
    """
    dfs = [left.rows, right.rows.dropna(subset=key)]
    join_keys = [key]
    for side, other, bursts in ((0, 1, left.bursts), (1, 0, right.bursts)):
        if bursts is not None:
            salt_col = f"_salt_{side}"
            dfs[side] = dfs[side].withColumn(
                salt_col, assign_salt(dfs[side], key, event_times[side], bursts)
            )
            dfs[other] = dfs[other].withColumn(
                salt_col, explode_salts(key, event_times[other], bursts, tolerance)
            )
            join_keys.append(salt_col)
    return *dfs, join_keys


def _window_join(left: JoinSide, right: JoinSide, key: str, how: str) -> DataFrame:
    left_df, right_df, join_keys = _prepare_join_sides(
        left, right, key, [col("window.start")] * 2
    )
    return with_bounds(
        left_df.join(right_df, [*join_keys, "window"], how).drop(*join_keys[1:])
    )


def _range_join(
    left: JoinSide,
    right: JoinSide,
    key: str,
    before: timedelta,
    after: timedelta,
    condition: Column,
    how: str,
) -> DataFrame:
    """Join each left row to the right rows in ``[left time - before, left time + after]``.

    Event time is split into buckets a few times as long as that range. A left row is buffered in
    its own bucket. A right row is buffered in the bucket that can contain its matches, or in two
    if it is near a bucket boundary.
    """
    left_time = col(left.time)
    right_time = col(right.time)
    bucket_micros = max(
        1, _RANGES_PER_SLOT * (before + after) // timedelta(microseconds=1)
    )

    def to_bucket(event_time: Column) -> Column:
        micros = unix_micros(event_time)
        return micros - pmod(micros, lit(bucket_micros))

    event_times = [left_time, right_time]
    left_df, right_df, join_keys = _prepare_join_sides(
        left, right, key, event_times, max(before, after)
    )
    candidate_buckets = array(
        to_bucket(right_time - lit(after)), to_bucket(right_time + lit(before))
    )
    right_bucket = explode(array_distinct(candidate_buckets))
    right_aliases = {name: f"_offered_{name}" for name in (*join_keys, "_slot")}
    bucketed_left_df = left_df.withColumn("_slot", to_bucket(left_time))
    bucketed_right_df = right_df.withColumn("_slot", right_bucket).withColumnsRenamed(
        right_aliases
    )
    predicates = [
        *(col(name) == col(alias) for name, alias in right_aliases.items()),
        right_time >= left_time - lit(before),
        right_time <= left_time + lit(after),
        condition,
    ]
    return bucketed_left_df.join(bucketed_right_df, predicates, how).drop(
        *join_keys[1:], "_slot", *right_aliases.values()
    )
