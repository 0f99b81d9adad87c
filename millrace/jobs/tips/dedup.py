"""Deduplicate the tip stream.

``spread`` is the number of salt buckets, i.e. how many tasks may share the rows of one key. Any
value above 1 adds a second pass, and the value must not change for the lifetime of a checkpoint.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.payloads import fingerprint
from millrace.jobs.tips.records import (
    TUMBLING,
    select_tips,
    tip_rows,
    with_arrival_time,
)
from millrace.operators.dedup import (
    first_per_session,
    deduplicate,
    deduplicate_per_window,
)
from millrace.operators.skew import SALT_BUCKETS, probe, choose_salt_buckets
from millrace.operators.windows import BOUNDS, Windows, tag_windows, with_watermark
from millrace.sources.topics import POSITION
from millrace.streaming import sinks
from millrace.streaming.sessions import read_with_open_sessions
from millrace.streaming.settings import StreamSettings

ARRIVAL_STATE_TTL = timedelta(days=1)
DEDUP_HORIZON = timedelta(hours=1)

# Records that match on these fields are duplicates of the same tip.
TIP_DEDUP_KEYS = ("user_id", "business_id", "date", "text")

_RETAINED_COLUMNS = (*POSITION, "text", "date", "compliment_count")


def one_per_arrival(
    records: DataFrame,
    spread: int = SALT_BUCKETS,
    remembered: timedelta = ARRIVAL_STATE_TTL,
) -> DataFrame:
    """Deduplicate tips by user and arrival time."""
    keys = ["user_id", "tip_receive_time"]
    tips = with_watermark(with_arrival_time(records), "tip_receive_time", remembered)
    return deduplicate(tips, keys, POSITION, spread).select(*keys, *_RETAINED_COLUMNS)


def one_per_window(
    records: DataFrame, windows: Windows, spread: int = SALT_BUCKETS
) -> DataFrame:
    """Deduplicate tips by user within each arrival-time window."""
    tips = tip_rows(records, "received_at")
    deduped = deduplicate_per_window(
        tips, ["user_id"], "received_at", windows, POSITION, spread
    )
    return deduped.select("user_id", *BOUNDS, *_RETAINED_COLUMNS)


def without_resends(records: DataFrame, spread: int = SALT_BUCKETS) -> DataFrame:
    """Deduplicate tips across the whole stream, dropping records whose dedup keys are all null.

    Duplicates can arrive arbitrarily far apart, so no watermark can bound the state. It therefore
    stores a 32-byte fingerprint per tip instead of the text.
    """
    return deduplicate(
        _with_fingerprint(records), ["fingerprint"], POSITION, spread
    ).drop("fingerprint")


def deduplicate_within_horizon(
    records: DataFrame, horizon: timedelta = DEDUP_HORIZON
) -> DataFrame:
    """Drop duplicate tips that arrive within ``horizon`` of their previous occurrence.

    Unlike :func:`without_resends`, this only keeps state for tips within the horizon, so the
    stream can run indefinitely. A tip is emitted once its horizon has passed.
    """
    tips = _with_fingerprint(records, "received_at")
    deduped = first_per_session(
        tips, ["fingerprint"], "received_at", horizon, TUMBLING.delay
    )
    return deduped.select("first.*").select(*TIP_DEDUP_KEYS, *POSITION, "received_at")


def store_without_recent_resends(
    records: DataFrame, folder: str, settings: StreamSettings
) -> StreamingQuery:
    """Append the output of :func:`deduplicate_within_horizon` to a folder."""
    return sinks.to_parquet(deduplicate_within_horizon(records), folder, settings)


def read_deduplicated_tips(
    spark: SparkSession, folder: str, checkpoint: str
) -> DataFrame:
    """Read the output of a stopped :func:`store_without_recent_resends` query.

    Includes recent tips that are still in state and have not been emitted yet.
    """
    return read_with_open_sessions(
        spark, folder, checkpoint, lambda state: state.select("min.*")
    )


def estimate_user_salt_buckets(backlog: DataFrame) -> int:
    """Estimate the salt bucket count for deduplicating a backlog by user and time.

    The time component of the key already distributes a hot user's rows across a backlog. Only a
    burst within a single window needs salting.
    """
    tips = select_tips(probe(backlog), "user_id", "received_at")
    return choose_salt_buckets(
        tag_windows(tips, "received_at", TUMBLING), "user_id", "window_start"
    )


def estimate_resend_salt_buckets(backlog: DataFrame) -> int:
    """Estimate the salt bucket count for deduplicating a backlog by fingerprint.

    The result exceeds 1 if a single tip is resent often enough to cause skew.
    """
    return choose_salt_buckets(_with_fingerprint(probe(backlog)), "fingerprint")


def _with_fingerprint(records: DataFrame, *extra_cols: str) -> DataFrame:
    tips = select_tips(records, *TIP_DEDUP_KEYS, *POSITION, *extra_cols)
    non_empty_tips = tips.dropna(how="all", subset=list(TIP_DEDUP_KEYS))
    return non_empty_tips.withColumn("fingerprint", fingerprint(*TIP_DEDUP_KEYS))
