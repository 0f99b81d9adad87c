"""Per-user tip jobs: author enrichment, running totals and sessionization."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, session_window
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import format_interval
from millrace.jobs.tips.records import select_tips
from millrace.operators.joins import prefilter_for_join
from millrace.operators.windows import with_watermark
from millrace.session import cached
from millrace.sources.topics import POSITION
from millrace.streaming import sinks
from millrace.streaming.batches import Batch, for_each_batch
from millrace.streaming.sessions import read_with_open_sessions
from millrace.streaming.settings import StreamSettings

SESSION_GAP = timedelta(minutes=10)
SESSION_WATERMARK_DELAY = timedelta(minutes=1)


def add_authors(
    records: DataFrame,
    read_users: Callable[[], DataFrame],
    folder: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Append tips enriched with the author's gender and home town, matching on exact user ID.

    Users are reloaded for each batch. A plain join would shuffle the whole user table every time,
    so normal-sized batches prefilter it by their user IDs. For very large batches, adaptive query
    execution splits the skewed partitions caused by hot or null user IDs.
    """

    def load_authors() -> DataFrame:
        user_id_str = col("user_id").cast("string")
        return read_users().select(
            user_id_str, lit(True).alias("known_user"), "gender", "home_town"
        )

    def join_authors(tips: DataFrame, users: DataFrame) -> DataFrame:
        enriched = tips.join(users, "user_id", "left").fillna({"known_user": False})
        return enriched.select(*tips.columns, "known_user", "gender", "home_town")

    def enrich_batch(batch: Batch) -> None:
        with cached(batch.rows) as tips:
            batch.append(
                join_authors(
                    tips, prefilter_for_join(load_authors(), tips.select("user_id"))
                ),
                folder,
            )

    stream = select_tips(records, *POSITION, "user_id", "business_id")
    output_schemas = {folder: join_authors(stream, load_authors()).schema}
    return for_each_batch(stream, enrich_batch, settings, folders=output_schemas)


def totals_per_user(records: DataFrame) -> DataFrame:
    """Aggregate the tip count, compliment total, and first and last arrival times per user."""
    tips = select_tips(records, "user_id", "compliment_count", "received_at")
    return (
        tips.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("tip_count"),
            coalesce(F.sum("compliment_count"), lit(0)).alias("compliment_total"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def track_sessions(
    records: DataFrame,
    folder: str,
    settings: StreamSettings,
    pause: timedelta = SESSION_GAP,
    delay: timedelta = SESSION_WATERMARK_DELAY,
) -> StreamingQuery:
    """Append each user session and evict its state once the inactivity gap exceeds ``pause``."""
    tips = with_watermark(
        select_tips(records, "user_id", "received_at"), "received_at", delay
    )
    sessions = (
        tips.filter(col("user_id").isNotNull())
        .groupBy("user_id", session_window("received_at", format_interval(pause)))
        .count()
    )
    return sinks.to_parquet(_flatten_sessions(sessions), folder, settings)


def read_sessions(spark: SparkSession, folder: str, checkpoint: str) -> DataFrame:
    """Read all sessions of a stopped :func:`track_sessions` query, including open ones in state."""
    return read_with_open_sessions(spark, folder, checkpoint, _flatten_sessions)


def _flatten_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "user_id",
        col("session_window.start").alias("session_start"),
        col("session_window.end").alias("session_end"),
        col("count").alias("tip_count"),
    )
