"""Entry points for reading and checking the recorded tips topic in a data directory."""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from millrace.jobs.topic import consumers, copying, health
from millrace.sources import offsets
from millrace.sources.tables import TIP_LOG, TIP_LOG_COMMITS
from millrace.sources.topics import FolderTopic, end_offsets
from millrace.storage.folders import read_folder
from millrace.storage.workspace import create_workspace
from millrace.streaming import sinks
from millrace.streaming.inbox import staged_deliveries
from millrace.streaming.replay import Replay

END_OFFSETS = '{"tips": {"0": 10}}'
SUBSCRIBED_AT = datetime(2024, 2, 29, 12, tzinfo=UTC)
NOW = datetime(2024, 3, 3, tzinfo=UTC)
RETENTION = timedelta(days=1)


def batch_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entire topic as a batch DataFrame."""
    return _select_topic_columns(
        TIP_LOG.topic(spark, data_dir).read(offsets.EARLIEST, offsets.LATEST)
    )


def read_until_offset(
    spark: SparkSession, data_dir: str, end: str = END_OFFSETS
) -> DataFrame:
    """Read the topic up to the given offsets (exclusive). Unlisted partitions are read in full."""
    return _select_topic_columns(
        TIP_LOG.topic(spark, data_dir).read(offsets.EARLIEST, end)
    )


def stream_throttled(
    spark: SparkSession, data_dir: str, records_per_batch: int | None = None
) -> DataFrame:
    """Stream the backlog with batch IDs, limiting each batch to a fifth of it by default."""
    replay = Replay(spark, data_dir, TIP_LOG)
    topic = TIP_LOG.topic(spark, data_dir)
    limit = records_per_batch or max(1, math.ceil(topic.read().count() / 5))
    replay.catch_up(
        copying.copy_records, topic, replay.output("records"), records_per_batch=limit
    )
    return _select_topic_columns(read_folder(spark, replay.output("records")))


def stream_new_only(
    spark: SparkSession, data_dir: str, subscribed_at: datetime = SUBSCRIBED_AT
) -> DataFrame:
    """Subscribe at the latest offsets, stop immediately, then resume and return the new records."""
    replay = Replay(spark, data_dir, TIP_LOG)
    source_df = TIP_LOG.read(spark, data_dir)
    initial_offsets = end_offsets(source_df.filter(col("received_at") < subscribed_at))
    is_new = offsets.at_or_after(
        offsets.Position(offsets.EARLIEST_OFFSET, initial_offsets)
    )
    delivery = when(is_new, "later").otherwise("held")

    def consume(topic_dir: str) -> None:
        topic = FolderTopic(spark, TIP_LOG.topic_name, topic_dir)
        records = topic.stream(offsets.LATEST, checkpoint=replay.settings().checkpoint)
        replay.catch_up(
            sinks.to_parquet, _select_topic_columns(records), replay.output("records")
        )

    with staged_deliveries(source_df.withColumn("delivery", delivery)) as inbox:
        if initial_offsets:
            inbox.release("held")
        consume(inbox.folder)
        inbox.release_all()
        consume(inbox.folder)
    return read_folder(spark, replay.output("records"))


def resume_from_commits(
    spark: SparkSession, data_dir: str, group: str = "audit"
) -> DataFrame:
    """Resume a stopped consumer group from its committed offsets and return the records read."""
    workspace = create_workspace(spark)
    delivered = consumers.resume_consumer_group(
        TIP_LOG.topic(spark, data_dir),
        group,
        target=f"{workspace}/records",
        commit_log=f"{workspace}/commits",
        earlier=TIP_LOG_COMMITS.read(spark, data_dir),
    )
    return _select_topic_columns(delivered)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unread records per consumer group and partition."""
    commits = TIP_LOG_COMMITS.read(spark, data_dir)
    return consumers.compute_consumer_lag(TIP_LOG.read(spark, data_dir), commits)


def retention_loss(
    spark: SparkSession,
    data_dir: str,
    retention: timedelta = RETENTION,
    now: datetime = NOW,
) -> DataFrame:
    """Count the unread records each consumer group would lose with a shorter retention period."""
    commits = TIP_LOG_COMMITS.read(spark, data_dir)
    return consumers.count_expired_unread_records(
        TIP_LOG.read(spark, data_dir), commits, retention, now
    )


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound a consumer group's offset, causing it to reprocess records."""
    return consumers.find_offset_rewinds(TIP_LOG_COMMITS.read(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each partition."""
    return health.offset_gaps(TIP_LOG.read(spark, data_dir))


def delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and tail delivery latency of each partition."""
    return health.delay_quantiles(TIP_LOG.read(spark, data_dir))


def _select_topic_columns(records: DataFrame) -> DataFrame:
    """Keep only the topic's columns by dropping the consumer-side fetch timestamp."""
    return records.drop("received_at")
