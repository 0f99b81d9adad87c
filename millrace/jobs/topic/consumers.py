"""Consumer groups: committed offsets, lag and resuming consumption."""

from __future__ import annotations

import hashlib
import json
import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    current_timestamp,
    desc_nulls_last,
    explode,
    from_json,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from millrace.operators.joins import MAX_BROADCAST_VALUES
from millrace.operators.ordering import (
    latest_per_key,
    with_count_at_most,
    with_successor,
)
from millrace.sources.files import read_parquet
from millrace.sources.offsets import offsets_json
from millrace.sources.tables import TIP_LOG_COMMITS
from millrace.sources.topics import (
    RECORD_SCHEMA,
    Topic,
    end_offsets,
    fetch_per_partition,
)
from millrace.storage.filesystem import FileSystem
from millrace.storage.folders import save, write_if_absent
from millrace.storage.workspace import create_workspace

log = logging.getLogger(__name__)

_GROUP_PARTITION_KEYS = ("consumer_group", "partition_no")
_COMMIT_ORDER = ("committed_at", "next_offset")


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest commit per group and partition, even if it rewinds to a lower offset."""
    return latest_per_key(commits, _GROUP_PARTITION_KEYS, _COMMIT_ORDER)


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Find commits that move a group's offset backwards, which explain downstream duplicates."""
    distinct_commits = commits.select(
        *_GROUP_PARTITION_KEYS, struct(*_COMMIT_ORDER).alias("old")
    ).distinct()
    transitions = with_successor(
        distinct_commits, _GROUP_PARTITION_KEYS, "old", "new"
    ).select(
        *_GROUP_PARTITION_KEYS,
        "new.committed_at",
        col("old.next_offset").alias("from_offset"),
        col("new.next_offset").alias("to_offset"),
    )
    return transitions.filter(col("to_offset") < col("from_offset"))


def compute_consumer_lag(
    records: DataFrame, commits: DataFrame, max_broadcast: int = MAX_BROADCAST_VALUES
) -> DataFrame:
    """Count the unread records for every consumer group and partition.

    Offsets have gaps, so lag cannot be computed by subtraction. The committed offsets split each
    partition into ranges. Each record is counted once, in its range, regardless of the number of
    groups, and a group's lag is the sum of the range counts from its committed offset onwards. The
    ranges also provide the partition end offsets, so the records are scanned only once.
    """
    committed_offsets = get_committed_offsets(commits).drop("committed_at")
    offset_count = committed_offsets.count()
    boundaries = committed_offsets.groupBy("partition_no").agg(
        sort_array(collect_set("next_offset")).alias("cuts")
    )
    records_with_boundaries = records.select("partition_no", "msg_offset").join(
        broadcast(boundaries) if offset_count <= max_broadcast else boundaries,
        "partition_no",
        "left",
    )
    range_counts = (
        with_count_at_most(
            records_with_boundaries, "passed", "cuts", "msg_offset", offset_count
        )
        .groupBy("partition_no", get("cuts", col("passed") - 1).alias("next_offset"))
        .agg(count("*").alias("records"), F.max("msg_offset").alias("msg_offset"))
    )
    range_counts = save(
        range_counts, f"{create_workspace(records.sparkSession)}/stretches"
    )

    end_offset_map = from_json(
        lit(json.dumps(end_offsets(range_counts))), "map<string, bigint>"
    )
    partitions = explode(end_offset_map.cast("map<bigint, bigint>"))
    groups = committed_offsets.select("consumer_group").distinct()
    group_offsets = groups.select(
        "*", partitions.alias("partition_no", "end_offset")
    ).join(committed_offsets, ["consumer_group", "partition_no"], "left")
    # Sort nulls last: null means either "before every committed offset" or "never committed".
    lag_window = Window.partitionBy("partition_no").orderBy(
        desc_nulls_last("next_offset")
    )
    return (
        group_offsets.unionByName(range_counts, allowMissingColumns=True)
        .withColumn(
            "unread_records", coalesce(F.sum("records").over(lag_window), lit(0))
        )
        .filter(col("consumer_group").isNotNull())
        .select(
            "consumer_group",
            "partition_no",
            "next_offset",
            "end_offset",
            "unread_records",
        )
    )


def count_expired_unread_records(
    records: DataFrame, commits: DataFrame, retention: timedelta, now: datetime
) -> DataFrame:
    """Count the unread records older than the retention period, per group and partition.

    Run this before reducing a topic's retention. Brokers expire records by producer timestamp.
    """
    expired = records.filter(col("sent_at") < now - retention)
    expired_lag = compute_consumer_lag(expired, commits).filter(
        col("unread_records") > 0
    )
    return expired_lag.select(
        *_GROUP_PARTITION_KEYS, col("unread_records").alias("lost_records")
    )


def resume_consumer_group(
    topic: Topic,
    group: str,
    target: str,
    commit_log: str,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Write a group's unread records under ``target``, commit the offsets and return the records.

    Starting offsets come from ``commit_log`` and from any ``earlier`` commits stored elsewhere.
    The output subdirectory is named by a hash of the latest commits, so retries are idempotent:
    after a failure between write and commit, the next run finds the output and only commits.
    """
    spark, fs = topic.spark, FileSystem(topic.spark)
    fs.ensure_folder(commit_log)
    commits = read_parquet(spark, commit_log, TIP_LOG_COMMITS.schema)
    if earlier is not None:
        commits = commits.unionByName(earlier)
    commits = commits.filter(col("consumer_group") == group)
    committed_offsets = get_committed_offsets(commits).select(
        "partition_no", "next_offset", unix_micros("committed_at")
    )
    latest_commits = fetch_per_partition(committed_offsets)

    idempotency_key = hashlib.sha256(repr((group, latest_commits)).encode()).hexdigest()
    start_offsets = {
        partition: max(0, offset) for partition, offset, _ in latest_commits
    }
    unread = topic.read(start=offsets_json(topic.name, start_offsets))
    if unread.isEmpty():
        return unread.filter(lit(False))
    write_if_absent(fs, unread, f"{target}/{idempotency_key}")

    delivered = read_parquet(spark, f"{target}/{idempotency_key}", RECORD_SCHEMA)
    # The new commits must be the latest even if a previous consumer's clock was ahead.
    min_commit_time = timestamp_micros(
        lit(max((micros for *_, micros in latest_commits), default=0) + 1)
    )
    new_commits = delivered.groupBy(
        lit(group).alias("consumer_group"), "partition_no"
    ).agg(
        (F.max("msg_offset") + 1).alias("next_offset"),
        greatest(current_timestamp(), min_commit_time).alias("committed_at"),
    )
    write_if_absent(fs, new_commits, f"{commit_log}/{idempotency_key}")
    log.info("group %s has caught up with topic %s", group, topic.name)
    return delivered
