"""Topics (partitioned logs of key-value records) and their folder-backed implementations.

Every topic uses :data:`RECORD_SCHEMA`, so jobs work the same whether they read from a folder or a
broker (see :mod:`millrace.sources.kafka`).
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    current_timestamp,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from millrace.sources import offsets
from millrace.sources.files import read_parquet, read_parquet_stream
from millrace.sources.offsets import EARLIEST, LATEST, Position
from millrace.sources.ranges import stream_ranges
from millrace.storage.filesystem import FileSystem
from millrace.storage.folders import AppendJournal, save
from millrace.storage.workspace import create_workspace

# sent_at is the producer timestamp; received_at is when the consumer fetched the record.
RECORD_SCHEMA = (
    "partition_no bigint, msg_offset bigint, topic string, msg_key binary, msg_value binary, "
    "sent_at timestamp, timestamp_type int, received_at timestamp"
)
POSITION = ("partition_no", "msg_offset")

# Positions hold one offset per partition, and no broker runs a topic with more partitions.
MAX_PARTITIONS = 200_000

_TOPIC_PARTITION_COLUMNS = ("topic", "partition_no")
# Maps (topic, partition) to the next offset.
_EndOffsets = dict[tuple[str, int], int]


class Topic(Protocol):
    """A position is ``earliest``, ``latest`` or JSON such as ``{"tips": {"0": 10}}``."""

    spark: SparkSession
    name: str

    def read(self, start: str = EARLIEST, end: str = LATEST) -> DataFrame:
        """Read records from ``start`` (inclusive) to ``end`` (exclusive) as a batch DataFrame."""

    def stream(
        self,
        start: str = EARLIEST,
        records_per_batch: int | None = None,
        checkpoint: str | None = None,
    ) -> DataFrame:
        """Stream records from ``start``. On restart, the checkpoint overrides ``start``."""


class Broker(Protocol):
    """A set of topics that can be read and written."""

    def topic(self, name: str) -> Topic:
        """Return the topic with the given name."""

    def send(self, messages: DataFrame, tag: str) -> None:
        """Publish rows of ``topic``, ``key`` and ``value``. Retries must reuse the same tag."""


def fetch_per_partition(df: DataFrame) -> list[tuple]:
    """Collect per-partition rows as sorted tuples, raising if they exceed ``MAX_PARTITIONS``."""
    rows = df.take(MAX_PARTITIONS + 1)
    if len(rows) > MAX_PARTITIONS:
        raise ValueError(f"a topic can have at most {MAX_PARTITIONS} partitions")
    return sorted(map(tuple, rows))


def end_offsets(records: DataFrame) -> dict[int, int]:
    """Return the end offset (last offset + 1) of each partition."""
    return dict(
        fetch_per_partition(
            records.groupBy("partition_no").agg(F.max("msg_offset") + 1)
        )
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, such as an archived or recorded topic.

    If files arrive in offset order, set ``segment_records`` to the maximum records per file. A
    ``records_per_batch`` limit of at least that size is then enforced by limiting files per batch.
    """

    spark: SparkSession
    name: str
    path: str
    segment_records: int | None = None

    def read(self, start: str = EARLIEST, end: str = LATEST) -> DataFrame:
        """Read the records in an offset range, using Parquet statistics for data skipping."""
        start_pos, end_pos = offsets.parse_range(start, end, self.name)
        records = self._named(read_parquet(self.spark, self.path, RECORD_SCHEMA))
        return records.filter(offsets.at_or_after(start_pos) & offsets.before(end_pos))

    def stream(
        self,
        start: str = EARLIEST,
        records_per_batch: int | None = None,
        checkpoint: str | None = None,
    ) -> DataFrame:
        """Stream records from ``start``. With a ``checkpoint``, only the first run uses ``start``.

        Batch limits that cannot be enforced at file granularity use :meth:`offset_ranges`. Each
        batch then scans the folder, and records added in the meantime wait until the next run.
        """
        if records_per_batch is None:
            max_files = None
        elif self.segment_records and self.segment_records <= records_per_batch:
            max_files = records_per_batch // self.segment_records
        else:
            # A batch has at most one range per partition, which bounds the broadcast size.
            ranges_df = broadcast(
                self.offset_ranges(start, records_per_batch, checkpoint)
            )
            in_range = col("msg_offset").between(
                col("first_offset"), col("last_offset")
            )
            log_df = self.read()
            return (
                ranges_df.join(log_df, "partition_no")
                .filter(in_range)
                .select(*log_df.columns)
            )
        records = self._named(
            read_parquet_stream(self.spark, self.path, RECORD_SCHEMA, max_files)
        )
        return records.filter(offsets.at_or_after(self._first_start(start, checkpoint)))

    def offset_ranges(
        self, start: str, records_per_batch: int, checkpoint: str | None = None
    ) -> DataFrame:
        """Stream the current backlog as offset ranges, ``records_per_batch`` records at a time."""
        backlog = self.read().filter(
            offsets.at_or_after(self._first_start(start, checkpoint))
        )
        folder = f"{checkpoint or create_workspace(self.spark)}/ranges-{self.name}"
        return stream_ranges(backlog, records_per_batch, folder)

    def _named(self, records: DataFrame) -> DataFrame:
        return records.withColumn("topic", coalesce("topic", lit(self.name)))

    def _first_start(self, start: str, checkpoint: str | None) -> Position:
        """Resolve ``start`` to offsets once and persist them in the checkpoint for restarts."""
        position = offsets.parse_start(start, self.name)

        def resolve() -> str:
            start_offsets = offsets.resolve_start(
                position, lambda: end_offsets(self.read())
            )
            return offsets.offsets_json(self.name, start_offsets)

        if checkpoint is None:
            return offsets.parse_start(resolve(), self.name)
        saved = FileSystem(self.spark).remember(
            f"{checkpoint}/start-{self.name}.json", resolve
        )
        return offsets.parse_start(saved, self.name)


class FolderBroker:
    """A single-producer broker that stores each topic in a subfolder of ``root``.

    Messages are hash-partitioned by key, or by value if the key is null, and retain their send
    order within a partition. Offsets are contiguous and start at 0.
    """

    def __init__(self, spark: SparkSession, root: str, partitions: int = 16) -> None:
        self.spark = spark
        self.root = root
        self._partitions = partitions
        self._files = FileSystem(spark)
        self._journal = AppendJournal(spark)
        self._last_tag: str | None = None
        self._known_ends: _EndOffsets | None = None

    def topic(self, name: str) -> FolderTopic:
        """Return the topic with the given name, creating an empty one if needed."""
        folder = f"{self.root}/topic={name}"
        self._files.ensure_folder(folder)
        return FolderTopic(self.spark, name, folder)

    def send(self, messages: DataFrame, tag: str) -> None:
        """Publish messages exactly once. Retries of the most recent tag are idempotent."""
        if tag != self._last_tag:
            self._journal.forget()
        self._files.ensure_folder(self.root)
        # Invalidate the cached end offsets so that they are reloaded if this send fails partway.
        ends, self._known_ends, self._last_tag = self._known_ends, None, tag
        if ends is None:
            ends = self._ends_in(
                [f"{self.root}/{name}" for name in self._files.names(self.root)]
            )
        with self._files.scratch(self.root) as temp_dir:
            records = self._as_records(messages, ends, f"{temp_dir}/messages")
            added_paths = self._journal.append(
                records, self.root, tag, partition_by=["topic"]
            )
        new_ends = self._ends_in(added_paths).items()
        self._known_ends = ends | {
            key: max(end, ends.get(key, 0)) for key, end in new_ends
        }

    def _ends_in(self, paths: list[str]) -> _EndOffsets:
        if not paths:
            return {}
        df = (
            self.spark.read.schema(RECORD_SCHEMA)
            .option("basePath", self.root)
            .parquet(*paths)
        )
        ends = fetch_per_partition(
            df.groupBy(*_TOPIC_PARTITION_COLUMNS).agg(F.max("msg_offset") + 1)
        )
        return {(topic, partition): end for topic, partition, end in ends}

    def _as_records(
        self, messages: DataFrame, ends: _EndOffsets, temp_dir: str
    ) -> DataFrame:
        """Assign partitions and offsets without shuffling the messages, even for a hot key.

        Each task numbers its own rows per topic partition. A running total of the row counts per
        task and partition gives the shift from row ID to offset, which is then broadcast.
        """
        partition = pmod(xxhash64(coalesce("key", "value")), lit(self._partitions))
        row_id = monotonically_increasing_id()
        assigned_df = messages.withColumns({"partition_no": partition, "row": row_id})
        sorted_df = assigned_df.sortWithinPartitions(*_TOPIC_PARTITION_COLUMNS, "row")
        id_columns = {"task": spark_partition_id(), "row": row_id}
        numbered = save(sorted_df.withColumns(id_columns), temp_dir)

        counts = numbered.groupBy(*_TOPIC_PARTITION_COLUMNS, "task").agg(
            count("*"), F.max("row")
        )
        counts = counts.toDF(*_TOPIC_PARTITION_COLUMNS, "task", "size", "last_row")
        base_offsets = json.dumps(
            [{"topic": t, "no": p, "end": end} for (t, p), end in ends.items()]
        )
        base_offsets = from_json(
            lit(base_offsets), "array<struct<topic: string, no: bigint, end: bigint>>"
        )
        base_df = self.spark.tvf.inline(base_offsets).select(
            "topic", "no", lit(-1), "end", lit(None)
        )
        running_total = F.sum("size").over(
            Window.partitionBy(*_TOPIC_PARTITION_COLUMNS).orderBy("task")
        )
        shifts = counts.union(base_df).withColumn(
            "shift", running_total - 1 - col("last_row")
        )
        return numbered.join(
            broadcast(shifts), [*_TOPIC_PARTITION_COLUMNS, "task"]
        ).select(
            "partition_no",
            (col("row") + col("shift")).alias("msg_offset"),
            "topic",
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
            current_timestamp().alias("sent_at"),
            lit(0).alias("timestamp_type"),
            current_timestamp().alias("received_at"),
        )
