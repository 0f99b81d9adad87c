"""Runtime configuration for streaming queries, separate from their transformation logic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.session import (
    CONCURRENT_WRITERS,
    SHUFFLE_PARTITIONS,
    SPLIT_SKEWED_JOINS,
    scoped_settings,
    filter_unset_settings,
)
from millrace.storage.filesystem import FileSystem
from millrace.storage.workspace import create_workspace

UNTIL_CAUGHT_UP = "until caught up"
AS_SOON_AS_POSSIBLE = "0 seconds"

# Without no-data micro-batches, a window would not close until more input arrived.
_NO_DATA_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}
# Merge sessions within each task first, so a hot key shuffles only a few rows.
_MERGE_SESSIONS_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Store state in RocksDB so it can grow beyond the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted file system, the default checkpoint manager spawns shell commands for every rename.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamSettings:
    """Settings for a single streaming query.

    Attributes:
        checkpoint: The checkpoint location. Must be unique per stream. Only the console and
            memory sinks can run without one, in which case they always start from scratch.
        trigger: ``UNTIL_CAUGHT_UP`` to process available data and stop, ``AS_SOON_AS_POSSIBLE``,
            or an interval such as ``"10 seconds"``.
        name: The stream's name in logs and metrics.
        state_partitions: The number of state store partitions. Defaults to the session's shuffle
            partitions, and is fixed on first start for the lifetime of the checkpoint.
        spark_settings: Additional Spark SQL settings for this stream only.
    """

    checkpoint: str | None = None
    trigger: str = UNTIL_CAUGHT_UP
    name: str | None = None
    state_partitions: int | None = None
    spark_settings: Mapping[str, str] = field(default_factory=dict)

    def with_spark_settings(self, overrides: Mapping[str, str]) -> StreamSettings:
        """Return a copy with ``overrides`` merged into the Spark SQL settings."""
        return replace(self, spark_settings={**self.spark_settings, **overrides})

    def decide_once(
        self, spark: SparkSession, key: str, factory: Callable[[], Any]
    ) -> Any:
        """Return a JSON value persisted in the checkpoint, computing it only on the first start."""
        if not self.checkpoint:
            raise ValueError("this stream needs a checkpoint location to resume from")
        path = f"{self.checkpoint}/{key}.json"
        return json.loads(
            FileSystem(spark).remember(path, lambda: json.dumps(factory()))
        )

    def claim_checkpoint(self, spark: SparkSession) -> str:
        """Return the checkpoint's stable ID. Raise if the checkpoint is unset or has another owner.

        Reusing another stream's checkpoint would skip all input that stream has already read.
        """
        claim = {"name": self.name, "id": uuid.uuid4().hex}
        owner = self.decide_once(spark, "owner", lambda: claim)
        if owner["name"] != self.name:
            raise ValueError(
                f"checkpoint {self.checkpoint} belongs to stream {owner['name']!r}"
            )
        return owner["id"]

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query. It copies the settings, so the session config is left unchanged."""
        if self.trigger == UNTIL_CAUGHT_UP:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self.trigger)
        # By default, Spark would put the checkpoint in a temp directory local to one machine.
        checkpoint = self.checkpoint or create_workspace(spark)
        with scoped_settings(spark, self._sql_settings(spark, checkpoint)):
            return writer.start(queryName=self.name, checkpointLocation=checkpoint)

    def _sql_settings(self, spark: SparkSession, checkpoint: str) -> dict[str, str]:
        # Stateless shuffles, such as a join with a large table, keep the session's partition count.
        shuffle_conf = {_INITIAL_PARTITIONS_KEY: spark.conf.get(SHUFFLE_PARTITIONS)}
        defaults = (
            CONCURRENT_WRITERS
            | SPLIT_SKEWED_JOINS
            | _MERGE_SESSIONS_CONF
            | shuffle_conf
        )
        settings = filter_unset_settings(spark, defaults)
        if self.state_partitions:
            settings[SHUFFLE_PARTITIONS] = str(self.state_partitions)
        if FileSystem(spark).is_local(checkpoint):
            settings |= _MOUNTED_CHECKPOINT_CONF
        return (
            settings
            | _ROCKSDB_STATE_CONF
            | _NO_DATA_BATCHES_CONF
            | dict(self.spark_settings)
        )
