"""Retry-safe micro-batch processing with ``foreachBatch``."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from millrace.session import scoped_settings
from millrace.storage.folders import AppendJournal, declare_schema
from millrace.streaming.settings import StreamSettings

log = logging.getLogger(__name__)

# Spark disables adaptive query execution (AQE) for stateful streams. The batch handler is
# stateless, and needs AQE to split skewed joins and size its shuffle partitions.
_BATCH_CONF = {"spark.sql.adaptive.enabled": "true"}


@dataclass(frozen=True)
class Batch:
    """A micro-batch. ``tag`` is unique across streams and stable across retries."""

    rows: DataFrame
    id: int
    tag: str
    journal: AppendJournal

    def append(
        self, df: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Append to a Parquet directory. Idempotent across retries of this batch."""
        self.journal.append(df, folder, self.tag, partition_by)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[Batch], None],
    settings: StreamSettings,
    mode: str = "append",
    folders: Mapping[str, StructType] | None = None,
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch. It must tolerate a retry of the last batch.

    ``folders`` maps the directories it appends to onto their schemas. They are declared before the
    first batch, so they are readable while empty and schema conflicts fail fast.
    """
    spark = stream.sparkSession
    writer = create_stream_writer(stream, mode)
    stream_id = settings.claim_checkpoint(spark)
    for folder, schema in (folders or {}).items():
        declare_schema(spark, folder, schema)
    name = settings.name or stream_id
    journal = AppendJournal(spark)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The previous batch is already committed and cannot be retried.
        journal.forget()
        log.info("stream %s: batch %d started", name, batch_id)
        with scoped_settings(batch_df.sparkSession, _BATCH_CONF):
            handler(Batch(batch_df, batch_id, f"{stream_id}-{batch_id}", journal))
        log.info("stream %s: batch %d finished", name, batch_id)

    return settings.start(spark, writer.foreachBatch(process_batch))


def create_stream_writer(stream: DataFrame, mode: str) -> DataStreamWriter:
    """Create a stream writer with output mode ``append``, ``update`` or ``complete``."""
    if not stream.isStreaming:
        raise ValueError("a bounded table was given where a stream is needed")
    return stream.writeStream.outputMode(mode)
