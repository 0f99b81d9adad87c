"""Rate-limited copying of topic records to a directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from millrace.sources.offsets import EARLIEST, offsets_json
from millrace.sources.topics import FolderTopic, Topic, fetch_per_partition
from millrace.streaming import sinks
from millrace.streaming.batches import Batch, for_each_batch
from millrace.streaming.settings import StreamSettings

RECORDS_PER_BATCH = 5


def copy_records(
    topic: Topic,
    folder: str,
    settings: StreamSettings,
    records_per_batch: int = RECORDS_PER_BATCH,
    start: str = EARLIEST,
) -> StreamingQuery:
    """Append each record to ``folder`` exactly once, tagged with its ``batch_id``.

    No batch exceeds ``records_per_batch``, and each partition is delivered in offset order. For a
    recorded topic, each batch reads only its own offset ranges, with the offset and arrival-time
    filters pushed down to Parquet.
    """
    if not isinstance(topic, FolderTopic) or topic.segment_records:
        records = topic.stream(start, records_per_batch, settings.checkpoint)
        return sinks.to_folder(records, folder, settings, with_batch_id=True)

    def add_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", lit(batch_id).cast("bigint"))

    def copy_batch(batch: Batch) -> None:
        batch_ranges = fetch_per_partition(batch.rows)
        start_offsets = {partition: first for partition, first, *_ in batch_ranges}
        end_offsets = {partition: last + 1 for partition, _, last, *_ in batch_ranges}
        arrival_times = [
            arrival for *_, first, last in batch_ranges for arrival in (first, last)
        ]
        batch_df = topic.read(
            offsets_json(topic.name, start_offsets),
            offsets_json(topic.name, end_offsets),
        )
        batch_df = batch_df.filter(
            col("partition_no").isin(*start_offsets)
            & _build_arrival_filter(arrival_times)
        )
        batch.append(add_batch_id(batch_df, batch.id), folder)

    offset_ranges = topic.offset_ranges(start, records_per_batch, settings.checkpoint)
    output_schemas = {folder: add_batch_id(topic.read(), 0).schema}
    return for_each_batch(offset_ranges, copy_batch, settings, folders=output_schemas)


def _build_arrival_filter(arrival_times: Sequence[int | None]) -> Column:
    """Build a predicate that matches every record in a batch and enables row group pruning.

    A Parquet row group mixes partitions with widely different offsets, so offset statistics rarely
    allow skipping it. Timestamp statistics do, because topics are recorded in arrival order.
    """
    if None in arrival_times:
        return lit(True)
    min_time, max_time = (
        timestamp_micros(lit(bound))
        for bound in (min(arrival_times), max(arrival_times))
    )
    return col("received_at").between(min_time, max_time) | isnull("received_at")
