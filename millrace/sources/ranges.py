"""Split a stored backlog of records into micro-batches of per-partition offset ranges."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    floor,
    isnull,
    struct,
    to_json,
    unix_micros,
    when,
)

from millrace.operators.ordering import with_position
from millrace.session import scoped_settings
from millrace.sources.files import file_stream_options
from millrace.storage.filesystem import FileSystem
from millrace.storage.workspace import scratch_workspace

# The arrival columns hold a range's min and max received_at in microseconds, or null if unknown.
RANGE_SCHEMA = (
    "partition_no bigint, first_offset bigint, last_offset bigint, "
    "first_arrival bigint, last_arrival bigint"
)

# File streams order files by modification time, whose resolution can be this coarse.
_CLOCK_TICK_SECONDS = 0.011
# Offsets compress so well that AQE coalescing by shuffle size would produce oversized sort tasks.
_NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def stream_ranges(backlog: DataFrame, records_per_batch: int, folder: str) -> DataFrame:
    """Stream offset ranges covering ``records_per_batch`` records per micro-batch.

    The last batch may be smaller. Payloads are never sorted or copied: each batch's ranges are
    written to a small file in ``folder``. Later calls append ranges for new records only.
    """
    if records_per_batch < 1:
        raise ValueError("a batch must be allowed at least one record")
    spark = backlog.sparkSession
    fs = FileSystem(spark)
    fs.ensure_folder(folder)
    arrival = unix_micros("received_at").alias("arrival")
    offsets_df = backlog.select("partition_no", "msg_offset", arrival)
    if num_planned := len(fs.names(folder)):
        ranges_df = spark.read.schema(RANGE_SCHEMA).json(folder)
        max_offsets = ranges_df.groupBy("partition_no").agg(
            F.max("last_offset").alias("reached")
        )
        is_new = isnull("reached") | (col("msg_offset") > col("reached"))
        offsets_df = offsets_df.join(
            broadcast(max_offsets), "partition_no", "left"
        ).filter(is_new)
    with scratch_workspace(spark) as temp_dir:
        for batch, lines in _plan_batches(
            offsets_df, records_per_batch, temp_dir
        ).toLocalIterator():
            fs.write_text(f"{folder}/{num_planned + batch:012d}.json", "\n".join(lines))
            time.sleep(_CLOCK_TICK_SECONDS)
    return (
        spark.readStream.schema(RANGE_SCHEMA)
        .options(**file_stream_options(1))
        .json(folder)
    )


def _plan_batches(
    offsets_df: DataFrame, records_per_batch: int, temp_dir: str
) -> DataFrame:
    """Return each batch number with its offset ranges as JSON, ordered by batch.

    As with a broker, all partitions advance in proportion to their backlogs, so that none falls
    behind the watermark set by another.
    """
    by_offset = ["partition_no", "msg_offset"]
    by_progress = ["progress", "partition_no"]
    with scoped_settings(offsets_df.sparkSession, _NO_COALESCE_SETTINGS):
        ranked_df = with_position(offsets_df, by_offset, "place", f"{temp_dir}/own")
    collapsed = _collapse_offset_ranges(ranked_df, records_per_batch)
    numbered = with_position(
        collapsed, by_progress, "place", f"{temp_dir}/all", weight="records"
    )
    batch = floor((col("place") - 1) / records_per_batch).alias("batch")
    ranges_df = numbered.groupBy(batch, "partition_no").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )
    json_lines = collect_list(to_json(struct(*ranges_df.drop("batch").columns)))
    return ranges_df.groupBy("batch").agg(json_lines).orderBy("batch")


def _collapse_offset_ranges(ranked_df: DataFrame, records_per_batch: int) -> DataFrame:
    """Collapse a partition's records into one range where they are guaranteed to share a batch.

    Records are scheduled by their relative progress through their partition, so each is preceded
    by about ``progress * backlog`` records, plus at most one per partition. This determines its
    batch unless it is near a batch boundary, in which case it keeps its own row. The broadcast
    table has one row per partition.
    """
    window = Window.partitionBy()
    partition_stats = (
        ranked_df.dropna(subset="partition_no")
        .groupBy("partition_no")
        .agg(F.min("place").alias("first"), count("*").alias("size"))
        .withColumns(
            {
                "backlog": F.sum("size").over(window),
                "partitions": count("*").over(window),
            }
        )
    )
    progress = (col("place") - col("first")) / col("size")
    estimated_rank = progress * col("backlog")
    # Allow a one-record margin for rounding error in progress.
    min_batch = floor((estimated_rank - 1) / records_per_batch)
    max_batch = floor((estimated_rank + col("partitions")) / records_per_batch)
    boundary_key = when(min_batch < max_batch, col("place"))
    return (
        ranked_df.join(broadcast(partition_stats), "partition_no")
        .groupBy(
            "partition_no",
            min_batch.alias("earliest_batch"),
            boundary_key.alias("unsettled"),
        )
        .agg(
            F.min(progress).alias("progress"),
            count("*").alias("records"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("last_arrival"),
        )
        .drop("unsettled")
    )
