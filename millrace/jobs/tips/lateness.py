"""Handle late records under an event-time watermark on the producer timestamp."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.jobs.tips.counts import per_window
from millrace.jobs.tips.records import TUMBLING
from millrace.operators.ordering import max_before
from millrace.operators.windows import BOUNDS, Windows, tag_windows
from millrace.storage.filesystem import FileSystem
from millrace.storage.folders import save
from millrace.streaming import sinks
from millrace.streaming.batches import Batch, for_each_batch
from millrace.streaming.settings import StreamSettings

# The watermark delays that the jobs use.
CANDIDATE_DELAYS = (
    timedelta(minutes=1),
    timedelta(minutes=2),
    timedelta(minutes=10),
    timedelta(days=1),
)
# To support chained stateful operators, Spark filters late records by the previous batch's
# watermark. Disable this, or a record could be both counted and captured as late.
_SINGLE_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


class _HighWatermarks:
    """Stores the maximum event time seen as of each recent batch, in microseconds."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files = FileSystem(spark)
        self._folder = folder

    def before(self, batch_id: int) -> int | None:
        if batch_id == 0:
            return None
        return json.loads(self._files.read_text(f"{self._folder}/{batch_id - 1}/mark"))

    def store(self, batch_id: int, high_watermark: int | None) -> None:
        batch_path = f"{self._folder}/{batch_id}"
        expired_path = f"{self._folder}/{batch_id - 2}"
        if not self._files.exists(batch_path):
            self._files.create_folder(batch_path)
        self._files.remember(f"{batch_path}/mark", lambda: json.dumps(high_watermark))
        if self._files.owns(expired_path):
            self._files.discard(expired_path)


def count_in_time(
    records: DataFrame,
    folder: str,
    settings: StreamSettings,
    windows: Windows = TUMBLING,
) -> StreamingQuery:
    """Append the count for each ``sent_at`` window once it closes, dropping late records."""
    strict_settings = settings.with_spark_settings(_SINGLE_WATERMARK_CONF)
    return sinks.to_parquet(
        per_window(records, windows, "sent_at"), folder, strict_settings
    )


def capture_late(
    records: DataFrame,
    folder: str,
    settings: StreamSettings,
    windows: Windows = TUMBLING,
) -> StreamingQuery:
    """Append raw records whose window closed before their batch, so they can be replayed.

    Spark drops late records silently and does not expose the watermark to a batch. The maximum
    ``sent_at`` as of each batch is therefore stored under the checkpoint, so that a retry uses
    the same value as the first attempt.
    """
    high_watermarks = _HighWatermarks(
        records.sparkSession, f"{settings.checkpoint}/high_marks"
    )

    def select_late(df: DataFrame, high_watermark_micros: int | None) -> DataFrame:
        watermark = timestamp_micros(lit(high_watermark_micros).cast("long")) - lit(
            windows.delay
        )
        windowed = tag_windows(df, "sent_at", windows).withColumn(
            "watermark", watermark
        )
        return windowed.filter(col("window_end") <= col("watermark"))

    def process_batch(batch: Batch) -> None:
        previous_max = high_watermarks.before(batch.id)
        max_sent_at = greatest(F.max(unix_micros("sent_at")), lit(previous_max)).alias(
            "latest"
        )
        if previous_max is None:
            current_max = batch.rows.agg(max_sent_at).first()["latest"]
        else:
            observation = Observation()
            batch.append(
                select_late(batch.rows.observe(observation, max_sent_at), previous_max),
                folder,
            )
            current_max = observation.get["latest"]
        high_watermarks.store(batch.id, current_max)

    return for_each_batch(
        records,
        process_batch,
        settings,
        folders={folder: select_late(records, None).schema},
    )


def merge_late_counts(window_counts: DataFrame, late_records: DataFrame) -> DataFrame:
    """Add the records from :func:`capture_late` to the window counts from :func:`count_in_time`."""
    on_time_counts = window_counts.select(
        *BOUNDS, "tip_count", lit(False).alias("is_late")
    )
    combined = on_time_counts.union(late_records.select(*BOUNDS, lit(1), lit(True)))
    return combined.groupBy(*BOUNDS).agg(
        F.sum("tip_count").alias("tip_count"), count_if("is_late").alias("late_count")
    )


def compute_watermark_loss(
    records: DataFrame, scratch: str, delays: Sequence[timedelta] = CANDIDATE_DELAYS
) -> DataFrame:
    """Compute the count and fraction of records behind the watermark at fetch time, per delay.

    The high watermark of each fetch is materialized in ``scratch``, which the result reads from.
    This gives Spark the table's size, so it shuffles the records only if there are too many
    fetches to broadcast.
    """
    high_watermarks = save(
        max_before(records, "received_at", "sent_at", "high_mark"), f"{scratch}/marks"
    )

    def build_loss_metrics(delay: timedelta) -> Column:
        late_count = count_if(col("sent_at") < col("high_mark") - lit(delay))
        return struct(
            lit(int(delay.total_seconds())).alias("delay_seconds"),
            late_count.alias("records_behind"),
            try_divide(late_count, count("*")).alias("share_behind"),
        )

    metrics = records.join(high_watermarks, "received_at").agg(
        array(*map(build_loss_metrics, delays)).alias("losses")
    )
    return metrics.select(inline("losses"))
