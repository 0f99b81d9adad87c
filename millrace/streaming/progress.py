"""Collect streaming query progress metrics as rows."""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from threading import Condition
from typing import Any, Self

import pyarrow
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import QueryProgressEvent
from pyspark.sql.types import StructType

from millrace.storage.folders import declare_schema, read_folder
from millrace.streaming.supervisor import stream_label

log = logging.getLogger(__name__)

METRICS_SCHEMA = (
    "stream_name string, run_id string, batch_id bigint, batch_time timestamp, "
    "input_rows bigint, input_rows_per_second double, processed_rows_per_second double, "
    "batch_ms bigint, planning_ms bigint, processing_ms bigint, watermark timestamp, "
    "state_rows bigint, state_rows_removed bigint, state_memory_bytes bigint, "
    "late_groups_dropped bigint, recorded_at timestamp, is_active boolean, status string"
)

# Spark drops listener events once 10,000 are queued, so an event may never arrive.
_TIMEOUT_SECONDS = 60


class BatchProgressListener(StreamingQueryListener):
    """Collects metrics for every micro-batch the session completes inside the ``with`` block.

    A query itself retains only its last 100 progress updates.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._streams = spark.streams
        self._heard = Condition()
        self._unread: defaultdict[str, list[dict[str, Any]]] = defaultdict(list)
        self._last_heard: dict[str, int] = {}

    def __enter__(self) -> Self:
        self._streams.addListener(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._streams.removeListener(self)

    def new_batches(self, query: StreamingQuery) -> list[dict[str, Any]]:
        """Return metrics for the batches that the query has completed since the last call."""
        reports = (
            json.loads(progress.json) for progress in reversed(query.recentProgress)
        )
        latest_id = next(
            (report["batchId"] for report in reports if _is_executed_batch(report)), -1
        )
        run_id, name = query.runId, stream_label(query)
        with self._heard:
            self._heard.wait_for(
                lambda: self._last_heard.get(run_id, -1) >= latest_id, _TIMEOUT_SECONDS
            )
            if self._last_heard.get(run_id, -1) < latest_id:
                log.warning("stream %s has not reported its batch %d", name, latest_id)
            batch_metrics = self._unread.pop(run_id, [])
        status = {
            "stream_name": name,
            "recorded_at": datetime.now(UTC),
            "is_active": query.isActive,
            "status": query.status["message"],
        }
        return [status | metrics for metrics in batch_metrics]

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        report = json.loads(event.progress.json)
        if _is_executed_batch(report):
            with self._heard:
                self._unread[report["runId"]].append(_extract_metrics(report))
                self._last_heard[report["runId"]] = report["batchId"]
                self._heard.notify_all()

    def onQueryStarted(self, event: object) -> None:
        """No-op: start events carry no metrics."""

    def onQueryTerminated(self, event: object) -> None:
        """No-op: termination events carry no metrics."""


def _is_executed_batch(report: Mapping[str, Any]) -> bool:
    """Return whether the batch ran. Idle streams also report progress, using the next batch ID."""
    return "addBatch" in report["durationMs"]


def _extract_metrics(report: Mapping[str, Any]) -> dict[str, Any]:
    def sum_state_metric(name: str) -> int:
        return sum(operator[name] for operator in report["stateOperators"])

    watermark = report.get("eventTime", {}).get("watermark")
    return {
        "run_id": report["runId"],
        "batch_id": report["batchId"],
        "batch_time": datetime.fromisoformat(report["timestamp"]),
        "input_rows": report["numInputRows"],
        "input_rows_per_second": report.get("inputRowsPerSecond"),
        "processed_rows_per_second": report.get("processedRowsPerSecond"),
        "batch_ms": report["durationMs"].get("triggerExecution"),
        "planning_ms": report["durationMs"].get("queryPlanning"),
        "processing_ms": report["durationMs"]["addBatch"],
        "watermark": datetime.fromisoformat(watermark) if watermark else None,
        "state_rows": sum_state_metric("numRowsTotal"),
        "state_rows_removed": sum_state_metric("numRowsRemoved"),
        "state_memory_bytes": sum_state_metric("memoryUsedBytes"),
        # Spark counts these after partial aggregation, so they are groups and not records.
        "late_groups_dropped": sum_state_metric("numRowsDroppedByWatermark"),
    }


def window_progress(metrics_df: DataFrame, period_col: str) -> DataFrame:
    """Summarize a windowed aggregation's batch metrics as of the end of each period."""
    periods_df = metrics_df.groupBy(period_col).agg(
        F.sum("input_rows").alias("input_rows"),
        F.max("watermark").alias("watermark"),
        F.sum("state_rows_removed").alias("closed_windows"),
        max_by("state_rows", "batch_id").alias("open_windows"),
    )
    running_window = Window.orderBy(period_col)
    return periods_df.withColumn(
        "closed_windows", F.sum("closed_windows").over(running_window)
    )


def create_metrics_df(
    spark: SparkSession, rows: list[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small metrics DataFrame via Arrow, without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pyarrow.Table.from_pylist(rows, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


class MetricsTable(BatchProgressListener):
    """A monitoring table with one row per stream and batch.

    Start the streams within its ``with`` block, and pass :meth:`record` to their supervisor as
    ``on_heartbeat``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self._spark = spark
        self._folder = folder
        declare_schema(spark, folder, StructType.fromDDL(METRICS_SCHEMA))

    def record(self, queries: Iterable[StreamingQuery]) -> None:
        """Append metrics for the batches completed since the last call."""
        if metrics := [batch for query in queries for batch in self.new_batches(query)]:
            create_metrics_df(self._spark, metrics, METRICS_SCHEMA).write.parquet(
                self._folder, mode="append"
            )

    def read(self) -> DataFrame:
        """Read all batch metrics recorded so far."""
        return read_folder(self._spark, self._folder)
