"""Monitoring reports for streams replayed from the recorded tables in a data directory."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.jobs.orders import matching
from millrace.jobs.tips import counts, dedup, records
from millrace.plans.pushdown import get_streaming_plan
from millrace.sources.tables import ORDER_FEED, ORDER_ITEM_LOG, RATE_TICKS, TIP_LOG
from millrace.storage.folders import read_folder, save
from millrace.streaming import sinks
from millrace.streaming.progress import (
    METRICS_SCHEMA,
    BatchProgressListener,
    MetricsTable,
    create_metrics_df,
    window_progress,
)
from millrace.streaming.replay import Replay, StateGrowth
from millrace.streaming.settings import AS_SOON_AS_POSSIBLE, StreamSettings
from millrace.streaming.supervisor import Supervisor

COPY_STATUS_SCHEMA = "stream_name string, rows_written bigint, is_active boolean"
STREAM_REPORT_SCHEMA = "stream_name string, output_mode string, input_rows bigint, state_rows bigint, plan string"
# Aggregations support any output mode, deduplication all but "complete", joins only "append".
STREAM_OUTPUT_MODES = {
    "window_counts": "update",
    "unique_users": "append",
    "order_lines": "append",
}


def progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the progress metrics of a windowed tip count after each day's delivery."""
    replay = Replay(spark, data_dir, TIP_LOG, state=StateGrowth.PER_WINDOW)
    batch_metrics: list[dict[str, Any]] = []

    def count_tips(tips: DataFrame, settings: StreamSettings) -> StreamingQuery:
        return sinks.to_parquet(
            counts.per_window(tips), replay.output("windows"), settings
        )

    def record_batch_metrics(day: date, query: StreamingQuery) -> None:
        batch_metrics.extend(
            {"delivery_day": day, **batch} for batch in listener.new_batches(query)
        )

    with BatchProgressListener(spark) as listener:
        replay.run_day_by_day(
            count_tips, columns=["received_at"], after_day=record_batch_metrics
        )
    metrics = create_metrics_df(
        spark, batch_metrics, f"delivery_day date, {METRICS_SCHEMA}"
    )
    return save(window_progress(metrics, "delivery_day"), replay.output("report"))


def runtime_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics of an ingest stream and a windowed count over the same daily input."""
    replay = Replay(spark, data_dir, TIP_LOG, state=StateGrowth.PER_WINDOW)
    metrics = MetricsTable(spark, replay.output("metrics"))
    supervisor = Supervisor(on_heartbeat=metrics.record)
    with metrics, replay.daily_deliveries() as deliveries, supervisor:
        tips = TIP_LOG.watch(spark, deliveries.folder)
        streams = {
            "tips_ingest": records.tip_rows(tips),
            "tips_counts": counts.per_window(tips),
        }
        _start_copy_streams(replay, streams, supervisor)
        for _ in deliveries.one_by_one():
            supervisor.catch_up()
    return metrics.read()


def supervise_stop_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows written by three streams that are stopped together mid-replay and restarted."""
    tables = RATE_TICKS, TIP_LOG, ORDER_FEED
    replay = Replay(spark, data_dir, *tables).restarted()
    for streams in replay.runs():
        streams_by_name = {
            table.name: stream for table, stream in zip(tables, streams, strict=True)
        }
        with Supervisor() as supervisor:
            _start_copy_streams(replay, streams_by_name, supervisor)
            supervisor.catch_up()
    statuses = [
        {
            "stream_name": query.name,
            "rows_written": read_folder(spark, replay.output(query.name)).count(),
            "is_active": query.isActive,
        }
        for query in supervisor.queries
    ]
    return create_metrics_df(spark, statuses, COPY_STATUS_SCHEMA)


def console_watch(
    spark: SparkSession,
    data_dir: str,
    output_modes: Mapping[str, str] = STREAM_OUTPUT_MODES,
) -> DataFrame:
    """Stream a count, a deduplication and a join to the console; report their plans and metrics."""
    tables = TIP_LOG, ORDER_FEED, ORDER_ITEM_LOG
    replay = Replay(spark, data_dir, *tables, state=StateGrowth.PER_KEY)
    tip_history, *order_history = (table.read(spark, data_dir) for table in tables)
    salt_buckets = dedup.estimate_user_salt_buckets(tip_history)
    hot_orders = matching.find_hot_orders(*order_history)
    reports = {
        name: {"stream_name": name, "output_mode": mode, "input_rows": 0}
        for name, mode in output_modes.items()
    }
    for tips, orders, items in replay.runs():
        streams = {
            "window_counts": counts.per_window(tips),
            "unique_users": dedup.one_per_window(tips, records.TUMBLING, salt_buckets),
            "order_lines": matching.in_same_window(orders, items, hot=hot_orders),
        }
        with BatchProgressListener(spark) as listener, Supervisor() as supervisor:
            for name, mode in output_modes.items():
                settings = replay.settings(name, AS_SOON_AS_POSSIBLE)
                supervisor.add(
                    sinks.to_console(streams[name], settings, mode, rows_shown=3)
                )
            supervisor.catch_up()
            for query in supervisor.queries:
                reports[query.name]["plan"] = get_streaming_plan(query)
                for batch in listener.new_batches(query):
                    reports[query.name]["input_rows"] += batch["input_rows"]
                    reports[query.name]["state_rows"] = batch["state_rows"]
    return create_metrics_df(spark, list(reports.values()), STREAM_REPORT_SCHEMA)


def _start_copy_streams(
    replay: Replay, streams: dict[str, DataFrame], supervisor: Supervisor
) -> None:
    """Start writing each stream to a Parquet folder named after it. Queries run until stopped."""
    for name, stream in streams.items():
        settings = replay.settings(name, AS_SOON_AS_POSSIBLE)
        supervisor.add(sinks.to_parquet(stream, replay.output(name), settings))
