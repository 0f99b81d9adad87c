import logging
from dataclasses import replace

import pytest
from pyspark.sql.functions import raise_error

from millrace.session import scoped_settings
from millrace.sources.counter import live_counter
from millrace.streaming import sinks
from millrace.streaming.progress import MetricsTable
from millrace.streaming.settings import StreamSettings
from millrace.streaming.supervisor import StreamFailed, Supervisor, stop_all
from tests.support.rows import collect_multiset, values
from tests.support.streams import Feed


def start_unbounded_stream(spark, name):
    return sinks.to_memory(
        live_counter(spark), StreamSettings(trigger="1 second", name=name)
    )


def test_wait_logs_heartbeats_and_stops_streams_on_timeout(spark, caplog):
    query = start_unbounded_stream(spark, "ticking")
    with caplog.at_level(logging.INFO, "millrace"):
        Supervisor([query], heartbeat_seconds=0.1).wait(timeout_seconds=1)
    assert caplog.text.count("heartbeat of stream ticking") > 1
    assert not query.isActive


def test_stop_all_stops_streams_without_query_handles(spark, caplog):
    for name in ("one", "two"):
        start_unbounded_stream(spark, name)
    with caplog.at_level(logging.INFO, "millrace"):
        stop_all(spark)
    assert spark.streams.active == []
    assert sorted(caplog.messages) == ["stopping stream one", "stopping stream two"]


def test_stream_failure_raises_and_stops_other_streams(spark, tmp_path):
    feed = Feed(spark, tmp_path / "in", "n int").add([[1]])
    failing_df = feed.stream().select(
        raise_error("a failure made up for the test").cast("int")
    )
    queries = [
        start_unbounded_stream(spark, "sound"),
        sinks.to_memory(failing_df, StreamSettings(name="doomed")),
    ]
    with pytest.raises(StreamFailed, match="stream doomed failed"):
        Supervisor(queries).wait()
    assert spark.streams.active == []


def test_records_one_metrics_row_per_batch(spark, tmp_path, out, settings):
    grouped = (
        Feed(spark, tmp_path / "in", "n int")
        .add([[1], [2]])
        .add([[3]])
        .stream()
        .groupBy("n")
    )
    with MetricsTable(spark, out) as metrics:
        query = sinks.to_memory(
            grouped.count(), replace(settings, name="measured"), "complete"
        )
        Supervisor([query], heartbeat_seconds=0.2, on_heartbeat=metrics.record).wait()
        metrics.record([query])
    metric_rows = collect_multiset(
        metrics.read(), "stream_name", "batch_id", "input_rows", "state_rows"
    )
    assert metric_rows == collect_multiset(
        [("measured", 0, 2, 2), ("measured", 1, 1, 3)]
    )
    assert min(values(metrics.read(), "state_memory_bytes")) > 0


def test_records_metrics_for_all_batches_between_heartbeats(
    spark, tmp_path, out, settings
):
    feed = Feed(spark, tmp_path / "in", "n int")
    for number in range(6):
        feed.add([[number]])
    short_retention_conf = {"spark.sql.streaming.numRecentProgressUpdates": "2"}
    with scoped_settings(spark, short_retention_conf), MetricsTable(
        spark, out
    ) as metrics:
        query = sinks.to_memory(feed.stream(), replace(settings, name="forgetful"))
        Supervisor([query], heartbeat_seconds=600, on_heartbeat=metrics.record).wait()
    assert len(query.recentProgress) <= 2
    assert values(metrics.read(), "batch_id") == list(range(6))
