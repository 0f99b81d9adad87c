import logging
import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from millrace.plans.pushdown import plan_text
from millrace.sources.topics import FolderBroker
from millrace.storage.folders import JOURNAL_FOLDER, force_evaluation, read_folder
from millrace.storage.keyed import KeyedTable
from millrace.streaming import sinks
from millrace.streaming.batches import for_each_batch
from millrace.streaming.settings import AS_SOON_AS_POSSIBLE, StreamSettings
from tests.support.rows import collect_multiset, collect_tuples, values
from tests.support.streams import (
    Feed,
    failing_move,
    await_termination,
    drop_last_commit,
)


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path / "in", "n int, kind string").add([(1, "a"), (2, "b")])


@pytest.mark.parametrize("sink", [sinks.to_parquet, sinks.to_folder])
def test_batch_retry_does_not_duplicate_rows(spark, feed, out, settings, sink):
    await_termination(sink(feed.stream(), out, settings, ["kind"]))
    drop_last_commit(settings)
    feed.add([(3, "a")])
    resumed_query = await_termination(sink(feed.stream(), out, settings, ["kind"]))
    assert resumed_query.recentProgress[0].batchId == 0
    assert values(read_folder(spark, out), "n") == [1, 2, 3]


@pytest.mark.parametrize("sink", [sinks.to_keyed_table, sinks.to_snapshot])
def test_batch_retry_does_not_double_count(spark, feed, out, settings, sink):
    counts_df = feed.stream().groupBy("kind").count()
    table = KeyedTable(spark, out, ["kind"])
    await_termination(sink(counts_df, table, settings))
    drop_last_commit(settings)
    feed.add([(3, "a")])
    await_termination(sink(counts_df, table, settings))
    assert dict(collect_tuples(table.read())) == {"a": 2, "b": 1}


@pytest.mark.parametrize("sink", [sinks.to_parquet, sinks.to_folder])
def test_folder_sink_requires_checkpoint_and_streaming_input(
    spark, feed, out, settings, sink
):
    with pytest.raises(ValueError, match="checkpoint"):
        sink(feed.stream(), out, StreamSettings())
    with pytest.raises(ValueError, match="bounded"):
        sink(spark.range(1), out, settings)


def test_streams_cannot_share_checkpoint_or_file_sink(feed, out, settings):
    await_termination(sinks.to_parquet(feed.stream(), out, settings))
    with pytest.raises(ValueError, match="belongs to stream"):
        sinks.to_parquet(feed.stream(), f"{out}-2", replace(settings, name="other"))
    with pytest.raises(ValueError, match="another checkpoint"):
        sinks.to_parquet(
            feed.stream(), out, replace(settings, checkpoint=f"{out}-checkpoint")
        )


def test_starting_stream_leaves_session_config_unchanged(spark, feed, out, settings):
    original_conf = spark.conf.getAll
    await_termination(sinks.to_folder(feed.stream(), out, settings))
    assert spark.conf.getAll == original_conf


def test_state_partition_count_does_not_limit_batch_parallelism(feed, settings):
    plans = []

    def capture_aggregation_plan(batch):
        force_evaluation(batch.rows)
        plans.append(plan_text(batch.rows.groupBy("n").count()))

    query = await_termination(
        for_each_batch(feed.stream().distinct(), capture_aggregation_plan, settings)
    )
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert re.search(r"hashpartitioning\(n#\d+, 4\)", plans[0])


def test_journal_does_not_grow_with_batch_count(feed, out, settings):
    await_termination(
        sinks.to_folder(feed.add([(3, "a")]).add([(4, "a")]).stream(), out, settings)
    )
    assert len(list(Path(out, JOURNAL_FOLDER).iterdir())) == 1


def test_failure_between_route_writes_does_not_duplicate_rows(
    spark, feed, out, settings, caplog
):
    stream_df = feed.add([(3, None), (4, "unknown")]).stream()
    with failing_move(1, OSError(), into="kind="), pytest.raises(
        StreamingQueryException
    ):
        await_termination(sinks.to_routes(stream_df, "kind", ["a", "b"], out, settings))
    assert read_folder(spark, out).count() == 1

    with caplog.at_level(logging.INFO, "millrace"):
        await_termination(sinks.to_routes(stream_df, "kind", ["a", "b"], out, settings))
    assert collect_multiset(read_folder(spark, out)) == collect_multiset(
        [(1, "a"), (2, "b")]
    )
    for line in (
        "batch 0 started",
        f"batch 0: 1 rows in {out}/kind=b",
        "batch 1 finished",
    ):
        assert line in caplog.text


def test_live_table_shows_new_rows_and_persists_after_stream_stops(
    spark, feed, out, settings
):
    live_settings = replace(settings, trigger=AS_SOON_AS_POSSIBLE)
    query = sinks.to_live_table(feed.stream(), "live_numbers", out, live_settings)
    query.processAllAvailable()
    assert values(spark.sql("SELECT n FROM live_numbers"), "n") == [1, 2]
    feed.add([(3, "a")])
    query.processAllAvailable()
    query.stop()
    assert values(spark.table("live_numbers"), "n") == [1, 2, 3]


def test_memory_table_uses_stream_name(spark, feed):
    await_termination(
        sinks.to_memory(feed.stream(), StreamSettings(name="held_numbers"))
    )
    assert values(spark.table("held_numbers"), "n") == [1, 2]


@pytest.mark.parametrize(("mode", "shown"), [("update", 1), ("complete", 3)])
def test_console_sink_respects_output_mode(feed, settings, capsys, mode, shown):
    counts_df = feed.add([(3, "x" * 40)]).stream().groupBy("kind").count()
    await_termination(sinks.to_console(counts_df, settings, mode, truncate=False))
    stdout = capsys.readouterr().out
    assert f"Batch 1: {shown} rows" in stdout
    assert "x" * 40 in stdout


@pytest.mark.parametrize(
    ("schema", "topic", "complaint"),
    [
        ("key string", "news", "need a value"),
        ("value int", "news", "value of a message must be text or bytes"),
        ("key int, value string", "news", "key of a message must be text or bytes"),
        ("value string", None, "need a topic"),
    ],
)
def test_rejects_invalid_message_schema_before_writing(
    spark, tmp_path, out, settings, schema, topic, complaint
):
    stream_df = Feed(spark, tmp_path / "in", schema).stream()
    with pytest.raises(ValueError, match=complaint):
        sinks.to_topic(stream_df, FolderBroker(spark, out), settings, topic)
    assert not Path(out).exists()


def test_null_value_messages_fail_stream_or_go_to_dead_letter_folder(
    spark, tmp_path, out, settings
):
    messages = [("a", "k", "1"), ("b", None, ""), ("a", "k", None), (None, "k", "2")]
    message_feed = Feed(
        spark, tmp_path / "in", "topic string, key string, value string"
    ).add(messages)
    broker = FolderBroker(spark, out)
    dead_letter_dir = f"{tmp_path}/unsent"
    with pytest.raises(StreamingQueryException, match="has no value"):
        await_termination(sinks.to_topic(message_feed.stream(), broker, settings))
    await_termination(
        sinks.to_topic(message_feed.stream(), broker, settings, unsent=dead_letter_dir)
    )
    assert collect_tuples(broker.topic("a").read(), "msg_key", "msg_value") == [
        (b"k", b"1")
    ]
    assert collect_tuples(broker.topic("b").read(), "msg_key", "msg_value") == [
        (None, b"")
    ]
    assert collect_multiset(read_folder(spark, dead_letter_dir)) == collect_multiset(
        messages[2:]
    )
