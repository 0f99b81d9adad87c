from collections import Counter
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, when

from millrace.jobs.topic.copying import copy_records
from millrace.jobs.topic.health import offset_gaps
from millrace.plans.pushdown import measure_scan, inspect_pushdown
from millrace.sources.offsets import EARLIEST, LATEST, offsets_json, parse_range
from millrace.sources.topics import POSITION, FolderBroker, FolderTopic
from millrace.storage.folders import read_folder
from millrace.streaming import sinks
from millrace.streaming.batches import Batch
from tests.support.rows import collect_multiset, record, collect_tuples, values
from tests.support.streams import (
    SimulatedCrash,
    Feed,
    failing_move,
    await_termination,
    drop_last_commit,
)


def records(*positions):
    return [record(offset, partition=partition) for partition, offset in positions]


@pytest.mark.parametrize(
    ("start", "end"),
    [
        ("beginning", LATEST),
        ("[1]", LATEST),
        ('{"other": {"0": 1}}', LATEST),
        ('{"tips": {"zero": 1}}', LATEST),
        ('{"tips": {"0": "1"}}', LATEST),
        ('{"tips": {"0": true}}', LATEST),
        ('{"tips": {"0": -3}}', LATEST),
        ('{"tips": {"0": 11}}', '{"tips": {"0": 10}}'),
        (LATEST, LATEST),
        (EARLIEST, EARLIEST),
    ],
)
def test_rejects_malformed_or_reversed_offset_ranges(start, end):
    with pytest.raises(ValueError):
        parse_range(start, end, "tips")


def test_offset_range_includes_start_and_excludes_end(spark, tmp_path):
    feed = Feed(spark, tmp_path / "in").add(
        records((0, 1), (0, 2), (0, 9), (0, 10), (1, 2**40))
    )
    result_df = FolderTopic(spark, "tips", feed.path).read(
        '{"tips": {"0": 2}}', '{"tips": {"0": 10}}'
    )
    assert collect_multiset(result_df, *POSITION) == collect_multiset(
        [(0, 2), (0, 9), (1, 2**40)]
    )
    assert inspect_pushdown(result_df, "msg_offset").applied


def test_applies_starting_offsets_across_many_partitions(spark, tmp_path):
    positions = [
        (partition, offset) for partition in range(3000) for offset in range(4)
    ]
    feed = Feed(spark, tmp_path / "in").add(records(*positions))
    start_offsets = {partition: partition % 5 for partition in range(0, 3000, 2)}
    result_df = FolderTopic(spark, "tips", feed.path).read(
        offsets_json("tips", start_offsets)
    )
    assert collect_multiset(result_df, *POSITION) == collect_multiset(
        (p, o) for p, o in positions if o >= start_offsets.get(p, 0)
    )


@pytest.mark.parametrize("start", [LATEST, '{"tips": {"0": 6}}'])
def test_starting_offsets_apply_only_to_first_run(
    spark, tmp_path, out, settings, start
):
    feed = Feed(spark, tmp_path / "in").add(records((0, 4), (0, 5)))
    topic = FolderTopic(spark, "tips", feed.path)
    await_termination(
        sinks.to_parquet(
            topic.stream(start, checkpoint=settings.checkpoint), out, settings
        )
    )
    feed.add(records((0, 6), (1, 0)))
    await_termination(
        sinks.to_parquet(
            topic.stream(LATEST, checkpoint=settings.checkpoint), out, settings
        )
    )
    assert collect_multiset(read_folder(spark, out), *POSITION) == collect_multiset(
        [(0, 6), (1, 0)]
    )


def as_stream(topic, out, settings):
    rate_limited_df = topic.stream(EARLIEST, 5, settings.checkpoint)
    return sinks.to_folder(rate_limited_df, out, settings, with_batch_id=True)


@pytest.mark.parametrize("copy", [as_stream, copy_records])
def test_batch_limit_splits_large_file_in_offset_order(
    spark, tmp_path, out, settings, copy
):
    backlog = [(0, 3 * n) for n in range(12)] + [(7, 2**40 + n) for n in range(6)]
    feed = Feed(spark, tmp_path / "in").add(
        records(*Random(0).sample(backlog, len(backlog)))
    )
    topic = FolderTopic(spark, "tips", feed.path)
    await_termination(copy(topic, out, settings))
    drop_last_commit(settings)
    feed.add(records((0, 99), (8, 0)))
    await_termination(copy(topic, out, settings))

    rows = sorted(collect_tuples(read_folder(spark, out), *POSITION, "batch_id"))
    assert [row[:2] for row in rows] == sorted([*backlog, (0, 99), (8, 0)])
    assert Counter(batch_id for *_, batch_id in rows) == {0: 5, 1: 5, 2: 5, 3: 3, 4: 2}
    assert all(a[2] <= b[2] for a, b in pairwise(rows) if a[0] == b[0])
    assert {partition for partition, _, batch_id in rows if batch_id == 0} == {0, 7}


def test_copy_skips_files_outside_batch_time_range(
    spark, tmp_path, out, settings, monkeypatch
):
    feed = Feed(spark, tmp_path / "in")
    for second in range(3):
        high_offset_record = record(2**40 + second, received=second, partition=1)
        feed.add([record(second, received=second), high_offset_record])
    rows_read, original_append = [], Batch.append

    def measure_and_append(batch, df, folder):
        rows_read.append(measure_scan(df, 6).rows_read)
        original_append(batch, df, folder)

    monkeypatch.setattr(Batch, "append", measure_and_append)
    await_termination(
        copy_records(FolderTopic(spark, "tips", feed.path), out, settings, 2)
    )
    assert values(read_folder(spark, out), "batch_id") == [0, 0, 1, 1, 2, 2]
    assert rows_read == [2, 2, 2]


def test_copy_preserves_duplicates_and_null_or_extreme_arrival_times(
    spark, tmp_path, out, settings
):
    arrival_seconds = [9.000001, None, -1e9, None, None, None, 0.000002, 1e9, 0.000001]
    rows = [
        record(offset, received=second or 0)
        for offset, second in enumerate(arrival_seconds)
    ]
    rows = [row if arrival_seconds[row[1]] else (*row[:-1], None) for row in rows] + [
        record(9)
    ] * 2
    feed = Feed(spark, tmp_path / "in").add(rows[::2]).add(rows[1::2])
    await_termination(
        copy_records(FolderTopic(spark, "tips", feed.path), out, settings, 3)
    )
    assert collect_multiset(read_folder(spark, out)) == collect_multiset(
        (*row, index // 3) for index, row in enumerate(rows)
    )


def test_copy_resumes_checkpointed_ranges_without_arrival_times(
    spark, tmp_path, out, settings
):
    range_file = Path(settings.checkpoint, "ranges-tips", f"{0:012d}.json")
    range_file.parent.mkdir(parents=True)
    range_file.write_text('{"partition_no": 0, "first_offset": 0, "last_offset": 1}')
    feed = Feed(spark, tmp_path / "in").add(records((0, 0), (0, 1), (0, 2)))
    await_termination(
        copy_records(FolderTopic(spark, "tips", feed.path), out, settings)
    )
    assert collect_multiset(
        read_folder(spark, out), "msg_offset", "batch_id"
    ) == collect_multiset([(0, 0), (1, 0), (2, 1)])


def test_rejects_zero_records_per_batch(spark, tmp_path):
    with pytest.raises(ValueError, match="at least one record"):
        FolderTopic(spark, "tips", str(tmp_path)).stream(records_per_batch=0)


def test_batch_reads_whole_segments_up_to_record_limit(spark, tmp_path, out, settings):
    feed = Feed(spark, tmp_path / "in")
    for base_offset in range(0, 10, 2):
        feed.add([record(base_offset), record(base_offset + 1)])
    rate_limited_df = FolderTopic(spark, "tips", feed.path, segment_records=2).stream(
        records_per_batch=7
    )
    await_termination(
        sinks.to_folder(rate_limited_df, out, settings, with_batch_id=True)
    )
    assert values(read_folder(spark, out), "batch_id") == [0] * 6 + [1] * 4


def make_numbered_messages(spark, start_id, count):
    """Build sequential messages where half share a hot key and the rest have unique keys."""
    id_string = col("id").cast("string")
    key = when(col("id") % 2 == 0, "hot").otherwise(id_string)
    df = spark.range(start_id, start_id + count, numPartitions=3)
    return sinks.as_messages(
        df.select(key.alias("key"), id_string.alias("value")), "news"
    )


def test_broker_send_is_idempotent_per_tag_and_preserves_per_key_order(spark, out):
    broker = FolderBroker(spark, out)
    for tag, start_id in (("first", 0), ("first", 0), ("second", 40)):
        broker.send(make_numbered_messages(spark, start_id, 40), tag)
    published_df = broker.topic("news").read()
    assert (
        len(set(collect_tuples(published_df, *POSITION))) == published_df.count() == 80
    )
    assert offset_gaps(published_df).isEmpty()
    hot_key_rows = sorted(
        collect_tuples(published_df.filter("msg_key = 'hot'"), *POSITION, "msg_value")
    )
    assert len({partition for partition, *_ in hot_key_rows}) == 1
    assert [int(value) for *_, value in hot_key_rows] == list(range(0, 80, 2))
    assert set(values(published_df, "topic")) == {"news"}
    assert [entry.name for entry in Path(out, "_appends").iterdir()] == ["second"]
    assert broker.topic("unused").read().isEmpty()


def test_offsets_stay_contiguous_after_producer_crashes_mid_send(spark, out):
    FolderBroker(spark, out).send(make_numbered_messages(spark, 0, 20), "first")
    with failing_move(1, SimulatedCrash(), into="/topic=news/"), pytest.raises(
        SimulatedCrash
    ):
        FolderBroker(spark, out).send(make_numbered_messages(spark, 20, 20), "second")
    broker = FolderBroker(spark, out)
    for tag, start_id in (("second", 20), ("third", 40)):
        broker.send(make_numbered_messages(spark, start_id, 20), tag)
    published_df = broker.topic("news").read()
    assert (
        len(set(collect_tuples(published_df, *POSITION))) == published_df.count() == 60
    )
    assert offset_gaps(published_df).isEmpty()
