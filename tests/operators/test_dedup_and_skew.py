from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, when

from millrace.operators.dedup import (
    first_per_session,
    deduplicate,
    deduplicate_per_window,
)
from millrace.operators.skew import (
    SALT_BUCKETS,
    find_hot_keys,
    find_frequent_keys,
    probe,
    choose_salt_buckets,
)
from millrace.operators.windows import Windows
from millrace.session import SHUFFLE_PARTITIONS, scoped_settings
from millrace.storage.folders import read_folder
from millrace.streaming import sinks
from tests.support.rows import HOUR, at, collect_tuples, values
from tests.support.streams import Feed, await_termination, state_rows

SCHEMA = "id int, user string, t timestamp"
TWO_MINUTE_WINDOWS = Windows(timedelta(minutes=2), delay=timedelta(minutes=1))


@pytest.mark.parametrize(("spread", "passes"), [(1, 1), (SALT_BUCKETS, 2)])
def test_deduplicates_per_window_across_restarts_and_evicts_state(
    spark, tmp_path, out, settings, spread, passes
):
    feed = Feed(spark, tmp_path / "in", SCHEMA)
    deduped_df = deduplicate_per_window(
        feed.stream(), ["user"], "t", TWO_MINUTE_WINDOWS, ["id"], spread
    )
    feed.add([(1, "a", at(0)), (2, None, at(1))])
    await_termination(sinks.to_parquet(deduped_df, out, settings))
    feed.add(
        [(3, "a", at(119)), (4, None, at(2)), (5, "a", at(120)), (6, "A", at(HOUR))]
    )
    restarted_query = await_termination(sinks.to_parquet(deduped_df, out, settings))
    assert values(read_folder(spark, out), "id") == [1, 2, 5, 6]
    assert state_rows(restarted_query) == passes


@pytest.mark.parametrize(
    "cuts", [[], [1], [3]], ids=["one batch", "between copies", "later"]
)
def test_emits_key_again_after_session_gap_regardless_of_batching(
    spark, tmp_path, out, settings, cuts
):
    rows = [(n, "a", at(hours * HOUR)) for n, hours in enumerate([0, 0.5, 10, 30, 99])]
    feed = Feed(spark, tmp_path / "in", SCHEMA)
    for start, end in pairwise([0, *cuts, len(rows)]):
        feed.add(reversed(rows[start:end]))
    deduped_df = first_per_session(
        feed.stream(), ["user"], "t", timedelta(hours=1), timedelta(0)
    )
    query = await_termination(
        sinks.to_parquet(deduped_df.select("first.*"), out, settings)
    )
    assert values(read_folder(spark, out), "id") == [0, 2, 3]
    assert state_rows(query) == 1


def test_deduplicates_hot_key_across_multiple_tasks(spark, tmp_path, out, settings):
    feed = Feed(spark, tmp_path / "in", SCHEMA).add(
        (n, "hot", at(0)) for n in range(20 * SALT_BUCKETS)
    )
    await_termination(
        sinks.to_parquet(deduplicate(feed.stream(), ["user"], ["id"]), out, settings)
    )
    first_pass_state_df = (
        spark.read.format("statestore")
        .option("operatorId", 1)
        .load(settings.checkpoint)
    )
    assert first_pass_state_df.count() == SALT_BUCKETS
    assert set(values(first_pass_state_df, "partition_id")) == {0, 1}
    assert read_folder(spark, out).count() == 1


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    key = when(id_col % 3 == 0, -1).when(id_col % 50 == 1, -2).otherwise(id_col)
    actual = dict(
        collect_tuples(
            find_frequent_keys(spark.range(150_000).select(key.alias("k")), "k", 0.008)
        )
    )
    assert actual == {
        -1: pytest.approx(50_000, abs=75),
        -2: pytest.approx(2000, abs=75),
    }


def test_probe_detects_whether_keys_need_salting(spark):
    id_col = col("id")
    sample_df = probe(spark.range(60_000)).withColumns(
        {
            "hot": when(id_col % 3 == 0, -1).otherwise(id_col),
            "often_null": when(id_col % 3 != 0, id_col),
        }
    )
    assert find_hot_keys(sample_df, "hot") == [-1]
    assert choose_salt_buckets(sample_df, "often_null") == SALT_BUCKETS
    assert choose_salt_buckets(sample_df, "hot", "id") == 1


def test_hot_key_threshold_decreases_with_more_shuffle_partitions(spark):
    id_col = col("id")
    sample_df = spark.range(100_000).select(
        when(id_col % 500 == 0, -1).otherwise(id_col).alias("k")
    )
    assert find_hot_keys(sample_df, "k") == []
    with scoped_settings(spark, {SHUFFLE_PARTITIONS: "4000"}):
        assert find_hot_keys(sample_df, "k") == [-1]
