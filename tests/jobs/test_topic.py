import math
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest

from millrace.jobs.topic import consumers, health, queries, sql
from millrace.sources.files import read_parquet
from millrace.sources.tables import TIP_LOG, TIP_LOG_COMMITS
from millrace.sources.topics import POSITION, RECORD_SCHEMA, FolderTopic
from tests.support.oracle import assert_matches_sql, fetch_sql_rows
from tests.support.rows import (
    DAY,
    at,
    collect_multiset,
    make_df,
    record,
    collect_tuples,
    values,
)
from tests.support.streams import SimulatedCrash, Feed, failing_move


def test_throttled_stream_respects_batch_limit_and_offset_order(spark, data):
    delivered_df = queries.stream_throttled(spark, data)
    assert_matches_sql(delivered_df.drop("batch_id"), sql.ALL_RECORDS_SQL, data)
    rows = sorted(collect_tuples(delivered_df, *POSITION, "batch_id"))
    assert max(Counter(batch_id for *_, batch_id in rows).values()) <= math.ceil(
        len(rows) / 5
    )
    assert all(a[2] <= b[2] for a, b in pairwise(rows) if a[0] == b[0])


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    delays = defaultdict(list)
    delay_us_expr = "epoch_us(received_at) - epoch_us(sent_at)"
    for partition, delay in fetch_sql_rows(
        "FROM tip_log", data_dir, "partition_no", delay_us_expr
    ):
        delays[partition].append(delay)
    actual = collect_tuples(queries.delay_quantiles(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(delays)
    for partition, count, *estimates, max_delay in actual:
        partition_delays = delays[partition]
        assert (count, max_delay) == (len(partition_delays), max(partition_delays))
        for quantile, estimate in zip(
            health.QUANTILES.values(), estimates, strict=True
        ):
            assert estimate in partition_delays
            assert (
                sum(delay < estimate for delay in partition_delays) / count
                <= quantile + 0.002
            )
            assert (
                sum(delay <= estimate for delay in partition_delays) / count
                >= quantile - 0.002
            )


def test_detects_offset_gaps_regardless_of_64_offset_alignment(spark):
    offsets = sorted({*Random(0).sample(range(640), 500), *range(704, 896), 2**63 - 1})
    gaps_df = health.offset_gaps(make_df(spark, RECORD_SCHEMA, map(record, offsets)))
    expected = [(0, a + 1, b - 1, b - a - 1) for a, b in pairwise(offsets) if b > a + 1]
    assert collect_multiset(gaps_df) == collect_multiset(expected)


def test_consumer_lag_matches_sql_above_broadcast_limit(spark, data):
    records_df = TIP_LOG.read(spark, data)
    commits_df = TIP_LOG_COMMITS.read(spark, data)
    lag_df = consumers.compute_consumer_lag(records_df, commits_df, max_broadcast=0)
    assert_matches_sql(lag_df, sql.CONSUMER_LAG_SQL, data)


def test_resumed_consumer_group_delivers_exactly_once_despite_crash_before_commit(
    spark, tmp_path, out
):
    feed = Feed(spark, tmp_path / "in").add(map(record, range(4)))
    future_commits_df = make_df(
        spark, TIP_LOG_COMMITS.schema, [("audit", 0, 2, at(36_500 * DAY))]
    )

    def resume_group():
        topic = FolderTopic(spark, "tips", feed.path)
        commits_path = f"{tmp_path}/positions"
        delivered_df = consumers.resume_consumer_group(
            topic, "audit", out, commits_path, future_commits_df
        )
        return values(delivered_df, "msg_offset")

    with failing_move(0, SimulatedCrash(), into="/positions/"), pytest.raises(
        SimulatedCrash
    ):
        resume_group()
    feed.add([record(4)])
    assert [resume_group(), resume_group(), resume_group()] == [[2, 3], [4], []]
    assert values(read_parquet(spark, out, RECORD_SCHEMA), "msg_offset") == [2, 3, 4]
