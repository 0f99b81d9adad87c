"""Tests for replaying recordings that are empty, skewed in time or larger than one batch."""

import pytest

from millrace.jobs.invoices import queries as invoices
from millrace.jobs.orders import queries as orders
from millrace.jobs.orders.sql import INTERVAL_JOIN_SQL
from millrace.jobs.tips import dedup
from millrace.jobs.tips import queries as tips
from millrace.jobs.tips.records import TUMBLING
from millrace.jobs.tips.sql import USER_SESSIONS_SQL
from millrace.jobs.topic import queries as topic
from millrace.session import get_parallelism
from millrace.sources.tables import ORDER_FEED, ORDER_ITEM_LOG, TIP_LOG
from millrace.storage.folders import read_folder
from millrace.streaming import replay, sinks
from tests.support.oracle import assert_matches_sql
from tests.support.rows import DAY, HOUR, at, record, collect_tuples
from tests.support.tables import write_data_folder


def test_earlier_windows_close_when_one_stream_ends_early(spark, tmp_path):
    recording = {
        ORDER_FEED: [
            ("first", "created", None, at(0)),
            ("last", "created", None, at(DAY)),
        ],
        ORDER_ITEM_LOG: [record(0, {"order_id": "other"}, received=HOUR)],
    }
    joined_df = orders.stream_left_join(spark, write_data_folder(tmp_path, recording))
    assert collect_tuples(joined_df) == [("first", None, None, at(0), at(600))]


def test_single_timestamp_recording_is_delivered_exactly_once(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, {TIP_LOG: [record(n, received=0.5) for n in range(3)]}
    )
    assert collect_tuples(tips.window_counts_update(spark, data_dir)) == [
        (at(0), at(120), 3)
    ]


@pytest.mark.parametrize(
    ("query", "stated"),
    [
        (tips.user_sessions, USER_SESSIONS_SQL),
        (orders.items_time_range_join, INTERVAL_JOIN_SQL),
    ],
    ids=["sessions", "join"],
)
def test_result_is_independent_of_batch_size(spark, data, monkeypatch, query, stated):
    monkeypatch.setattr(replay, "BATCH_ROWS_PER_TASK", 60)
    assert_matches_sql(query(spark, data), stated, data)


@pytest.mark.parametrize("hours", [4, 10])
def test_peak_state_size_does_not_grow_with_recording_length(
    spark, tmp_path, out, monkeypatch, hours
):
    monkeypatch.setattr(replay, "BATCH_ROWS_PER_TASK", 120 // get_parallelism(spark))
    minutes = range(60 * hours)
    recording = {
        TIP_LOG: [record(n, {"user_id": str(n)}, received=60 * n) for n in minutes]
    }
    data_dir = write_data_folder(tmp_path, recording)
    started_queries = []

    def start_dedup_query(records_df, settings):
        deduplicated_df = dedup.one_per_window(records_df, TUMBLING, spread=1)
        started_queries.append(sinks.to_parquet(deduplicated_df, out, settings))
        return started_queries[-1]

    replay.Replay(spark, data_dir, TIP_LOG, state=replay.StateGrowth.PER_KEY).run(
        start_dedup_query
    )
    state_metrics = [
        progress.stateOperators[0]
        for query in started_queries
        for progress in query.recentProgress
    ]
    assert (
        max(state.numRowsTotal + state.numRowsRemoved for state in state_metrics) <= 125
    )
    assert all("rocksdbSstFileSize" in state.customMetrics for state in state_metrics)
    assert read_folder(spark, out).count() == len(minutes)


@pytest.mark.parametrize(
    "query",
    [
        invoices.frequent_baskets,
        invoices.ingest_ledger,
        invoices.product_recommendations,
        invoices.stream_file_by_file,
        invoices.stream_run_folder,
        orders.publish_totals,
        tips.backfill_handover,
        tips.late_records,
        tips.user_sessions,
        topic.stream_new_only,
        topic.stream_throttled,
    ],
)
def test_empty_recording_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_data_folder(tmp_path, {})).isEmpty()
