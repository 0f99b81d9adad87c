"""Tests for tip jobs with nondeterministic results and for behavior across micro-batches."""

import csv
import io
import json
import math
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from millrace.jobs.tips import authors, counts, ingest, lateness, queries, sql
from millrace.jobs.tips.dedup import TIP_DEDUP_KEYS
from millrace.jobs.tips.profiles import BusinessProfiles
from millrace.jobs.tips.records import OUTPUT_FIELDS
from millrace.operators.windows import BOUNDS
from millrace.sources.files import read_parquet
from millrace.sources.tables import USERS
from millrace.sources.topics import POSITION, FolderTopic
from millrace.storage.folders import read_folder
from millrace.storage.keyed import KeyedTable
from tests.support.oracle import assert_matches_sql, fetch_sql_rows
from tests.support.rows import (
    DAY,
    HOUR,
    at,
    collect_multiset,
    record,
    collect_tuples,
    values,
)
from tests.support.streams import (
    SimulatedCrash,
    Feed,
    failing_move,
    await_termination,
    drop_last_commit,
    state_rows,
)


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path / "in")


@pytest.mark.parametrize(
    ("query", "candidates", "key"),
    [
        (
            queries.dedup_per_arrival,
            sql.ALL_TIP_FIELDS_SQL,
            ("user_id", "tip_receive_time"),
        ),
        (queries.dedup_tumbling, sql.TUMBLING_WINDOWS_SQL, ("user_id", "window_start")),
        (queries.dedup_sliding, sql.SLIDING_WINDOWS_SQL, ("user_id", "window_start")),
        (queries.drop_resends, sql.ALL_TIP_FIELDS_SQL, TIP_DEDUP_KEYS),
    ],
    ids=["arrival", "tumbling", "sliding", "resends"],
)
def test_deduplication_keeps_one_input_record_per_key(
    spark, data, query, candidates, key
):
    deduped_df = query(spark, data)
    expected_keys = set(fetch_sql_rows(candidates, data, *key)) - {(None,) * len(key)}
    assert collect_multiset(deduped_df, *key) == collect_multiset(expected_keys)
    assert set(collect_tuples(deduped_df)) <= set(
        fetch_sql_rows(candidates, data, *deduped_df.columns)
    )


def test_bounded_deduplication_keeps_all_keys_and_drops_recent_duplicates(spark, data):
    deduped_df = queries.drop_recent_resends(spark, data)
    arrivals_by_key = {}
    for *key, received_at in collect_tuples(deduped_df, *TIP_DEDUP_KEYS, "received_at"):
        seen_times = arrivals_by_key.setdefault(tuple(key), [])
        assert all(
            abs(received_at - seen_at) >= timedelta(hours=1) for seen_at in seen_times
        )
        seen_times.append(received_at)
    assert set(arrivals_by_key) == set(
        fetch_sql_rows(sql.ALL_TIP_FIELDS_SQL, data, *TIP_DEDUP_KEYS)
    ) - {(None,) * 4}


def test_each_batch_has_one_processing_timestamp(spark, data):
    started_at = datetime.now(UTC)
    result_df = queries.stamp_arrival(spark, data)
    [(_, first_ts), (_, second_ts)] = sorted(
        set(collect_tuples(result_df, "batch_id", "tip_receive_time"))
    )
    assert started_at <= first_ts < second_ts <= datetime.now(UTC)
    assert_matches_sql(
        result_df.drop("batch_id", "tip_receive_time"), sql.TIP_ROWS_SQL, data
    )


def test_routes_tips_by_score_category(spark, data):
    routed_df = queries.score_fanout(spark, data)
    fields = (*POSITION, "text", "compliment_count")
    assert collect_multiset(routed_df, *fields) == collect_multiset(
        fetch_sql_rows(sql.TIP_ROWS_SQL, data, *fields)
    )
    scores = collect_tuples(routed_df, "score", "score_category")
    for score, category in scores:
        assert category == (
            "low" if score <= 50 else "average" if score <= 75 else "high"
        )
    proportions = {
        name: n / len(scores) for name, n in Counter(name for _, name in scores).items()
    }
    expected = {"low": 0.505, "average": 0.25, "high": 0.245}
    assert proportions == pytest.approx(expected, abs=3 / math.sqrt(len(scores)))


def test_routes_dated_tips_by_recency(spark, data):
    routed_df = queries.recency_fanout(spark, data)
    assert_matches_sql(routed_df.drop("score"), sql.TIPS_BY_RECENCY_SQL, data)
    assert set(values(routed_df, "score")) <= set(range(101))


def assert_every_tip_is_published(published_df, data):
    fields = (*OUTPUT_FIELDS, "msg_offset")
    assert set(values(published_df, "out_key")) == {None}
    assert set(values(published_df, "random_number")) <= set(range(101))
    return collect_multiset(published_df, *fields), fetch_sql_rows(
        sql.TIP_ROWS_SQL, data, *fields
    )


def test_publishes_every_tip_as_csv(spark, data):
    published_df = queries.publish_csv(spark, data)
    decoded, tips = assert_every_tip_is_published(published_df, data)
    assert decoded == collect_multiset(
        tuple(None if field == "" else field for field in tip) for tip in tips
    )
    for _, message, *fields in collect_tuples(published_df):
        expected_fields = ["" if field is None else str(field) for field in fields]
        assert list(csv.reader(io.StringIO(message, newline=""))) == [expected_fields]


def test_publishes_every_tip_as_json(spark, data):
    published_df = queries.publish_json(spark, data)
    decoded, tips = assert_every_tip_is_published(published_df, data)
    assert decoded == collect_multiset(tips)
    for _, message, *fields in collect_tuples(published_df):
        named_fields = zip(
            (*OUTPUT_FIELDS, "offset", "random_number"), fields, strict=True
        )
        assert list(json.loads(message).items()) == [
            item for item in named_fields if item[1] is not None
        ]


def test_approx_distinct_users_is_within_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    tips = fetch_sql_rows(
        sql.ALL_TIP_FIELDS_SQL,
        data_dir,
        "strftime(tip_receive_time, '%Y-%m-%d')",
        "user_id",
    )
    estimates = collect_tuples(queries.approx_distinct_users(spark, data_dir))
    assert sorted(row[0] for row in estimates) == [
        *sorted({day for day, _ in tips}),
        "all",
    ]
    for period, tip_count, approx_users in estimates:
        users = [
            user for day, user in tips if period in (day, "all") and user is not None
        ]
        assert tip_count == len(users)
        assert approx_users == pytest.approx(len(set(users)), rel=0.03)


def test_heavy_hitters_match_exact_counts_within_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = fetch_sql_rows(sql.ALL_TIP_FIELDS_SQL, data_dir, "business_id")
    exact_counts = Counter(business for [business] in rows if business is not None)
    estimates = dict(collect_tuples(queries.heavy_businesses(spark, data_dir)))
    assert {
        business
        for business, n in exact_counts.items()
        if n >= 0.01 * exact_counts.total()
    } <= estimates.keys()
    for business, estimate in estimates.items():
        assert exact_counts[business] >= 0.006 * exact_counts.total()
        assert estimate == pytest.approx(
            exact_counts[business], abs=0.002 * exact_counts.total()
        )


def test_compliment_model_meets_auc_threshold_on_holdout(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scores = {
        row[:2]: row[2]
        for row in collect_tuples(queries.compliment_model(spark, data_dir))
    }
    holdout_sql = f"{sql.ALL_TIP_FIELDS_SQL} WHERE tip_receive_time >= '2024-03-02'"
    tips = fetch_sql_rows(
        holdout_sql,
        data_dir,
        "row(partition_no, msg_offset)",
        "text",
        "compliment_count",
    )
    is_unscored = {position: score is None for position, score in scores.items()}
    assert is_unscored == {position: text is None for position, text, _ in tips}
    labeled_scores = [
        (scores[position], n) for position, text, n in tips if None not in (text, n)
    ]
    positives = [score for score, compliments in labeled_scores if compliments > 0]
    negatives = [score for score, compliments in labeled_scores if compliments <= 0]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    assert u_statistic / (len(positives) * len(negatives)) >= 0.72


def test_retry_after_failed_quarantine_write_does_not_duplicate_tips(
    spark, feed, out, settings
):
    valid_tip = {
        "user_id": "u",
        "business_id": "b",
        "date": "2024-01-01",
        "compliment_count": 0,
    }
    # The second payload is corrupted on purpose.
    stream_df = feed.add([record(0, valid_tip), record(1, b"\xff{")]).stream()
    valid_path = f"{out}/clean"
    quarantine_path = f"{out}/set-aside"
    with failing_move(0, OSError(), "set-aside/_appends"), pytest.raises(
        StreamingQueryException
    ):
        await_termination(
            ingest.ingest_validated(stream_df, valid_path, quarantine_path, settings)
        )
    await_termination(
        ingest.ingest_validated(stream_df, valid_path, quarantine_path, settings)
    )
    assert collect_tuples(read_folder(spark, valid_path), "msg_offset", "user_id") == [
        (0, "u")
    ]
    quarantined = collect_tuples(
        read_folder(spark, quarantine_path), "msg_offset", "msg_value", "verdict"
    )
    assert quarantined == [(1, b"\xff{", "malformed")]


def test_complete_mode_counts_include_late_records(spark, feed, out, settings):
    feed.add([record(0, received=DAY)]).add([record(1, received=DAY)]).add(
        [record(2, received=0)]
    )
    table = KeyedTable(spark, out, BOUNDS)
    await_termination(counts.replace_all_counts(feed.stream(), table, settings))
    assert collect_multiset(
        table.read(), "window_start", "tip_count"
    ) == collect_multiset([(at(0), 1), (at(DAY), 2)])


def test_unranked_business_can_enter_ranking_in_later_batch(spark, feed, out, settings):
    for batch in ("aaabbbccd", "ddd"):
        feed.add(record(0, {"business_id": business}) for business in batch)
    ranking_table = KeyedTable(spark, out, counts.RANKING_KEYS)
    await_termination(counts.rank_businesses(feed.stream(), ranking_table, settings))
    drop_last_commit(settings)
    feed.add([record(0, {"business_id": "b"})])
    await_termination(counts.rank_businesses(feed.stream(), ranking_table, settings))
    ranks = sorted(
        collect_tuples(ranking_table.read(), "place", "business_id", "tip_count")
    )
    assert ranks == [(1, "b", 4), (2, "d", 4), (3, "a", 3)]


def test_retried_batch_uses_original_watermark(spark, feed, out, settings):
    feed.add([record(0, sent=190)])
    feed.add([record(1, b"raw", sent=119), record(2, sent=120), record(3, sent=HOUR)])
    await_termination(lateness.capture_late(feed.stream(), out, settings))
    drop_last_commit(settings)
    await_termination(lateness.capture_late(feed.stream(), out, settings))
    late_rows = collect_tuples(
        read_folder(spark, out), "msg_offset", "msg_value", "watermark"
    )
    assert late_rows == [(1, b"raw", at(130))]


def test_late_capture_retains_only_high_water_marks_needed_for_retry(
    spark, feed, out, settings
):
    for offset, sent in enumerate((HOUR, 0, 0, 0)):
        feed.add([record(offset, sent=sent)])
    await_termination(lateness.capture_late(feed.stream(), out, settings))
    assert values(read_folder(spark, out), "msg_offset") == [1, 2, 3]
    assert len(list(Path(settings.checkpoint, "high_marks").iterdir())) == 2


def test_record_is_either_counted_or_captured_as_late_in_consecutive_batches(
    spark, feed, out, settings
):
    feed.add([record(0, sent=10), record(1, sent=HOUR)])
    feed.add([record(2, sent=20), record(3, sent=2 * HOUR)])
    for job, name in (
        (lateness.count_in_time, "counted"),
        (lateness.capture_late, "late"),
    ):
        job_settings = replace(settings, checkpoint=f"{settings.checkpoint}/{name}")
        await_termination(job(feed.stream(), f"{out}/{name}", job_settings))
    output_dfs = (read_folder(spark, f"{out}/{name}") for name in ("counted", "late"))
    assert min(collect_tuples(lateness.merge_late_counts(*output_dfs))) == (
        at(0),
        at(120),
        2,
        1,
    )


def test_profiles_do_not_double_count_across_backfill_streaming_and_retries(
    spark, feed, out, settings
):
    def make_tip(offset, user_id, text, received):
        return record(
            offset, {"user_id": user_id, "business_id": "b", "text": text}, received
        )

    feed.add(
        [
            make_tip(0, "u", "one", DAY),
            make_tip(1, "u", "two", 0),
            make_tip(2, "u", "one", 2 * DAY),
        ]
    )
    topic = FolderTopic(spark, "tips", feed.path)
    with failing_move(0, SimulatedCrash(), into="/counted/_appends"), pytest.raises(
        SimulatedCrash
    ):
        BusinessProfiles(spark, out).backfill(topic, at(1))
    profiles = BusinessProfiles(spark, out)
    assert profiles.backfill(topic, at(9 * DAY)) == '{"tips": {"0": 2}}'
    assert collect_tuples(profiles.read()) == [("b", 2, 1, 2, at(DAY))]

    feed.add([make_tip(3, "v", None, DAY)])
    await_termination(profiles.follow(topic, at(1), settings))
    drop_last_commit(settings)
    feed.add([make_tip(4, "v", None, 3 * DAY), make_tip(5, "u", "three", DAY)])
    await_termination(BusinessProfiles(spark, out).follow(topic, at(1), settings))
    assert collect_tuples(profiles.read()) == [("b", 4, 2, 2, at(3 * DAY))]


@pytest.mark.parametrize(("moment", "backfilled"), [(0, 0), (HOUR, 2), (9 * DAY, 4)])
def test_profiles_handle_nulls_and_duplicates_in_backfill_and_streaming(
    spark, feed, out, settings, moment, backfilled
):
    # Synthetic test payloads, including one with deliberately truncated JSON.
    tip = {"user_id": "u", "business_id": "b"}
    early_payloads = [
        tip,
        tip,
        tip | {"text": ""},
        {"user_id": "u"},
        {"business_id": "b"},
        None,
        b'{"use',
    ]
    later_payloads = [*early_payloads, tip | {"date": ""}, tip | {"user_id": ""}]
    rows = [record(offset, value) for offset, value in enumerate(early_payloads)]
    rows += [
        record(offset, value, DAY) for offset, value in enumerate(later_payloads, 10)
    ]
    null_timestamp_row = (
        *record(0, tip | {"business_id": "B"}, partition=1)[:-1],
        None,
    )
    topic = FolderTopic(
        spark, "tips", feed.add([*rows, *rows, null_timestamp_row]).path
    )
    profiles = BusinessProfiles(spark, out)
    await_termination(profiles.follow(topic, at(moment), settings))
    assert collect_multiset(profiles.read()) == collect_multiset(
        [("b", 4, 2, backfilled, at(DAY)), ("B", 1, 1, 0, None)]
    )


def test_session_state_survives_restart_and_is_evicted_on_close(
    spark, feed, out, settings
):
    for arrivals in ([0], [600, HOUR]):
        feed.add(record(0, {"user_id": "u"}, received) for received in arrivals)
        query = await_termination(authors.track_sessions(feed.stream(), out, settings))
    closed_session = ("u", at(0), at(1200), 2)
    open_session = ("u", at(HOUR), at(HOUR + 600), 1)
    assert collect_tuples(read_folder(spark, out)) == [closed_session]
    assert state_rows(query) == 1
    sessions_df = authors.read_sessions(spark, out, settings.checkpoint)
    assert collect_multiset(sessions_df) == collect_multiset(
        [closed_session, open_session]
    )


def test_each_batch_joins_latest_users_snapshot(spark, feed, tmp_path, out, settings):
    users = Feed(spark, tmp_path / "users", USERS.schema)

    def read_users():
        return read_parquet(spark, users.path, USERS.schema)

    for offset, new_user_id in enumerate((9, 10)):
        users.add([(new_user_id, "f", "Ely", None)])
        feed.add([record(offset, {"user_id": "10"})])
        await_termination(authors.add_authors(feed.stream(), read_users, out, settings))
    enriched_rows = collect_tuples(
        read_folder(spark, out), "msg_offset", "known_user", "home_town"
    )
    assert sorted(enriched_rows) == [(0, False, None), (1, True, "Ely")]
