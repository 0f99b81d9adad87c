"""Compare stream-stream joins with nested-loop joins, restarting the query halfway through."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from millrace.operators.skew import Burst
from millrace.operators.stream_joins import (
    JoinSide,
    join_in_window,
    join_within,
    anti_join_within,
)
from millrace.operators.windows import Windows
from millrace.storage.folders import read_folder
from millrace.streaming import sinks
from tests.support.rows import at, collect_multiset
from tests.support.streams import Feed, await_termination, state_rows

TEN_MINUTES = timedelta(minutes=10)
RESTART = 9300
LEFT_END = 18_400
RIGHT_END = 18_000


def random_rows(seed, keys):
    rng = random.Random(seed)
    return [(rng.choice(keys), 100 * rng.randrange(180)) for _ in range(150)]


LEFT = random_rows(1, ["hot", "hot", "a", "b", "c", "lonely", None]) + [
    ("exactly ten minutes", 1000),
    ("a moment more", 1000),
    ("across the restart", RESTART - 1),
    ("just closed", RIGHT_END - 1200.01),
    ("closed by a microsecond", RIGHT_END - 1200.000001),
    ("closed by half a millisecond", RIGHT_END - 1200.0005),
    ("still waiting", RIGHT_END - 1200),
    ("last", LEFT_END),
]
RIGHT_ROWS = random_rows(2, ["hot", "a", "b", "c", "d", "e", None]) + [
    ("exactly ten minutes", 400),
    ("exactly ten minutes", 1600),
    ("a moment more", 399.999999),
    ("a moment more", 1600.000001),
    ("across the restart", RESTART + 1),
    (None, RIGHT_END),
]

MIDNIGHT_EPOCH_SECONDS = int(at(0).timestamp())
BURSTS = [
    Burst("hot", 3, MIDNIGHT_EPOCH_SECONDS + 1200, MIDNIGHT_EPOCH_SECONDS + 9600),
    Burst("hot", 5, MIDNIGHT_EPOCH_SECONDS + 9000, MIDNIGHT_EPOCH_SECONDS + 12_345),
    Burst("a", 2),
]

with_and_without_salt = pytest.mark.parametrize(
    "hot", [None, BURSTS], ids=["plain", "salted"]
)


@pytest.fixture
def run_join(spark, tmp_path, out, settings):
    def run(join_fn, bursts):
        left = Feed(
            spark, tmp_path / "left", "k string, left_time timestamp, left_no int"
        )
        right = Feed(
            spark, tmp_path / "right", "k string, right_time timestamp, right_no int"
        )
        joined_df = join_fn(
            JoinSide(left.stream(None), "left_time", bursts),
            JoinSide(right.stream(None), "right_time", bursts),
        )
        for after_restart in (False, True):
            for feed, rows in ((left, LEFT), (right, RIGHT_ROWS)):
                batch = [
                    (k, at(t), n)
                    for n, (k, t) in enumerate(rows)
                    if (t > RESTART) == after_restart
                ]
                feed.add(batch[::2]).add(batch[1::2])
            query = await_termination(sinks.to_parquet(joined_df, out, settings))
        if not bursts:
            assert state_rows(query) < (len(LEFT) + len(RIGHT_ROWS)) / 4
        return read_folder(spark, out)

    return run


def find_matches(key, in_time_range):
    return [
        right_no
        for right_no, (k, t) in enumerate(RIGHT_ROWS)
        if key is not None and k == key and in_time_range(t)
    ]


@with_and_without_salt
@pytest.mark.parametrize("how", ["inner", "left"])
def test_window_join_matches_rows_in_same_window(run_join, how, hot):
    windows = Windows(TEN_MINUTES, delay=TEN_MINUTES)
    joined_df = run_join(
        lambda left, right: join_in_window(left, right, "k", windows, how), hot
    )

    def build_expected_pairs(left_no, key, left_time):
        start = left_time // 600 * 600
        matches = find_matches(
            key, lambda right_time: start <= right_time < start + 600
        )
        emit_unmatched = how == "left" and start + 600 <= RIGHT_END - 600
        return [
            (left_no, right_no, at(start))
            for right_no in matches or [None] * emit_unmatched
        ]

    expected = [
        pair
        for left_no, row in enumerate(LEFT)
        for pair in build_expected_pairs(left_no, *row)
    ]
    assert collect_multiset(
        joined_df, "left_no", "right_no", "window_start"
    ) == collect_multiset(expected)


def find_matches_in_window(key, left_time):
    return find_matches(key, lambda right_time: abs(right_time - left_time) <= 600)


@with_and_without_salt
def test_interval_join_matches_rows_within_time_bound(run_join, hot):
    joined_df = run_join(
        lambda *sides: join_within(*sides, "k", TEN_MINUTES, TEN_MINUTES), hot
    )
    expected = [
        (left_no, right_no)
        for left_no, row in enumerate(LEFT)
        for right_no in find_matches_in_window(*row)
    ]
    assert collect_multiset(joined_df, "left_no", "right_no") == collect_multiset(
        expected
    )


@with_and_without_salt
def test_anti_join_emits_unmatched_rows_after_watermark_passes(run_join, hot):
    def build_anti_join(left, right):
        return anti_join_within(
            left, right, "k", TEN_MINUTES, TEN_MINUTES, left.rows.k.isNotNull()
        )

    expected = [
        (left_no,)
        for left_no, (key, left_time) in enumerate(LEFT)
        if key is not None
        and left_time < RIGHT_END - 1200
        and not find_matches_in_window(key, left_time)
    ]
    assert collect_multiset(
        run_join(build_anti_join, hot), "left_no"
    ) == collect_multiset(expected)


def test_outer_join_distributes_right_side_burst_across_tasks(
    spark, tmp_path, out, settings
):
    left = Feed(spark, tmp_path / "left", "k string, left_time timestamp").add(
        [("hot", at(0))]
    )
    right = Feed(spark, tmp_path / "right", "k string, right_time timestamp, n int")
    right.add(("hot", at(0), n) for n in range(1000))
    bursts = [Burst("hot", 64)]
    sides = JoinSide(left.stream(), "left_time"), JoinSide(
        right.stream(), "right_time", bursts
    )
    joined_df = join_in_window(
        *sides, "k", Windows(TEN_MINUTES, delay=TEN_MINUTES), "left"
    )
    await_termination(
        sinks.to_parquet(
            joined_df.withColumn("task", spark_partition_id()), out, settings
        )
    )
    rows_per_task = collect_multiset(read_folder(spark, out), "task")
    assert rows_per_task.total() == 1000
    assert max(rows_per_task.values()) < 600


def test_salting_replicates_only_matching_rows_within_burst(
    spark, tmp_path, out, settings
):
    left = Feed(spark, tmp_path / "left", "k string, left_time timestamp").add(
        [("hot", at(0))]
    )
    right = Feed(spark, tmp_path / "right", "k string, right_time timestamp")
    right.add([("cold", at(0)), *(("hot", at(600 * window)) for window in range(20))])
    bursts = [Burst("hot", 4, MIDNIGHT_EPOCH_SECONDS, MIDNIGHT_EPOCH_SECONDS + 600)]
    sides = JoinSide(left.stream(), "left_time", bursts), JoinSide(
        right.stream(), "right_time"
    )
    joined_df = join_in_window(*sides, "k", Windows(TEN_MINUTES, delay=TEN_MINUTES))
    assert (
        state_rows(await_termination(sinks.to_parquet(joined_df, out, settings)))
        == 1 + 21 + 3
    )
    assert read_folder(spark, out).count() == 1


def test_window_join_requires_watermark(spark):
    side = JoinSide(spark.range(0), "id")
    with pytest.raises(ValueError, match="watermark"):
        join_in_window(side, side, "id", Windows(TEN_MINUTES))
