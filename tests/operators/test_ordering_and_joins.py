import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from millrace.operators.joins import (
    semi_join,
    find_new_rows,
    anti_join,
    prefilter_for_join,
)
from millrace.operators.ordering import (
    latest_per_key,
    max_before,
    top_per_key,
    with_position,
    with_successor,
)
from millrace.plans.pushdown import plan_text
from millrace.session import scoped_settings
from tests.support.rows import at, collect_multiset, make_df, collect_tuples, values

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = make_df(
        spark, "k int, t int, v string", [(1, 1, "old"), (1, 2, None), (None, 1, "x")]
    )
    assert collect_multiset(latest_per_key(df, ["k"], ["t"])) == collect_multiset(
        [(1, 2, None), (None, 1, "x")]
    )


def test_top_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("k", col("id") % 2)
    top_df = top_per_key(df, ["k"], [desc("id")], 2)
    assert collect_multiset(top_df, "id", "place") == collect_multiset(
        [(99, 1), (97, 2), (98, 1), (96, 2)]
    )
    assert "row_number(), 2, Partial" in plan_text(top_df, "simple")


def test_positions_are_consecutive_across_range_partitions(spark, out):
    with scoped_settings(spark, MANY_PARTITIONS_CONF):
        numbered_df = with_position(spark.range(1000), [desc("id")], "position", out)
        assert collect_multiset(numbered_df) == collect_multiset(
            (n, 1000 - n) for n in range(1000)
        )


def test_weighted_position_is_cumulative_sum_of_weights(spark, out):
    df = spark.range(1000).withColumn("size", col("id") % 7 + 1)
    with scoped_settings(spark, MANY_PARTITIONS_CONF):
        actual = collect_multiset(
            with_position(df, ["id"], "position", out, weight="size"), "id", "position"
        )
    assert actual == collect_multiset(
        enumerate(accumulate(n % 7 + 1 for n in range(1000)))
    )


def test_with_successor_distributes_hot_key_across_tasks(spark):
    values_by_key = {
        "hot": sorted(random.Random(0).sample(range(10**6), 6000)),
        "a": [5],
        "b": [1, 9],
    }
    df = make_df(
        spark,
        "k string, n int",
        [(k, n) for k in values_by_key for n in values_by_key[k]],
    )
    with scoped_settings(spark, MANY_PARTITIONS_CONF):
        successors_df = with_successor(df, ["k"], "n", "next")
        actual = collect_tuples(successors_df.withColumn("task", spark_partition_id()))
    expected = [
        (key, *pair)
        for key in values_by_key
        for pair in pairwise([*values_by_key[key], None])
    ]
    assert collect_multiset(row[:3] for row in actual) == collect_multiset(expected)
    assert max(collect_multiset(row[3:] for row in actual).values()) < len(actual) / 4


def test_running_max_excludes_rows_with_same_timestamp(spark):
    rng = random.Random(0)
    rows = [(at(900 * rng.randrange(30)), rng.randrange(1000)) for _ in range(60)]
    running_max_df = max_before(
        make_df(spark, "t timestamp, v int", rows), "t", "v", "mark"
    )
    expected = {
        t: max((v for other_time, v in rows if other_time < t), default=None)
        for t, _ in rows
    }
    assert collect_multiset(running_max_df) == collect_multiset(expected.items())


def test_semi_and_anti_joins_are_null_safe(spark):
    left_df = make_df(spark, "k int", [[1], [2], [None]])
    right_df = make_df(spark, "k int", [[1], [None]])
    assert values(semi_join(left_df, right_df, ["k"]), "k") == [1, None]
    assert values(anti_join(left_df, right_df, ["k"]), "k") == [2]


def test_prefilter_applies_only_within_broadcast_limit(spark):
    df, keys_df = spark.range(100), spark.range(3)
    assert values(prefilter_for_join(df, keys_df, max_broadcast=3), "id") == [0, 1, 2]
    assert prefilter_for_join(df, keys_df, max_broadcast=2) is df


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_find_new_rows_detects_differences_in_any_column(spark, max_broadcast):
    existing_rows = [("a", None), ("b", "x")]
    new_rows = [(None, "a"), ("a", ""), ("B", "x")]
    input_dfs = (
        make_df(spark, "x string, y string", rows)
        for rows in (existing_rows + new_rows * 2, existing_rows)
    )
    assert collect_multiset(
        find_new_rows(*input_dfs, max_broadcast)
    ) == collect_multiset(new_rows)
