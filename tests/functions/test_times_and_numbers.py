from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from millrace.functions.numbers import bucketize, money, random_score, whole_number
from millrace.functions.times import (
    check_load_stamp,
    day_stamp,
    leading_day,
    load_stamp,
    utc_time,
)
from millrace.session import scoped_settings
from tests.support.rows import at, collect_multiset, make_df, collect_tuples


def assert_column_mapping(spark, column_fn, expected, data_type="string"):
    """Assert that ``column_fn`` maps each key of ``expected`` to its value in a non-UTC session."""
    with scoped_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        df = make_df(spark, f"x {data_type}", [[value] for value in expected])
        assert dict(collect_tuples(df.select("x", column_fn(col("x"))))) == expected


def test_leading_day_parses_only_valid_iso_dates(spark):
    valid = dict.fromkeys(
        ["2024-02-29", "2024-02-29 junk", "2024-02-291"], date(2024, 2, 29)
    )
    invalid = [
        None,
        "",
        "2023-02-29",
        "2024-13-01",
        "2024-2-9",
        " 2024-02-29",
        "0000-01-01",
    ]
    assert_column_mapping(spark, leading_day, valid | dict.fromkeys(invalid))


def test_utc_time_parses_both_timestamp_formats(spark):
    valid = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        "3/1/2024 7:05": datetime(2024, 3, 1, 7, 5, tzinfo=UTC),
        "03/01/2024 07:05": datetime(2024, 3, 1, 7, 5, tzinfo=UTC),
    }
    invalid = [
        "2024-03-01",
        "2024-03-01 24:00:00",
        "2024-03-01 23:59:60",
        "2024-03-01 00:00:00\n",
        "2/30/2024 1:00",
        "3/1/2024 7:5",
    ]
    assert_column_mapping(spark, utc_time, valid | dict.fromkeys(invalid))


def test_day_stamp_rolls_over_at_utc_midnight(spark):
    assert_column_mapping(
        spark, day_stamp, {at(-0.000001): "20240229", at(0): "20240301"}, "timestamp"
    )


def test_load_stamps_are_in_utc():
    load_time = datetime(2024, 3, 1, 1, 2, 3, tzinfo=timezone(timedelta(hours=3)))
    assert check_load_stamp(load_stamp(load_time)) == "20240229220203"


@pytest.mark.parametrize(
    "stamp", ["", "20240301", "20240230000000", "2024311111", "../elsewhere"]
)
def test_check_load_stamp_rejects_invalid_timestamps(stamp):
    with pytest.raises(ValueError):
        check_load_stamp(stamp)


def test_whole_number_does_not_trim_or_round(spark):
    invalid = [None, "", "six", "2.5", " 1", "+1", "1\n", "1000000000", "١"]
    assert_column_mapping(
        spark, whole_number, {"007": 7, "-3": -3} | dict.fromkeys(invalid)
    )


def test_money_accepts_at_most_two_decimal_places(spark):
    valid = {
        "2": Decimal(2),
        "-2.5": Decimal("-2.5"),
        "99999999.99": Decimal("99999999.99"),
    }
    invalid = ["3,40", "1.", ".5", "1.234", "1e2", "100000000"]
    assert_column_mapping(spark, money, valid | dict.fromkeys(invalid))


def test_bucketize_upper_bounds_are_inclusive(spark):
    bounds = {"high": float("inf"), "low": 50, "average": 75}
    expected = {
        0.0: "low",
        50.0: "low",
        50.5: "average",
        75.0: "average",
        76.0: "high",
        None: None,
    }
    assert_column_mapping(
        spark, lambda score: bucketize(score, bounds), expected, "double"
    )


def test_random_scores_are_uniform_and_independent_of_partitioning(spark):
    def collect_scores(num_partitions, seed):
        df = spark.range(20_000, numPartitions=num_partitions)
        return collect_multiset(df.select("id", random_score("id", seed=seed)))

    scores = [score for _, score in collect_scores(1, seed=0)]
    assert set(scores) == set(range(101))
    assert sum(score <= 50 for score in scores) / len(scores) == pytest.approx(
        0.505, abs=0.015
    )
    assert (
        collect_scores(1, seed=0)
        == collect_scores(7, seed=0)
        != collect_scores(1, seed=1)
    )
