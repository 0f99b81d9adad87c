from datetime import timedelta

import pytest

from millrace.operators.windows import (
    Windows,
    count_per_window,
    tag_windows,
    with_watermark,
)
from millrace.storage.folders import read_folder
from millrace.streaming import sinks
from millrace.streaming.progress import BatchProgressListener
from tests.support.rows import at, collect_multiset, make_df
from tests.support.streams import Feed, await_termination, state_rows

TWO_MINUTE_WINDOWS = Windows(timedelta(minutes=2), delay=timedelta(minutes=1))
SLIDING_WINDOWS = Windows(timedelta(minutes=1), slide=timedelta(seconds=30))


def times(*seconds):
    return [[at(second)] for second in seconds]


@pytest.mark.parametrize(
    ("windows", "second", "bounds"),
    [
        (TWO_MINUTE_WINDOWS, 119.999999, [(0, 120)]),
        (TWO_MINUTE_WINDOWS, 120, [(120, 240)]),
        (SLIDING_WINDOWS, 60, [(30, 90), (60, 120)]),
    ],
)
def test_window_start_is_inclusive_and_end_is_exclusive(spark, windows, second, bounds):
    tagged_df = tag_windows(make_df(spark, "t timestamp", times(second)), "t", windows)
    assert collect_multiset(tagged_df) == collect_multiset(
        (at(second), at(start), at(end)) for start, end in bounds
    )


def test_closed_windows_are_appended_once_and_evicted_from_state(
    spark, tmp_path, out, settings
):
    feed = Feed(spark, tmp_path / "in", "t timestamp").add(times(0, 119, 180))
    counts_df = count_per_window(feed.stream(), "t", TWO_MINUTE_WINDOWS, "n")
    await_termination(sinks.to_parquet(counts_df, out, settings))
    assert collect_multiset(read_folder(spark, out)) == collect_multiset(
        [(at(0), at(120), 2)]
    )

    # The events at 5s and 130s are both behind the watermark, but the window for 130s is still open.
    feed.add(times(5, 130, 300))
    restarted_query = await_termination(sinks.to_parquet(counts_df, out, settings))
    assert collect_multiset(read_folder(spark, out)) == collect_multiset(
        [(at(0), at(120), 2), (at(120), at(240), 2)]
    )
    assert state_rows(restarted_query) == 1


def test_update_mode_emits_only_changed_windows(spark, tmp_path, out, settings):
    feed = (
        Feed(spark, tmp_path / "in", "t timestamp").add(times(0, 130)).add(times(140))
    )
    counts_df = count_per_window(feed.stream(), "t", TWO_MINUTE_WINDOWS, "n")
    await_termination(
        sinks.to_folder(counts_df, out, settings, mode="update", with_batch_id=True)
    )
    emitted = collect_multiset(read_folder(spark, out), "batch_id", "window_start", "n")
    assert emitted == collect_multiset(
        [(0, at(0), 1), (0, at(120), 1), (1, at(120), 2)]
    )


def test_filtered_out_rows_still_advance_watermark(spark, tmp_path, out, settings):
    feed = Feed(spark, tmp_path / "in", "t timestamp, wanted boolean")
    watermarked_df = with_watermark(feed.stream(), "t", timedelta(minutes=1))
    feed.add([(at(0), True), (at(600), False)])
    with BatchProgressListener(spark) as listener:
        query = await_termination(
            sinks.to_parquet(watermarked_df.filter("wanted").distinct(), out, settings)
        )
        assert listener.new_batches(query)[-1]["watermark"] == at(540)
