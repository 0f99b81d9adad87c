"""Tests for splitting a stored backlog into per-batch offset ranges."""

import json
from collections import defaultdict
from pathlib import Path
from random import Random

import pytest

from millrace.operators.ordering import with_position
from millrace.sources import ranges
from millrace.sources.topics import RECORD_SCHEMA
from tests.support.rows import make_df, record


def collect_offset_ranges(spark, backlog, batch_size, folder):
    """Return the first and last offset per (batch, partition), given each partition's offsets."""
    rows = [
        record(offset, partition=partition)
        for partition in backlog
        for offset in backlog[partition]
    ]
    ranges.stream_ranges(make_df(spark, RECORD_SCHEMA, rows), batch_size, folder)
    return {
        (int(path.stem), entry["partition_no"]): (
            entry["first_offset"],
            entry["last_offset"],
        )
        for path in Path(folder).glob("*.json")
        for entry in map(json.loads, path.read_text().splitlines())
    }


def compute_expected_ranges(backlog, batch_size):
    ordered_records = sorted(
        (index / len(offsets), partition, offset)
        for partition, offsets in backlog.items()
        for index, offset in enumerate(sorted(offsets))
    )
    batch_offsets = defaultdict(list)
    for index, (_, partition, offset) in enumerate(ordered_records):
        batch_offsets[index // batch_size, partition].append(offset)
    return {key: (offsets[0], offsets[-1]) for key, offsets in batch_offsets.items()}


@pytest.mark.parametrize("limit", [5, 9, 32, 1000])
def test_partitions_advance_proportionally_despite_offset_gaps_and_duplicates(
    spark, out, limit
):
    rng, sizes = Random(0), [1, 2, 7, 30, 30, 90]
    backlog = {
        partition: rng.choices(range(200), k=size)
        for partition, size in enumerate(sizes)
    }
    null_partition_backlog = {None: range(40)}
    actual = collect_offset_ranges(spark, backlog | null_partition_backlog, limit, out)
    assert actual == compute_expected_ranges(backlog, limit)


def test_empty_backlog_produces_no_batches(spark, out):
    assert collect_offset_ranges(spark, {}, 5, out) == {}


def test_only_records_near_batch_boundaries_are_sorted_twice(spark, out, monkeypatch):
    sorted_row_counts = []

    def with_position_spy(df, *args, **kwargs):
        sorted_row_counts.append(df.count())
        return with_position(df, *args, **kwargs)

    monkeypatch.setattr(ranges, "with_position", with_position_spy)
    backlog = {0: range(3001), 1: range(0, 3000, 2), 2: range(2**40, 2**40 + 499)}
    assert collect_offset_ranges(spark, backlog, 1000, out) == compute_expected_ranges(
        backlog, 1000
    )
    assert sum(sorted_row_counts) < 5000 + 100
