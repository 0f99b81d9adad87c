import os

import pytest

from millrace.session import scoped_settings
from millrace.sources.files import (
    read_csv,
    read_parquet,
    source_file_name,
    read_csv_stream,
)
from millrace.storage.folders import read_folder
from millrace.streaming import sinks
from tests.support.rows import collect_multiset, values
from tests.support.streams import Feed, await_termination

SCHEMA = "a string, b string"

# Synthetic edge-case CSV lines, mapped to their expected parsed records.
RECORDS = {
    '"x,y","say ""hi"""': ("x,y", 'say "hi"'),
    " padded ,back\\": (" padded ", "back\\"),
    "short": ("short", None),
    "1,2,3": ("1", "2"),
    ',""': (None, None),
    "#1,A": ("#1", "A"),
    "A,B": ("A", "B"),
    "\t": ("\t", None),
    "wide," * 30_000: ("wide", "wide"),
    '"quoted",' * 30_000: ("quoted", "quoted"),
    '"never closed,x': ('"never closed', "x"),
}


def test_batch_and_stream_read_the_same_records(spark, tmp_path, out, settings):
    landing_dir = tmp_path / "drops"
    landing_dir.mkdir()
    (landing_dir / "one.csv").write_text("\n".join(["A,B", "", "   ", *RECORDS]))
    (landing_dir / "header only.csv").write_text("A,B\n")
    await_termination(
        sinks.to_parquet(
            read_csv_stream(spark, str(landing_dir), SCHEMA), out, settings
        )
    )
    assert collect_multiset(read_folder(spark, out)) == collect_multiset(
        RECORDS.values()
    )
    assert collect_multiset(
        read_csv(spark, str(landing_dir), SCHEMA)
    ) == collect_multiset(RECORDS.values())


def test_skips_header_only_once_when_file_is_split_across_tasks(spark, tmp_path):
    for name, num_lines in (("long", 900), ("short", 2), ("shorter", 1)):
        (tmp_path / f"{name}.csv").write_text("A,B\n" * num_lines)
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with scoped_settings(spark, small_splits_conf):
        assert read_csv(spark, str(tmp_path), SCHEMA).count() == 899 + 1


def test_rate_limited_stream_reads_in_mtime_order_without_skipping_old_files(
    spark, tmp_path, out, settings
):
    landing_dir = tmp_path / "drops"
    landing_dir.mkdir()
    stream_df = read_csv_stream(
        spark, str(landing_dir), SCHEMA, files_per_batch=1, separator=";"
    )
    with_file_name_df = stream_df.select("b", source_file_name().alias("file"))
    for file_mtimes in (
        {"z first.csv": 1.7e9, "a+second.csv": 1.7e9 + 1},
        {"years old.csv": 1e9},
    ):
        for name, mtime in file_mtimes.items():
            (landing_dir / name).write_text("A;B\n1;2\n")
            os.utime(landing_dir / name, (mtime, mtime))
        await_termination(
            sinks.to_folder(with_file_name_df, out, settings, with_batch_id=True)
        )
    expected = [
        ("2", "z first.csv", 0),
        ("2", "a+second.csv", 1),
        ("2", "years old.csv", 2),
    ]
    assert collect_multiset(read_folder(spark, out)) == collect_multiset(expected)


def test_stream_requires_schema_and_positive_files_per_batch(spark, tmp_path):
    with pytest.raises(ValueError, match="schema"):
        read_csv_stream(spark, str(tmp_path), "")
    with pytest.raises(ValueError, match="at least one file"):
        read_csv_stream(spark, str(tmp_path), SCHEMA, files_per_batch=0)


def test_read_parquet_supports_glob_patterns(spark, tmp_path):
    feed = Feed(spark, tmp_path / "in", "n int").add([[0]]).add([[1]]).add([[2]])
    assert values(read_parquet(spark, f"{feed.path}/[02].parquet", "n int"), "n") == [
        0,
        2,
    ]
