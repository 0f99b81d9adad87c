import math
from pathlib import Path

import pytest

from millrace.storage import compaction
from millrace.storage.compaction import compact_folder, compact_partitions
from millrace.storage.folders import save
from millrace.streaming import sinks
from tests.support.rows import values
from tests.support.streams import SimulatedCrash, Feed, failing_move, await_termination

NUMBERS = [0, 1, 1, 2, None]


@pytest.fixture
def small_files(spark, tmp_path):
    return (
        Feed(spark, tmp_path / "sink", "n int")
        .add([[0], [1]])
        .add([[1], [None]])
        .add([[2]])
    )


def data_files(folder):
    return sorted(Path(folder).glob("*.parquet"))


def test_compaction_merges_files_preserves_rows_and_backs_up_originals(
    spark, small_files, out
):
    folder = small_files.path
    half_total_bytes = math.ceil(
        sum(path.stat().st_size for path in data_files(folder)) / 2
    )
    assert compact_folder(spark, folder, backup=out, file_bytes=half_total_bytes)
    assert len(data_files(folder)) == 2
    assert values(spark.read.parquet(folder), "n") == NUMBERS
    assert values(spark.read.parquet(f"{out}/*"), "n") == NUMBERS
    assert not any(path.is_dir() for path in Path(folder).iterdir())


def test_skips_already_compacted_folder(spark, small_files, out):
    compact_folder(spark, small_files.path, backup=out)
    compacted_files = data_files(small_files.path)
    assert not compact_folder(spark, small_files.path, backup=out)
    assert data_files(small_files.path) == compacted_files


@pytest.mark.parametrize(
    "rename", range(5), ids=["manifest", "copy", "first", "second", "third"]
)
def test_crash_at_any_rename_causes_no_data_loss(spark, small_files, out, rename):
    folder = small_files.path
    with failing_move(rename, SimulatedCrash()), pytest.raises(SimulatedCrash):
        compact_folder(spark, folder, backup=out)
    assert set(values(spark.read.parquet(folder), "n")) == set(NUMBERS)

    compact_folder(spark, folder, backup=out)
    assert values(spark.read.parquet(folder), "n") == NUMBERS
    assert len(data_files(folder)) == 1
    assert not any(path.is_dir() for path in Path(folder).iterdir())


def test_row_count_mismatch_aborts_compaction(spark, small_files, out, monkeypatch):
    original_files = sorted(Path(small_files.path).iterdir())
    monkeypatch.setattr(
        compaction, "save", lambda df, folder: save(df.limit(1), folder)
    )
    with pytest.raises(RuntimeError, match="1 rows instead of 5"):
        compact_folder(spark, small_files.path, backup=out)
    assert sorted(Path(small_files.path).iterdir()) == original_files


def test_preserves_file_added_during_compaction(spark, small_files, out, monkeypatch):
    def save_with_concurrent_append(df, folder):
        small_files.add([[-1]])
        return save(df, folder)

    monkeypatch.setattr(compaction, "save", save_with_concurrent_append)
    compact_folder(spark, small_files.path, backup=out)
    assert values(spark.read.parquet(small_files.path), "n") == [-1, *NUMBERS]


def test_file_sink_compaction_requires_finished_stream(
    spark, small_files, tmp_path, out, settings
):
    await_termination(sinks.to_parquet(small_files.stream(), out, settings))
    # Simulate a failed batch by leaving an orphan file that is not in the sink's metadata log.
    Path(out, "uncommitted.parquet").write_bytes(data_files(out)[0].read_bytes())
    with pytest.raises(ValueError, match="file sink"):
        compact_folder(spark, out, f"{tmp_path}/backup")
    compact_folder(spark, out, f"{tmp_path}/backup", stream_finished=True)
    assert values(spark.read.parquet(out), "n") == NUMBERS


def test_compacts_only_partitions_before_cutoff(spark, tmp_path, out):
    (sink_dir := tmp_path / "sink").mkdir()
    for day in "123":
        Feed(spark, sink_dir / f"day={day}", "n int").add([[1]]).add([[2]])
    assert compact_partitions(spark, str(sink_dir), "day", before="3", backup=out) == [
        "1",
        "2",
    ]
    assert [len(data_files(sink_dir / f"day={day}")) for day in "123"] == [1, 1, 2]
    assert spark.read.parquet(str(sink_dir)).count() == 6


def test_rejects_backup_path_inside_source_folder(spark, small_files):
    with pytest.raises(ValueError, match="count twice"):
        compact_folder(spark, small_files.path, backup=f"{small_files.path}/old")
