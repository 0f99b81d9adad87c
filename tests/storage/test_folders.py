import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql.functions import udf

from millrace.storage import catalog
from millrace.storage.filesystem import FileSystem
from millrace.storage.folders import AppendJournal, declare_schema, read_folder, save
from millrace.storage.workspace import (
    create_workspace,
    scratch_workspace,
    get_shared_root,
)
from tests.support.rows import collect_multiset, make_df, values
from tests.support.streams import SimulatedCrash, failing_move

SCHEMA = "n int, day string"
ROWS = [(1, "01"), (2, "02"), (3, None)]


@pytest.mark.parametrize("rename", range(4))
def test_retry_completes_append_after_crash_at_any_rename(spark, out, rename):
    df = make_df(spark, SCHEMA, ROWS)
    declare_schema(spark, out, df.schema)
    with failing_move(rename, SimulatedCrash()), pytest.raises(SimulatedCrash):
        AppendJournal(spark).append(df, out, "tag", ["day"])
    AppendJournal(spark).append(df, out, "tag", ["day"])
    assert collect_multiset(read_folder(spark, out)) == collect_multiset(ROWS)


def test_clearing_journal_tags_preserves_appended_rows(spark, out):
    df = make_df(spark, SCHEMA, ROWS)
    journal = AppendJournal(spark)
    declare_schema(spark, out, df.schema)
    for tag in ("first", "second"):
        journal.append(df, out, tag, ["day"])
    journal.forget()
    assert not any(Path(out, "_appends").iterdir())
    assert collect_multiset(read_folder(spark, out)) == collect_multiset(ROWS * 2)


def test_task_retry_does_not_duplicate_rows(spark, out):
    @udf("long")
    def fail_on_first_attempt(row_id):
        if row_id == 70 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")
        return row_id

    df = spark.range(100, numPartitions=2).select(
        fail_on_first_attempt("id").alias("id")
    )
    AppendJournal(spark).append(df, out, "tag")
    assert values(spark.read.parquet(out), "id") == list(range(100))


def test_empty_folder_is_readable_and_rejects_schema_mismatch(spark, out):
    declare_schema(spark, out, make_df(spark, SCHEMA, []).schema)
    assert read_folder(spark, out).isEmpty()
    with pytest.raises(ValueError, match="holds"):
        declare_schema(spark, out, spark.range(1).schema)


def test_save_does_not_overwrite_existing_data(spark, out):
    save(spark.range(2), out)
    with pytest.raises(AnalysisException, match="already exists"):
        save(spark.range(5), out)
    assert values(spark.read.parquet(out), "id") == [0, 1]


def test_unowned_files_are_not_deleted_or_overwritten(spark, tmp_path):
    fs = FileSystem(spark)
    unowned_file = tmp_path / "theirs"
    unowned_file.write_text("keep")
    with pytest.raises(PermissionError):
        fs.discard(str(tmp_path))
    with pytest.raises(FileExistsError):
        fs.write_text(str(unowned_file), "lose")
    assert unowned_file.read_text() == "keep"


def test_move_content_moves_all_files_in_large_folder(spark, tmp_path):
    for folder in ("from", "to"):
        (tmp_path / folder / "day=1").mkdir(parents=True)
    for index in range(100):
        (tmp_path / "from" / "day=1" / str(index)).touch()
    FileSystem(spark).move_content(f"{tmp_path}/from", f"{tmp_path}/to")
    assert len(list(tmp_path.glob("to/day=1/*"))) == 100


def test_workspaces_use_shared_root_and_scratch_is_cleaned_up(spark):
    shared_root = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(create_workspace(spark)).parent == shared_root
    with scratch_workspace(spark) as scratch_dir:
        assert Path(scratch_dir).parent == shared_root
    assert not Path(scratch_dir).exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_registers_table_with_relative_path(spark, out):
    saved_df = save(spark.range(2), out)
    catalog.register_parquet(spark, "relative", os.path.relpath(out), saved_df.schema)
    assert values(spark.table("relative"), "id") == [0, 1]


def test_overwrite_replaces_only_partitions_present_in_input(spark, out):
    catalog.create_partitioned_table(
        make_df(spark, SCHEMA, ROWS), "by_day", out, "day", "gzip"
    )
    unaffected_files = set(Path(out).glob("day=01/*"))
    catalog.overwrite_partitions(
        make_df(spark, SCHEMA, [(8, "02"), (9, None)]), "by_day", "day"
    )
    assert collect_multiset(spark.table("by_day")) == collect_multiset(
        [(1, "01"), (8, "02"), (9, None)]
    )
    assert set(Path(out).glob("day=01/*")) == unaffected_files
    assert {path.suffixes[-2] for path in Path(out).glob("*/part-*")} == {".gz"}
