from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from millrace.plans.pushdown import plan_text, inspect_pushdown
from millrace.storage.keyed import FolderStore, KeyedTable
from tests.support.rows import collect_multiset, make_df, collect_tuples
from tests.support.streams import SimulatedCrash, failing_move

SCHEMA = "id bigint, n bigint"


def list_layers(folder):
    return sorted(Path(folder).glob("layer=*"))


def test_upsert_keeps_latest_row_per_key_including_nulls(spark, out):
    table = FolderStore(spark, out).table("zoo", "animals", ["id"])
    table.upsert(make_df(spark, SCHEMA, [(1, 1), (2, 2), (None, 3)]))
    table.upsert(make_df(spark, SCHEMA, [(2, None), (None, 4), (5, 5)]))
    reopened_table = FolderStore(spark, out).table("zoo", "animals", ["id"])
    assert collect_multiset(reopened_table.read()) == collect_multiset(
        [(1, 1), (2, None), (None, 4), (5, 5)]
    )


def test_upsert_retry_is_idempotent_after_layer_compaction(spark, out):
    table = KeyedTable(spark, out, ["id"], [F.sum("n").alias("n")], max_layers=2)
    for batch_id in range(4):
        for _ in ("attempt", "retry"):
            table.upsert(
                make_df(spark, SCHEMA, [(0, 1), (0, 1), (batch_id + 1, 1)]),
                f"batch-{batch_id}",
            )
    assert dict(collect_tuples(table.read())) == {0: 8, 1: 1, 2: 1, 3: 1, 4: 1}
    assert len(list_layers(out)) - len(table.superseded()) <= 2


def test_failed_upsert_leaves_table_unchanged(spark, out):
    table = KeyedTable(spark, out, ["id"])
    table.upsert(make_df(spark, SCHEMA, [(1, 1)]))
    with failing_move(0, SimulatedCrash(), into="layer="), pytest.raises(
        SimulatedCrash
    ):
        table.upsert(make_df(spark, SCHEMA, [(1, 2)]))
    assert collect_tuples(table.read()) == [(1, 1)]


def test_small_upsert_does_not_rewrite_or_shuffle_large_table(spark, out):
    table = KeyedTable(spark, out, ["id"])
    table.replace(spark.range(50_000).withColumn("n", xxhash64("id")))
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in list_layers(out)[0].iterdir()
    }
    table.upsert(make_df(spark, SCHEMA, [(11, 0), (-1, 0)]))

    assert {
        path: path.stat().st_mtime_ns for path in list_layers(out)[0].iterdir()
    } == original_mtimes
    assert "LeftAnti" in plan_text(table.read(), "simple")
    assert table.read().count() == 50_001
    result_df = table.read().filter("id = 11")
    assert collect_tuples(result_df) == [(11, 0)]
    assert inspect_pushdown(result_df, "id").applied


def test_consolidated_table_is_read_without_exchange(spark, out):
    table = KeyedTable(spark, out, ["id"])
    for n in (1, 2):
        table.upsert(make_df(spark, SCHEMA, [(1, n)]))
    table.consolidate()
    assert "Exchange" not in plan_text(table.read())
    assert collect_tuples(table.read()) == [(1, 2)]


def test_replace_deletes_only_layers_written_by_current_run(spark, out):
    KeyedTable(spark, out, ["id"]).upsert(make_df(spark, SCHEMA, [(1, 1)]))
    [previous_run_layer] = list_layers(out)
    table = KeyedTable(spark, out, ["id"], keep_superseded_seconds=0)
    for key in (2, 3):
        table.replace(make_df(spark, SCHEMA, [(key, key)]))
    assert collect_tuples(table.read()) == [(3, 3)]
    assert table.superseded() == [str(previous_run_layer)]
