import logging
from itertools import pairwise
from pathlib import Path

import pytest
from pyarrow import parquet
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from millrace.jobs.animals import tables
from millrace.jobs.users import lookups
from millrace.jobs.users import queries as users
from millrace.jobs.users import sql as users_sql
from millrace.jobs.users.layout import write_sorted_by_key
from millrace.plans.pushdown import inspect_pushdown
from millrace.sources.tables import ANIMAL_WRITES, ANIMALS
from millrace.storage.folders import read_folder
from millrace.storage.keyed import FolderStore
from tests.support.oracle import assert_matches_sql, fetch_sql_rows
from tests.support.rows import at, collect_multiset, make_df, collect_tuples
from tests.support.streams import Feed, await_termination, drop_last_commit

STORED_ROWS = [(1, "Elk", "Big"), (2, None, None)]


def make_statement(sequence_no, key, op, columns, name=None):
    return sequence_no, key, op, columns, name, None, at(sequence_no), at(0)


@pytest.fixture
def animals(spark, tmp_path):
    table = FolderStore(spark, str(tmp_path)).table("zoo", "animals", ["animal_id"])
    table.replace(make_df(spark, ANIMALS.schema, STORED_ROWS))
    return table


def test_upserted_row_is_immediately_readable(animals):
    for name in ("Ewe", "Ram"):
        tables.upsert_row(animals, (11, name, None))
        assert collect_multiset(animals.read()) == collect_multiset(
            [*STORED_ROWS, (11, name, None)]
        )


def test_export_fails_if_output_already_exists(spark, animals, out):
    tables.export_table(animals, out)
    tables.upsert_row(animals, (11, "Ewe", None))
    with pytest.raises(AnalysisException, match="already exists"):
        tables.export_table(animals, out)
    assert collect_multiset(spark.read.parquet(out)) == collect_multiset(STORED_ROWS)


def test_full_row_upsert_is_idempotent(spark, animals):
    full_row_insert = make_statement(
        1, 1, "insert", ["animal_size", "animal_name"], "Moose"
    )
    for _ in range(2):
        tables.upsert_full_rows(
            animals, make_df(spark, ANIMAL_WRITES.schema, [full_row_insert])
        )
        assert collect_multiset(animals.read()) == collect_multiset(
            [(1, "Moose", None), (2, None, None)]
        )


def test_late_insert_does_not_restore_deleted_row(spark, tmp_path, out, settings):
    table = tables.StatementTable(FolderStore(spark, str(tmp_path)), "zoo", "animals")
    table.load(make_df(spark, ANIMALS.schema, STORED_ROWS))
    invalid_delete = make_statement(6, 1, "delete", ["animal_id"])
    feed = Feed(spark, tmp_path / "in", ANIMAL_WRITES.schema)
    feed.add([make_statement(5, 1, "delete", None), invalid_delete])
    await_termination(table.follow(feed.stream(), out, settings))
    drop_last_commit(settings)
    feed.add(
        make_statement(key, key, "insert", ["animal_name"], "Late") for key in (1, 3)
    )
    await_termination(table.follow(feed.stream(), out, settings))

    assert collect_multiset(table.read()) == collect_multiset(
        [(2, None, None), (3, "Late", None)]
    )
    assert collect_tuples(table.live_rows()) == [(3, "Late", None)]
    assert collect_tuples(read_folder(spark, out)) == [(*invalid_delete, "key_column")]


@pytest.mark.parametrize(
    ("query", "column", "comparisons"),
    [
        (users.key_lookup, "user_id", ("EqualTo",)),
        (users.gender_lookup, "gender", ("EqualTo",)),
        (users.key_range, "user_id", ("GreaterThanOrEqual", "LessThanOrEqual")),
        (users.key_list, "user_id", ("In",)),
    ],
)
def test_lookup_predicate_is_pushed_down_and_logged(
    spark, data, caplog, query, column, comparisons
):
    with caplog.at_level(logging.INFO, "millrace"):
        assert inspect_pushdown(query(spark, data), column).comparisons == comparisons
    assert f"the source filters {column}" in caplog.text


def test_lookup_warns_on_full_scan(spark, caplog):
    assert collect_tuples(
        lookups.where_in(spark.range(5), "numbers", "id", [3, 3, 9])
    ) == [(3,)]
    assert "does not filter id" in caplog.text


def test_data_skipping_applies_to_key_lookups_but_not_gender_lookup(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    report = {
        name: stats
        for name, *stats in collect_tuples(users.lookup_scan_report(spark, data_dir))
    }
    expected_sql = {
        "key": users_sql.USER_BY_KEY_SQL,
        "list": users_sql.USERS_IN_KEY_LIST_SQL,
        "range": users_sql.USERS_IN_KEY_RANGE_SQL,
        "gender": users_sql.USERS_BY_GENDER_SQL,
    }
    assert report.keys() == expected_sql.keys()
    for name, (table_rows, matched_rows, scanned_rows, speed) in report.items():
        assert (
            matched_rows
            == len(fetch_sql_rows(expected_sql[name], data_dir))
            <= scanned_rows
        )
        assert speed == ("slow" if name == "gender" else "fast")
        assert (
            scanned_rows == table_rows
            if name == "gender"
            else scanned_rows < table_rows / 6
        )


def test_lookups_share_input_files(spark, data):
    assert (
        users.key_lookup(spark, data).inputFiles()
        == users.key_range(spark, data).inputFiles()
    )


def test_empty_key_list_and_invalid_key_return_no_rows(spark, data):
    assert users.key_list(spark, data, []).isEmpty()
    assert users.key_lookup(spark, data, "ten").isEmpty()


def test_keyed_layout_files_have_disjoint_key_ranges(spark, data):
    users_df = users.keyed_layout(spark, data)
    assert_matches_sql(users_df.drop("file_name"), users_sql.ALL_USERS_SQL, data)
    file_stats_df = users_df.groupBy("file_name").agg(
        F.min("user_id"), F.max("user_id"), count("*")
    )
    file_stats = sorted(collect_tuples(file_stats_df.drop("file_name")))
    assert len(file_stats) >= 4
    assert all(a[1] < b[0] for a, b in pairwise(file_stats))
    assert max(row_count for *_, row_count in file_stats) <= users_df.count() / 2


def test_sorted_file_count_scales_with_table_size(spark, out):
    write_sorted_by_key(
        spark.range(900, 0, -1), "id", out, table_bytes=900, file_bytes=45
    )
    keys_per_file = [
        parquet.read_table(path)["id"] for path in sorted(Path(out).glob("part-*"))
    ]
    assert len(keys_per_file) == 20
    assert [key for keys in keys_per_file for key in keys.to_pylist()] == list(
        range(1, 901)
    )
