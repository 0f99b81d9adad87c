"""Smoke tests that run each command through the CLI entry point."""

import os
import shlex
import signal
import subprocess
import sys
from pathlib import Path

import pytest

import millrace
from millrace.cli import build_parser, main
from millrace.jobs.invoices.loading import read_archive
from millrace.jobs.invoices.records import HEADER
from millrace.jobs.orders import sql as orders_sql
from millrace.jobs.orders.matching import register_hot_orders
from millrace.jobs.orders.totals import decode_totals
from millrace.jobs.tips import sql as tips_sql
from millrace.jobs.tips.profiles import BusinessProfiles
from millrace.jobs.topic import sql as topic_sql
from millrace.operators.windows import BOUNDS
from millrace.sources.tables import ORDER_FEED, ORDER_ITEMS, TIP_LOG
from millrace.sources.topics import FolderBroker
from millrace.storage.folders import read_folder
from millrace.storage.keyed import KeyedTable
from tests.support.oracle import assert_matches_sql, fetch_sql_rows
from tests.support.rows import (
    HOUR,
    at,
    collect_multiset,
    record,
    collect_tuples,
    values,
)
from tests.support.streams import Feed

TIPS_ARGS = "--topic tips --records {data}/tip_log.parquet"
ITEMS_ARGS = "--topic order_items --records {data}/order_item_log.parquet"
ORDERS_ARGS = "--orders {data}/order_feed.parquet"
COMMITS_ARGS = "--commits {data}/tip_log_commits.parquet"
END_OFFSET_ARGS = """--end '{{"tips": {{"0": 10}}}}'"""
RUN_ONCE_ARGS = "--checkpoint {tmp}/checkpoint --until-caught-up --state-partitions 1"
TABLE_ARGS = "--store {tmp}/store --keyspace zoo --table animals --key id"


@pytest.fixture
def run(spark, data, tmp_path, out):
    def run_command(command, status=0):
        assert (
            main(shlex.split(command.format(data=data, tmp=tmp_path, out=out)))
            == status
        )

    return run_command


@pytest.fixture
def drop(tmp_path):
    (tmp_path / "drops").mkdir()

    def write_invoice_csv(invoice_no):
        line = f"{invoice_no},A,a long description,2,2024-03-03 10:00:00,1.5,7,Wales"
        (tmp_path / "drops" / f"{invoice_no}.csv").write_text(f"{HEADER}\n{line}\n")

    return write_invoice_csv


def test_all_load_modes_write_to_same_archive(spark, run, drop, tmp_path, out, caplog):
    path_args = "--source {tmp}/drops --target {out}"
    drop(1)
    run(f"invoices load {path_args} --load-time 20240301000000")
    drop(2)
    run(f"invoices merge {path_args} --load-time 20240302000000")
    run(
        f"invoices catch-up {path_args} --load-time 20240303000000 --checkpoint {{tmp}}/checkpoint"
    )
    drop(3)
    run(
        f"invoices catch-up {path_args} --load-time 20240304000000 --checkpoint {{tmp}}/checkpoint"
    )
    archived_rows = sorted(
        collect_tuples(read_archive(spark, out), "p_date", "invoice_no")
    )
    assert [p_date[7] + invoice_no for p_date, invoice_no in archived_rows] == [
        "11",
        "22",
        "31",
        "32",
        "43",
    ]
    assert {"invoices load started", "invoices load finished"} <= set(caplog.messages)

    run(
        "invoices validate --archive {out} --valid {tmp}/valid --quarantine {tmp}/quarantine"
    )
    assert spark.read.parquet(f"{tmp_path}/valid").count() == 5
    run("invoices audit --archive {out} --output {tmp}/audit")
    assert values(spark.read.parquet(f"{tmp_path}/audit"), "reloaded_rows") == [
        0,
        0,
        0,
        2,
    ]


def test_invoice_lines_are_enriched_and_aggregated(spark, run, drop, tmp_path, out):
    drop(1)
    run(
        f"invoices enrich --source {{tmp}}/drops --target {{out}}/lines {RUN_ONCE_ARGS}"
    )
    assert values(read_folder(spark, f"{out}/lines"), "invoice_day_of_week") == [1]
    revenue_command = f"invoices revenue --source {{tmp}}/drops --target {{out}}/revenue {RUN_ONCE_ARGS}"
    run(revenue_command, status=1)
    run(revenue_command + " --checkpoint {tmp}/its-own --metrics {tmp}/metrics")
    assert values(
        KeyedTable(spark, f"{out}/revenue", ["country"]).read(), "revenue"
    ) == [3]
    # The source reads raw lines, so input_rows counts both the header and the record.
    assert values(read_folder(spark, f"{tmp_path}/metrics"), "input_rows") == [2]


def test_failure_is_logged_and_returns_nonzero_exit_code(run, caplog):
    run("invoices load --source {tmp}/missing --target {out}", status=1)
    assert "invoices load failed" in caplog.messages


def test_follow_trigger_defaults_to_ten_seconds():
    args = build_parser().parse_args(["invoices", "follow", "--source=a", "--target=b"])
    assert args.trigger == "10 seconds"


def test_follow_shuts_down_gracefully_on_sigterm(spark, drop, tmp_path, out):
    drop(1)
    options = [
        f"--source={tmp_path}/drops",
        f"--target={out}",
        f"--checkpoint={tmp_path}/resume",
    ]
    command = [sys.executable, "-m", "millrace", "invoices", "follow", *options]
    env = {**os.environ, "PYTHONPATH": str(Path(millrace.__file__).parents[1])}
    log = ""
    with subprocess.Popen(
        [*command, "--stop-after=120"], cwd=tmp_path, env=env, stderr=subprocess.PIPE
    ) as process:
        for line in map(bytes.decode, process.stderr):
            log += line
            if "batch 0 finished" in line:
                process.send_signal(signal.SIGTERM)
    assert process.returncode == 0
    assert 1 <= log.count("heartbeat of stream invoices_follow") < 10
    assert "stopping stream invoices_follow" in log
    assert values(read_archive(spark, out), "invoice_no") == ["1"]


@pytest.mark.parametrize(
    ("command", "stated"),
    [
        (f"tips store {TIPS_ARGS}", tips_sql.TIPS_BY_DAY_SQL),
        (f"tips count --mode append {TIPS_ARGS}", tips_sql.CLOSED_WINDOW_COUNTS_SQL),
        (
            f"tips add-authors --users {{data}}/users_many.parquet {TIPS_ARGS}",
            tips_sql.TIPS_WITH_AUTHORS_SQL,
        ),
        (
            f"orders join-topic --how left --hot-in-feed odd {ORDERS_ARGS} {ITEMS_ARGS}",
            orders_sql.WINDOW_OUTER_JOIN_SQL,
        ),
        (
            f"orders join-table --table lines {ORDERS_ARGS}",
            orders_sql.ORDERS_WITH_CATALOG_LINES_SQL,
        ),
    ],
    ids=["store", "count", "add-authors", "join-topic", "join-table"],
)
def test_stream_writes_expected_rows_to_folder(spark, data, run, out, command, stated):
    ORDER_ITEMS.read(spark, data).createOrReplaceTempView("lines")
    run(f"{command} {RUN_ONCE_ARGS} --target {{out}}")
    assert_matches_sql(read_folder(spark, out), stated, data)


def test_streaming_join_detects_hot_key_and_preserves_all_matches(
    spark, run, tmp_path, out
):
    messages = [("hot", "created", None, at(i / 100)) for i in range(30_000)]
    Feed(spark, tmp_path / "in", ORDER_FEED.schema).add(
        [*messages, ("calm", None, None, at(0))]
    )
    Feed(spark, tmp_path / "items").add(
        record(0, {"order_id": order_id}) for order_id in ("hot", "calm")
    )
    input_args = "--orders {tmp}/in --topic order_items --records {tmp}/items"
    run(f"orders join-topic --find-hot {input_args} {RUN_ONCE_ARGS} --target {{out}}")
    match_counts_df = read_folder(spark, out).groupBy("order_id").count()
    assert dict(collect_tuples(match_counts_df)) == {"hot": 30_000, "calm": 1}
    [feed_hot_key], item_hot_keys = register_hot_orders(
        spark, f"{tmp_path}/checkpoint", [], []
    )
    assert feed_hot_key.key == "hot" and feed_hot_key.shares > 1 and not item_hot_keys


@pytest.mark.parametrize(
    ("command", "keys", "stated"),
    [
        (
            f"tips count --windows sliding {TIPS_ARGS}",
            BOUNDS,
            tips_sql.SLIDING_COUNTS_SQL,
        ),
        (f"tips count --mode complete {TIPS_ARGS}", BOUNDS, tips_sql.WINDOW_COUNTS_SQL),
        (f"tips totals {TIPS_ARGS}", ["user_id"], tips_sql.USER_TOTALS_SQL),
        (f"orders track {ORDERS_ARGS}", ["order_id"], orders_sql.LATEST_STATUS_SQL),
    ],
    ids=["update", "complete", "totals", "track"],
)
def test_stream_writes_expected_rows_to_keyed_table(
    spark, data, run, out, command, keys, stated
):
    run(f"{command} {RUN_ONCE_ARGS} --target {{out}}")
    assert_matches_sql(KeyedTable(spark, out, keys).read(), stated, data)


@pytest.mark.parametrize(
    ("command", "as_many_as"),
    [
        ("split --by score --target {out}", tips_sql.TIP_ROWS_SQL),
        (
            "route --to-folder {tmp}/topics --unsent {out}",
            "FROM tip_log WHERE msg_value IS NULL",
        ),
        (
            "validate --clean {out} --quarantine {tmp}/quarantine",
            f"FROM ({tips_sql.VALIDATION_STATUS_SQL}) WHERE verdict = 'ok'",
        ),
        (
            "deduplicate --by sliding --target {out}",
            f"SELECT DISTINCT user_id, window_start FROM ({tips_sql.SLIDING_WINDOWS_SQL})",
        ),
    ],
    ids=["split", "route", "validate", "deduplicate"],
)
def test_tips_stream_writes_expected_row_count(
    spark, data, run, out, command, as_many_as
):
    run(f"tips {command} {TIPS_ARGS} {RUN_ONCE_ARGS}")
    assert read_folder(spark, out).count() == len(fetch_sql_rows(as_many_as, data))


@pytest.mark.parametrize("command", ["capture-late", "sessions"])
def test_stream_restores_watermark_on_restart(spark, run, tmp_path, out, command):
    feed = Feed(spark, tmp_path / "in")
    for received_at, sent_at in ((0, 0), (HOUR, -HOUR)):
        feed.add([record(received_at, {"user_id": "u"}, received_at, sent_at)])
        run(
            f"tips {command} --topic tips --records {{tmp}}/in --target {{out}} {RUN_ONCE_ARGS}"
        )
    assert read_folder(spark, out).count() == 1


@pytest.mark.parametrize(
    ("command", "column", "step"),
    [
        (f"tips count --mode complete {TIPS_ARGS}", "tip_count", "StateStoreSave"),
        (
            f"tips deduplicate --by tumbling --mode update {TIPS_ARGS}",
            "user_id",
            "StreamingDeduplicate",
        ),
        (
            f"orders join-topic {ORDERS_ARGS} {ITEMS_ARGS}",
            "product_id",
            "StreamingSymmetricHashJoin",
        ),
    ],
    ids=["count", "deduplicate", "join"],
)
def test_stateful_stream_prints_output_and_query_plan(
    run, capsys, command, column, step
):
    run(
        f"{command} --console --untruncated --explain --until-caught-up --state-partitions 1"
    )
    stdout = capsys.readouterr().out
    assert f"|{column}" in stdout and step in stdout


def test_topic_copy_and_watch_use_batches_of_five_records(
    spark, run, tmp_path, out, capsys
):
    Feed(spark, tmp_path / "in").add(map(record, range(7)))
    topic_args = "--topic tips --records {tmp}/in"
    run(f"topics copy {topic_args} --target {{out}} {RUN_ONCE_ARGS}")
    assert values(read_folder(spark, out), "batch_id") == [0] * 5 + [1] * 2
    run(f"topics watch {topic_args} --records-per-batch 5 --until-caught-up")
    assert {"Batch 0: 5 rows", "Batch 1: 2 rows"} <= set(
        capsys.readouterr().out.splitlines()
    )


def test_invoice_ingestion_supports_custom_separator(spark, run, tmp_path, out):
    (tmp_path / "drops").mkdir()
    (tmp_path / "drops" / "shop.csv").write_text(f"{HEADER}\n1;A;a,b;2;;1.5;;\n")
    load_args = "--source {tmp}/drops --target {out} --separator ;"
    run(f"invoices load {load_args}")
    run(
        f"invoices take-in {load_args} --quarantine {{tmp}}/broken --ledger {{tmp}}/ledger {RUN_ONCE_ARGS}"
    )
    assert values(read_archive(spark, out), "description") == ["a,b"]
    assert values(read_folder(spark, f"{tmp_path}/ledger"), "known_rows") == [1]


def test_totals_are_published_and_profiles_built(spark, data, run, out, capsys):
    sink_args = "--to-folder {out}/topics --to-topic totals --also-print"
    run(f"orders publish-totals {ORDERS_ARGS} {ITEMS_ARGS} {sink_args} {RUN_ONCE_ARGS}")
    published_df = FolderBroker(spark, f"{out}/topics").topic("totals").read()
    assert_matches_sql(decode_totals(published_df), orders_sql.ORDER_TOTALS_SQL, data)
    assert "|order_total|" in capsys.readouterr().out

    profile_args = "--history-before 2024-03-01T00:00Z --target {out}/profiles"
    run(
        f"tips profile {TIPS_ARGS} {profile_args} {RUN_ONCE_ARGS} --checkpoint {{tmp}}/its-own"
    )
    profiles_df = BusinessProfiles(spark, f"{out}/profiles").read()
    assert_matches_sql(profiles_df, tips_sql.BUSINESS_PROFILES_SQL, data)


def test_consumer_group_has_no_lag_after_take_over(spark, run, out):
    run(
        f"topics take-over {TIPS_ARGS} --group new --commits {{tmp}}/commits --target {{tmp}}/records"
    )
    run(f"topics lag {TIPS_ARGS} --commits {{tmp}}/commits --output {{out}}")
    assert set(values(spark.read.parquet(out), "unread_records")) == {0}


def test_watch_prints_republished_tips(spark, data, run, out, capsys):
    run(
        f"tips republish {TIPS_ARGS} {RUN_ONCE_ARGS} --to-folder {{out}} --to-topic copies"
    )
    republished_df = FolderBroker(spark, out).topic("copies").read()
    assert republished_df.count() == TIP_LOG.read(spark, data).count()
    run(
        "topics watch --topic copies --records {out}/topic=copies --until-caught-up --untruncated"
    )
    assert '"random_number":' in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "stated"),
    [
        (
            f"topics read {END_OFFSET_ARGS} {TIPS_ARGS}",
            topic_sql.RECORDS_UNTIL_OFFSET_SQL,
        ),
        (f"topics gaps {TIPS_ARGS}", topic_sql.OFFSET_GAPS_SQL),
        (f"topics lag {COMMITS_ARGS} {TIPS_ARGS}", topic_sql.CONSUMER_LAG_SQL),
        (
            "recordings replay tips.payload_fields --data {data}",
            tips_sql.FIELD_USAGE_SQL,
        ),
    ],
    ids=["read", "gaps", "lag", "replay"],
)
def test_report_is_written_to_parquet(spark, data, run, out, command, stated):
    run(command + " --output {out}")
    assert_matches_sql(spark.read.parquet(out).drop("received_at"), stated, data)


def test_keyed_table_upsert_lookup_and_export(spark, run, tmp_path, out, capsys):
    Feed(spark, tmp_path / "in", "id bigint, name string").add(
        [(1, "Ant"), (1, "Elk"), (2, "Owl")]
    )
    run(f"tables upsert {TABLE_ARGS} --source {{tmp}}/in --latest-by name")
    run(f"tables put {TABLE_ARGS} --values 2 Yak")
    for condition in ("--equals 2", "--between 2 9", "--among 2 7"):
        run(f"tables look-up {TABLE_ARGS} --column id {condition} --explain --measure")
        stdout = capsys.readouterr().out
        assert "PushedFilters" in stdout and "|Yak " in stdout and "|Elk " not in stdout
        assert "rows and matched 1" in stdout
    run(f"tables export {TABLE_ARGS} --target {{out}}")
    run(f"tables export {TABLE_ARGS} --target {{out}}", status=1)
    assert collect_multiset(spark.read.parquet(out)) == collect_multiset(
        [(1, "Elk"), (2, "Yak")]
    )
    KeyedTable(spark, f"{tmp_path}/store/zoo/animals", ["id"]).consolidate()
    run("tables superseded --folder {tmp}/store/zoo/animals")
    assert capsys.readouterr().out.count("/layer=") == 2


def test_folders_are_compacted(spark, run, tmp_path):
    (sink_dir := tmp_path / "sink").mkdir()
    for day in "123":
        Feed(spark, sink_dir / f"p_date={day}", "n int").add([[1]]).add([[2]])
    run("tables compact-closed --folder {tmp}/sink --before 2 --backup {out}")
    run("tables compact --folder {tmp}/sink/p_date=3 --backup {out}")
    assert [len(list(sink_dir.glob(f"p_date={day}/*.parquet"))) for day in "123"] == [
        1,
        2,
        1,
    ]


def test_counter_watch_prints_until_timeout(run, capsys):
    run("counter watch --ticks-per-second 20 --untruncated --stop-after 6")
    assert "jubilee" in capsys.readouterr().out
