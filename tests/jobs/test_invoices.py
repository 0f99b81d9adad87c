import os
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from random import Random

import numpy
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, collect_list, collect_set, sort_array

from millrace.jobs.invoices import archive, intake, loading, queries, records, sql
from millrace.jobs.invoices.baskets import frequent_sets
from millrace.jobs.invoices.drops import dropped_files
from millrace.jobs.invoices.recommendations import recommend, cluster_products
from millrace.jobs.invoices.segments import segment_customers
from millrace.sources.tables import INVOICE_ARCHIVE, INVOICE_CSV
from millrace.storage.folders import read_folder
from tests.support.oracle import assert_matches_sql, fetch_sql_rows
from tests.support.rows import at, collect_multiset, make_df, collect_tuples, values
from tests.support.streams import failing_move, await_termination, drop_last_commit

MONDAY = "20240304010000"
TUESDAY = "20240305010000"


@pytest.fixture
def drops(tmp_path):
    (tmp_path / "drops").mkdir()
    (tmp_path / "drops" / "shop.csv").write_text(f"{records.HEADER}\n1,A\n1,A\n2,B\n")
    return str(tmp_path / "drops")


def test_load_is_idempotent_and_leaves_existing_files_untouched(spark, drops, out):
    loading.load_all(spark, drops, out, MONDAY)
    mtimes = {
        path: path.stat().st_mtime_ns for path in Path(out).glob(f"p_date={MONDAY}/*")
    }
    for load_time in (MONDAY, TUESDAY):
        loading.load_all(spark, drops, out, load_time)
    assert (
        values(loading.read_archive(spark, out), "p_date")
        == [MONDAY] * 3 + [TUESDAY] * 3
    )
    assert {path: path.stat().st_mtime_ns for path in mtimes} == mtimes


def test_incremental_load_is_idempotent(spark, drops, out):
    assert values(loading.load_new_rows(spark, drops, out, MONDAY), "invoice_no") == [
        "1",
        "2",
    ]
    assert loading.load_new_rows(spark, drops, out, TUESDAY).isEmpty()
    assert values(loading.read_archive(spark, out), "p_date") == [MONDAY] * 2


def test_retried_batch_adds_no_rows_or_partitions(spark, drops, out, settings):
    stream_df = records.stream_landing_files(spark, drops)
    await_termination(
        loading.load_per_batch(stream_df, out, settings, clock=lambda: MONDAY)
    )
    drop_last_commit(settings)
    await_termination(
        loading.load_per_batch(stream_df, out, settings, clock=lambda: TUESDAY)
    )
    assert [path.name for path in Path(out).glob("p_date=*")] == [f"p_date={MONDAY}"]
    assert loading.read_archive(spark, out).count() == 3


@pytest.mark.parametrize(
    ("files_per_batch", "lines_per_part"), [(1, 10_000), (1, 8), (3, 8)]
)
def test_batch_reads_configured_number_of_whole_files(
    spark, data, files_per_batch, lines_per_part
):
    lines_df = queries.stream_file_by_file(spark, data, files_per_batch, lines_per_part)
    assert_matches_sql(lines_df.drop("batch_id"), sql.LINES_BY_FILE_SQL, data)
    arrival_order_sql = (
        "SELECT file_name FROM invoice_csv GROUP BY 1 ORDER BY min(dropped_at), 1"
    )
    expected = {
        (name, i // files_per_batch)
        for i, [name] in enumerate(fetch_sql_rows(arrival_order_sql, data))
    }
    assert set(collect_tuples(lines_df, "file_name", "batch_id")) <= expected


def test_large_file_is_staged_in_parts(spark, data):
    with dropped_files(INVOICE_CSV.read(spark, data), 1, lines_per_part=8) as inbox:
        part_counts = Counter(
            path.parent for path in Path(inbox.staged).rglob("part-*")
        )
    assert max(part_counts.values()) > 1


@pytest.mark.parametrize(
    "dies_at", ["/ledger/_appends", "/archive/_appends", "/archive/p_date"]
)
def test_ingestion_is_exactly_once_after_failure_between_writes(
    spark, tmp_path, out, settings, dies_at
):
    valid_line = "1;A;;2;;3.5;;"
    invalid_lines = ['1;A;5" nail;2;;3;;', "1;A", "1;A;;two;;3;;", "1;A;;2;;3.;;"]
    files = {
        "first": [valid_line, valid_line, *invalid_lines],
        "again": [valid_line, "2" + valid_line],
        "empty": [],
    }
    (tmp_path / "drops").mkdir()
    for second, (name, lines) in enumerate(files.items()):
        (tmp_path / "drops" / name).write_text("\n".join([records.HEADER, *lines]))
        os.utime(tmp_path / "drops" / name, (at(second).timestamp(),) * 2)
    paths = intake.IngestPaths(f"{out}/archive", f"{out}/quarantine", f"{out}/ledger")
    lines = intake.watch_files(spark, f"{tmp_path}/drops")
    failure = failing_move(
        dies_at.count("p_date"), OSError("made up for the test"), dies_at
    )
    with failure, pytest.raises(StreamingQueryException):
        await_termination(intake.take_in(lines, paths, settings, ";"))
    await_termination(intake.take_in(lines, paths, settings, ";"))

    assert sorted(collect_tuples(read_folder(spark, paths.ledger))) == [
        ("again", "20240301000001", 0, 1, 1),
        ("empty", "20240301000002", 0, 0, 0),
        ("first", "20240301000000", 4, 0, 2),
    ]
    assert values(loading.read_archive(spark, paths.archive), "invoice_no") == [
        "1",
        "1",
        "21",
    ]
    reasons = ["bad_quoting", "wrong_field_count", "bad_quantity", "bad_price"]
    quarantined = collect_multiset(
        read_folder(spark, paths.quarantine), "line", "reason"
    )
    assert quarantined == collect_multiset(zip(invalid_lines, reasons, strict=True))


def test_quarantine_preserves_raw_text(spark, out):
    lines = [
        ("1", "A", None, n, "3/1/2024 9:05", "2", None, None, MONDAY)
        for n in ("6", "six")
    ]
    valid_df, quarantined_df = archive.validate(
        make_df(spark, INVOICE_ARCHIVE.schema, lines),
        f"{out}/valid",
        f"{out}/quarantine",
    )
    assert values(valid_df, "quantity") == [6]
    assert collect_tuples(quarantined_df) == [(*lines[1], "bad_quantity")]


def test_frequent_itemsets_match_brute_force_counts(spark, out):
    rng = Random(0)
    baskets = {
        str(n): rng.sample("ABCDEFGHIJKLab", rng.randrange(1, 6)) for n in range(80)
    }
    baskets |= dict.fromkeys(["c1", "c2", "c3"], list("UVWXYZ"))
    excluded_lines = [
        (invoice, code) for invoice in ("C1", "C2", "C3", None) for code in "PQ"
    ]
    lines = [
        (invoice, code) for invoice in baskets for code in [*baskets[invoice] * 2, None]
    ]
    itemset_counts = Counter(
        itemset
        for codes in baskets.values()
        for size in range(2, len(codes) + 1)
        for itemset in combinations(sorted(codes), size)
    )
    sales_df = make_df(
        spark, "invoice_no string, stock_code string", lines + excluded_lines
    )
    expected = [
        (list(codes), len(codes), n) for codes, n in itemset_counts.items() if n >= 3
    ]
    assert sorted(collect_tuples(frequent_sets(sales_df, out))) == sorted(expected)


def test_segments_have_exact_rfm_metrics_and_compact_clusters(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    customers_df = queries.customer_segments(spark, data_dir)
    assert_matches_sql(customers_df.drop("segment"), sql.RFM_METRICS_SQL, data_dir)

    matrix = numpy.array(collect_tuples(customers_df.drop("customer_id")), dtype=float)
    log_rfm = numpy.log1p(matrix[:, :3])
    segments = matrix[:, 3].astype(int)
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    centroids = numpy.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= (features**2).sum() / 2


def test_customers_with_identical_metrics_share_a_segment(spark, out):
    lines = [
        (customer, "A", None, "1", "2024-01-01", "0.1", customer, None, MONDAY)
        for customer in "abc"
    ]
    customers_df = segment_customers(make_df(spark, INVOICE_ARCHIVE.schema, lines), out)
    assert values(customers_df, "segment") == [0, 0, 0]


def test_recommends_all_unpurchased_products_in_small_catalog(spark, out):
    purchases = [
        ("all", "A"),
        ("all", "B"),
        ("all", "C"),
        ("one", "A"),
        ("two", "C"),
        (None, "D"),
    ]
    result_df = recommend(
        make_df(spark, "customer_id string, stock_code string", purchases), out
    )
    assert collect_multiset(result_df) == collect_multiset(
        [("one", 1, "C"), ("one", 2, "B"), ("two", 1, "A"), ("two", 2, "B")]
    )


def test_products_cluster_by_co_purchase_when_buyers_are_split_across_ids(spark, out):
    purchases = [
        (str(customer), code)
        for customer in range(120)
        for code in ("ABC", "XYZ")[customer % 2]
    ]
    purchases_df = make_df(spark, "customer_id string, stock_code string", purchases)
    clustered_df = cluster_products(purchases_df, out, blocks=2, purchases_per_id=20)
    codes = sort_array(collect_list("stock_code")).alias("codes")
    assert values(clustered_df.groupBy("shelf").agg(codes), "codes") == [
        list("ABC"),
        list("XYZ"),
    ]


def test_recommendations_outperform_popularity_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    train = defaultdict(set)
    holdout = defaultdict(set)
    purchases_sql = (
        "FROM invoice_archive WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL"
    )
    for customer, code, load_time in fetch_sql_rows(
        purchases_sql, data_dir, "customer_id", "stock_code", "p_date"
    ):
        (train if load_time < queries.TRAINING_LOADS_BEFORE else holdout)[customer].add(
            code
        )
    buyer_counts = Counter(code for codes in train.values() for code in codes)
    best_sellers = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))

    result_df = queries.product_recommendations(spark, data_dir)
    recommended = dict(
        collect_tuples(result_df.groupBy("customer_id").agg(collect_set("stock_code")))
    )
    assert collect_multiset(result_df, "customer_id", "place") == collect_multiset(
        (c, n + 1) for c in train for n in range(10)
    )
    assert all(
        len(set(recommended[customer]) - train[customer]) == 10 for customer in train
    )

    def count_hits(predictions):
        return sum(
            not holdout[customer].isdisjoint(codes)
            for customer, codes in predictions.items()
        )

    baseline = {
        c: [code for code in best_sellers if code not in train[c]][:10] for c in train
    }
    assert count_hits(recommended) > count_hits(baseline)


def test_audit_distinguishes_lines_that_differ_in_any_byte(spark):
    # Synthetic test data that deliberately includes invalid UTF-8 bytes.
    raw_values = [
        None,
        b"",
        b"a",
        b"A",
        b"a ",
        b",",
        b"a,",
        b",a",
        b"-1",
        b"\0",
        b"\xa3",
        b"\xe9",
    ]
    lines = [
        (first, second, *[None] * 6) for first in raw_values for second in raw_values
    ]
    loads = {"10": lines[:100] * 2, "9": lines + lines[:1] * 50, None: lines[:3]}
    rows = [(*line, load) for load in loads for line in loads[load]]
    schema = f"{records.LINE_SCHEMA.replace('string', 'binary')}, p_date string"
    string_casts = {name: col(name).cast("string") for name in records.FIELDS}
    archive_df = make_df(spark, schema, rows).withColumns(string_casts)
    expected = [("10", 200, 100, 0), ("9", 194, 144, 150), (None, 3, 3, 0)]
    assert collect_multiset(archive.audit_loads(archive_df)) == collect_multiset(
        expected
    )
    assert archive.audit_loads(archive_df.limit(0)).isEmpty()
