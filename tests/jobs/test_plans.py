"""Check query plans for the optimizations that keep jobs efficient on large tables."""

import re

import pytest

from millrace.jobs.invoices import queries as invoices
from millrace.jobs.invoices.records import FIELDS
from millrace.jobs.orders import queries as orders
from millrace.jobs.tips import authors, counts, records
from millrace.jobs.tips.profiles import BusinessProfiles
from millrace.jobs.topic import health
from millrace.jobs.topic import queries as topic
from millrace.operators.cells import get_current_rows
from millrace.plans.pushdown import plan_text
from millrace.sources.tables import ANIMAL_CELLS, TIP_LOG
from millrace.storage.keyed import KeyedTable
from tests.support.rows import at
from tests.support.streams import await_termination


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", plan_text(df, "simple")))


def get_scanned_columns(df):
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan_text(df)))
    return set(re.findall(r"(\w+):", read_schemas))


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (counts.per_window, {"received_at"}),
        (authors.totals_per_user, {"msg_value", "received_at"}),
        (health.offset_gaps, {"partition_no", "msg_offset"}),
        (health.delay_quantiles, {"partition_no", "sent_at", "received_at"}),
    ],
)
def test_job_prunes_unused_columns(spark, data, job, columns):
    assert get_scanned_columns(job(TIP_LOG.read(spark, data))) == columns


def test_parsing_and_windowing_do_not_shuffle(spark, data):
    assert (
        count_shuffles(records.with_windows(TIP_LOG.read(spark, data), records.SLIDING))
        == 0
    )


def test_changelog_is_partially_aggregated_before_single_shuffle(spark, data):
    current_df = get_current_rows(ANIMAL_CELLS.read(spark, data), ["name", "size"])
    assert count_shuffles(current_df) == 1
    assert "partial_max_by" in plan_text(current_df)


@pytest.mark.parametrize(
    "query",
    [
        topic.consumer_lag,
        topic.commit_rewinds,
        topic.offset_gaps,
        orders.items_reconcile,
    ],
)
def test_report_avoids_cross_joins_and_single_partition_shuffles(spark, data, query):
    plan = plan_text(query(spark, data))
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition", plan)


def test_audit_preaggregates_duplicates_and_does_not_shuffle_line_fields(spark, data):
    post_shuffle, pre_shuffle = plan_text(
        invoices.load_audit(spark, data), "simple"
    ).rsplit("ENSURE_REQ", 1)
    assert not re.search("|".join(FIELDS), post_shuffle)
    assert "partial_count" in pre_shuffle


@pytest.fixture
def upsert_plans(monkeypatch):
    """Capture the query plan of each DataFrame upserted into a keyed table."""
    plans, original_upsert = [], KeyedTable.upsert

    def upsert_and_capture_plan(table, rows, tag=""):
        original_upsert(table, rows, tag)
        plans.append(plan_text(rows, "simple"))

    monkeypatch.setattr(KeyedTable, "upsert", upsert_and_capture_plan)
    return plans


def test_profile_backfill_has_no_joins_or_broadcasts(spark, data, out, upsert_plans):
    BusinessProfiles(spark, out).backfill(TIP_LOG.topic(spark, data), at(0))
    [plan] = upsert_plans
    assert not re.search("Join|Broadcast", plan)


def test_profile_batch_is_not_aggregated_twice(
    spark, data, out, settings, upsert_plans
):
    no_broadcast_settings = settings.with_spark_settings(
        {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    await_termination(
        BusinessProfiles(spark, out).follow(
            TIP_LOG.topic(spark, data), at(0), no_broadcast_settings
        )
    )
    above_join, below_join = upsert_plans[-1].split("SortMergeJoin", 1)
    above_cache_scan, _ = below_join.split("InMemoryTableScan", 1)
    assert "Exchange" not in above_cache_scan
    assert "Aggregate" not in above_join
