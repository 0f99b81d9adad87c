"""End-to-end tests comparing each deterministic query with its reference SQL."""

import pytest

from millrace.jobs.animals import queries as animals
from millrace.jobs.animals import sql as animals_sql
from millrace.jobs.counter import queries as counter
from millrace.jobs.counter import sql as counter_sql
from millrace.jobs.invoices import queries as invoices
from millrace.jobs.invoices import sql as invoices_sql
from millrace.jobs.monitoring import queries as monitoring
from millrace.jobs.monitoring import sql as monitoring_sql
from millrace.jobs.orders import queries as orders
from millrace.jobs.orders import sql as orders_sql
from millrace.jobs.tips import queries as tips
from millrace.jobs.tips import sql as tips_sql
from millrace.jobs.topic import queries as topic
from millrace.jobs.topic import sql as topic_sql
from millrace.jobs.users import queries as users
from millrace.jobs.users import sql as users_sql
from millrace.session import scoped_settings
from tests.support.oracle import assert_matches_sql

EXPECTED_SQL_BY_JOB = {
    animals.bulk_upsert: animals_sql.AFTER_FULL_ROW_UPSERTS_SQL,
    animals.cells_as_of: animals_sql.AS_OF_CELLS_SQL,
    animals.cells_fold: animals_sql.CURRENT_CELLS_SQL,
    animals.cells_history: animals_sql.CELL_VERSIONS_SQL,
    animals.change_feed: animals_sql.NET_CHANGES_SQL,
    animals.export: animals_sql.ALL_ANIMALS_SQL,
    animals.partial_upsert: animals_sql.AFTER_INSERTS_SQL,
    animals.soft_deletes: animals_sql.SOFT_DELETES_SQL,
    animals.stream_upsert: animals_sql.AFTER_ALL_STATEMENTS_SQL,
    animals.writes_rejected: animals_sql.REJECTED_STATEMENTS_SQL,
    counter.even_jubilee: counter_sql.EVEN_TICKS_SQL,
    invoices.batch_load: invoices_sql.ARCHIVE_AFTER_LOAD_SQL,
    invoices.daily_revenue_stream: invoices_sql.DAILY_REVENUE_SQL,
    invoices.day_partitioned_table: invoices_sql.LINES_BY_DAY_SQL,
    invoices.ingest_ledger: invoices_sql.LEDGER_SQL,
    invoices.load_audit: invoices_sql.LOAD_AUDIT_SQL,
    invoices.merge_new_rows: invoices_sql.NEW_ROWS_SQL,
    invoices.resent_files: invoices_sql.DUPLICATE_FILES_SQL,
    invoices.stream_batch_folders: invoices_sql.BATCH_FOLDERS_SQL,
    invoices.stream_enrich: invoices_sql.LONG_DESCRIPTIONS_SQL,
    invoices.stream_run_folder: invoices_sql.RUN_FOLDERS_SQL,
    invoices.validate_types: invoices_sql.VALIDATED_LINES_SQL,
    monitoring.progress_report: monitoring_sql.PROGRESS_SQL,
    monitoring.supervise_stop_all: monitoring_sql.COPIED_ROWS_SQL,
    orders.items_parse_stream: orders_sql.PARSED_ITEMS_SQL,
    orders.items_reconcile: orders_sql.MISMATCHED_LINES_SQL,
    orders.items_time_range_join: orders_sql.INTERVAL_JOIN_SQL,
    orders.latest_status_upsert: orders_sql.LATEST_STATUS_SQL,
    orders.missing_items_alert: orders_sql.ORDERS_WITHOUT_LINES_SQL,
    orders.publish_totals: orders_sql.ORDER_TOTALS_SQL,
    orders.seller_window_revenue: orders_sql.SELLER_REVENUE_SQL,
    orders.static_join: orders_sql.ORDERS_WITH_CATALOG_LINES_SQL,
    orders.stream_inner_join: orders_sql.WINDOW_INNER_JOIN_SQL,
    orders.stream_left_join: orders_sql.WINDOW_OUTER_JOIN_SQL,
    tips.backfill_handover: tips_sql.BUSINESS_PROFILES_SQL,
    tips.business_rank: tips_sql.BUSINESS_RANK_SQL,
    tips.compact_closed_days: tips_sql.TIPS_BY_DAY_SQL,
    tips.daily_folders: tips_sql.TIPS_BY_DAY_SQL,
    tips.drop_recent_resends: tips_sql.DEDUP_WITHIN_HORIZON_SQL,
    tips.enrich_users: tips_sql.TIPS_WITH_AUTHORS_SQL,
    tips.event_time_counts: tips_sql.EVENT_TIME_COUNTS_SQL,
    tips.late_corrected_counts: tips_sql.CORRECTED_COUNTS_SQL,
    tips.late_records: tips_sql.LATE_RECORDS_SQL,
    tips.live_age: tips_sql.TIP_AGES_SQL,
    tips.live_distinct_compliments: tips_sql.COMPLIMENT_COUNTS_SQL,
    tips.live_one_compliment_count: tips_sql.LIVE_TABLE_GROWTH_SQL,
    tips.parquet_sink: tips_sql.TIP_ROWS_SQL,
    tips.parse_from_offset: tips_sql.TIPS_FROM_OFFSET_SQL,
    tips.payload_fields: tips_sql.FIELD_USAGE_SQL,
    tips.quarantine: tips_sql.VALIDATION_STATUS_SQL,
    tips.relay_unique_users: tips_sql.USERS_PER_WINDOW_SQL,
    tips.route_topics: tips_sql.ROUTED_MESSAGES_SQL,
    tips.sliding_counts: tips_sql.SLIDING_COUNTS_SQL,
    tips.sliding_windows: tips_sql.SLIDING_WINDOWS_SQL,
    tips.tumbling_windows: tips_sql.TUMBLING_WINDOWS_SQL,
    tips.user_sessions: tips_sql.USER_SESSIONS_SQL,
    tips.user_totals_upsert: tips_sql.USER_TOTALS_SQL,
    tips.watermark_loss: tips_sql.WATERMARK_LOSS_SQL,
    tips.window_counts_append: tips_sql.CLOSED_WINDOW_COUNTS_SQL,
    tips.window_counts_complete: tips_sql.WINDOW_COUNTS_SQL,
    tips.window_counts_update: tips_sql.WINDOW_COUNTS_SQL,
    tips.window_top_businesses: tips_sql.TOP_BUSINESSES_SQL,
    topic.batch_read: topic_sql.ALL_RECORDS_SQL,
    topic.commit_rewinds: topic_sql.REWINDS_SQL,
    topic.consumer_lag: topic_sql.CONSUMER_LAG_SQL,
    topic.offset_gaps: topic_sql.OFFSET_GAPS_SQL,
    topic.read_until_offset: topic_sql.RECORDS_UNTIL_OFFSET_SQL,
    topic.resume_from_commits: topic_sql.UNREAD_RECORDS_SQL,
    topic.retention_loss: topic_sql.EXPIRED_UNREAD_SQL,
    topic.stream_new_only: topic_sql.RECORDS_AFTER_SUBSCRIBING_SQL,
    users.gender_lookup: users_sql.USERS_BY_GENDER_SQL,
    users.key_list: users_sql.USERS_IN_KEY_LIST_SQL,
    users.key_lookup: users_sql.USER_BY_KEY_SQL,
    users.key_range: users_sql.USERS_IN_KEY_RANGE_SQL,
}


def label(query):
    return f"{query.__module__.split('.')[-2]}.{query.__name__}"


@pytest.mark.parametrize("query", EXPECTED_SQL_BY_JOB, ids=label)
def test_query_matches_reference_sql_in_non_utc_time_zone(spark, data, query):
    with scoped_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_matches_sql(query(spark, data), EXPECTED_SQL_BY_JOB[query], data)
    assert spark.streams.active == []
