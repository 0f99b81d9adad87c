"""Order jobs that run over the recorded streams and catalog in a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.orders import matching, records, revenue, status, totals
from millrace.sources.tables import ORDER_FEED, ORDER_ITEM_LOG, ORDER_ITEMS
from millrace.sources.topics import FolderBroker
from millrace.storage.catalog import temporary_table
from millrace.streaming.replay import Replay, StateGrowth, Transform

TOTALS_TOPIC = "order_totals"


def items_parse_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order line topic into columns, with arrival time and ten-minute window."""
    return Replay(spark, data_dir, ORDER_ITEM_LOG).appended(records.items_with_windows)


def static_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order stream to the static catalog table of order lines."""
    replay = Replay(spark, data_dir, ORDER_FEED).restarted()
    with temporary_table(
        spark, ORDER_ITEMS.path(data_dir), ORDER_ITEMS.schema
    ) as table:
        return replay.appended(matching.with_catalog_lines, table)


def stream_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join orders and lines that arrive in the same ten-minute window."""
    return _replay_join(spark, data_dir, partial(matching.in_same_window, how="inner"))


def stream_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return :func:`stream_inner_join` rows plus orders still unmatched when their window closed."""
    return _replay_join(spark, data_dir, partial(matching.in_same_window, how="left"))


def items_time_range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders and lines that arrive within ten minutes of each other."""
    return _replay_join(spark, data_dir, matching.close_in_time)


def missing_items_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new orders for which no line arrived within ten minutes."""
    return _replay_join(spark, data_dir, matching.created_without_lines)


def publish_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each new order's line count and total once final, and return the decoded messages."""
    replay, hot_orders = _prepare_join_replay(spark, data_dir)
    broker = FolderBroker(spark, replay.output("topics"))
    replay.run(totals.publish_totals, broker, TOTALS_TOPIC, hot=hot_orders)
    return totals.decode_totals(broker.topic(TOTALS_TOPIC).read())


def latest_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each order's latest status into a keyed table and return its contents."""
    replay = Replay(spark, data_dir, ORDER_FEED).restarted()
    table = status.get_status_table(spark, replay.output("status"))
    replay.run(status.track_status, table)
    return table.read()


def seller_window_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the keyed table of line count and revenue per seller and ten-minute window."""
    replay = Replay(spark, data_dir, ORDER_FEED, state=StateGrowth.PER_KEY).restarted()
    table = revenue.get_revenue_table(spark, replay.output("revenue"))
    replay.run(revenue.book_revenue, ORDER_ITEMS.read(spark, data_dir), table)
    return table.read()


def items_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that differ between the topic and the catalog table."""
    item_records = ORDER_ITEM_LOG.read(spark, data_dir)
    catalog_lines = ORDER_ITEMS.read(spark, data_dir)
    return matching.reconcile(item_records, catalog_lines)


def _replay_join(spark: SparkSession, data_dir: str, join_fn: Transform) -> DataFrame:
    replay, hot_orders = _prepare_join_replay(spark, data_dir)
    return replay.appended(partial(join_fn, hot=hot_orders))


def _prepare_join_replay(
    spark: SparkSession, data_dir: str
) -> tuple[Replay, matching.HotOrders]:
    """Return a replay of orders and lines, and the hot orders in it that a join must salt."""
    tables = ORDER_FEED, ORDER_ITEM_LOG
    hot_orders = matching.find_hot_orders(
        *(table.read(spark, data_dir) for table in tables)
    )
    return (
        Replay(spark, data_dir, *tables, state=StateGrowth.PER_KEY).restarted(),
        hot_orders,
    )
