"""Process streams of orders and their line items."""

from __future__ import annotations

from argparse import Action, ArgumentParser, Namespace
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.cli.options import (
    add_broker,
    add_command,
    add_destination,
    add_stream,
    add_topic_stream,
    broker,
    console,
    build_stream_settings,
    topic,
    read_topic_stream,
)
from millrace.jobs.orders import matching, status, totals
from millrace.sources.files import read_parquet
from millrace.sources.tables import ORDER_FEED
from millrace.storage.workspace import create_workspace
from millrace.streaming import sinks

_ORDERS = "the watched folder of status messages, as Parquet"
_FOLDER = "a Parquet folder"

_JOINS = {
    "inner": partial(matching.in_same_window, how="inner"),
    "left": partial(matching.in_same_window, how="left"),
    "close-in-time": matching.close_in_time,
    "missing-lines": matching.created_without_lines,
}


def add_commands(subparsers: Action) -> None:
    """Register the ``orders`` subcommands and their options."""
    parser = add_command(
        subparsers, join_topic, _add_join, add_destination, orders=_ORDERS
    )
    parser.add_argument("--how", choices=_JOINS, default="inner")
    parser = add_command(
        subparsers, publish_totals, _add_join, add_broker, orders=_ORDERS
    )
    parser.add_argument("--to-topic", required=True, metavar="TOPIC")
    parser.add_argument(
        "--also-print", action="store_true", help="show them, untruncated"
    )
    parser = add_command(
        subparsers, join_table, add_stream, orders=_ORDERS, target=_FOLDER
    )
    parser.add_argument(
        "--table", required=True, help="the catalog table of order lines"
    )
    add_command(
        subparsers,
        track,
        add_stream,
        orders=_ORDERS,
        target="the folder of a keyed table",
    )


def join_topic(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Join orders to the line item topic, by window or by time interval."""
    orders_df = ORDER_FEED.watch(spark, given.orders)
    lines_df = read_topic_stream(spark, given)
    joined_df = _JOINS[given.how](
        orders_df, lines_df, hot=_resolve_hot_orders(spark, given)
    )
    if given.console:
        return console(joined_df, given)
    return sinks.to_parquet(joined_df, given.target, build_stream_settings(given))


def publish_totals(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Publish each new order's line count and total once no more line items can arrive."""
    return totals.publish_totals(
        ORDER_FEED.watch(spark, given.orders),
        read_topic_stream(spark, given),
        broker(spark, given),
        given.to_topic,
        build_stream_settings(given),
        _resolve_hot_orders(spark, given),
        also_print=given.also_print,
    )


def join_table(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Join each status message to its order's line items in a catalog table."""
    joined_df = matching.with_catalog_lines(
        ORDER_FEED.watch(spark, given.orders), given.table
    )
    return sinks.to_parquet(joined_df, given.target, build_stream_settings(given))


def track(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Maintain each order's latest status in a keyed table."""
    table = status.get_status_table(spark, given.target)
    return status.track_status(
        ORDER_FEED.watch(spark, given.orders), table, build_stream_settings(given)
    )


def _add_join(parser: ArgumentParser) -> None:
    add_topic_stream(parser)
    skew_group = parser.add_argument_group(
        "orders to spread over many tasks; a restart may add more"
    )
    skew_group.add_argument("--hot-in-feed", nargs="+", default=[], metavar="ID")
    skew_group.add_argument("--hot-in-items", nargs="+", default=[], metavar="ID")
    skew_group.add_argument(
        "--find-hot", action="store_true", help="sample both inputs for further ones"
    )


def _resolve_hot_orders(spark: SparkSession, given: Namespace) -> matching.HotOrders:
    detected = matching.NO_HOT_ORDERS
    if given.find_hot:
        order_history_df = read_parquet(spark, given.orders, ORDER_FEED.schema)
        detected = matching.find_hot_orders(
            order_history_df, topic(spark, given).read()
        )
    feed_keys, item_keys = (
        [burst.key for burst in bursts or ()] for bursts in detected
    )
    return matching.register_hot_orders(
        spark,
        given.checkpoint or create_workspace(spark),
        given.hot_in_feed + feed_keys,
        given.hot_in_items + item_keys,
    )
