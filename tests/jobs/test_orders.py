import time
from decimal import Decimal

from pyspark.sql.functions import col, floor, timestamp_seconds, when

from millrace.functions.payloads import to_json_message
from millrace.jobs.orders import matching, revenue, status, totals
from millrace.jobs.orders.records import ORDER_TIME
from millrace.operators.skew import Burst
from millrace.session import SHUFFLE_PARTITIONS, get_parallelism, scoped_settings
from millrace.sources.tables import ORDER_FEED, ORDER_ITEMS
from millrace.sources.topics import FolderBroker
from tests.support.rows import (
    DAY,
    HOUR,
    at,
    collect_multiset,
    make_df,
    record,
    collect_tuples,
)
from tests.support.streams import Feed, await_termination, drop_last_commit


def message(order_id, order_status, second):
    return order_id, order_status, None, at(second)


def test_older_status_does_not_overwrite_newer_status(spark, tmp_path, out, settings):
    feed = Feed(spark, tmp_path / "in", ORDER_FEED.schema)
    feed.add(
        [
            message("a", "created", 9),
            message("b", "shipped", 0),
            message("c", "created", 0),
        ]
    )
    feed.add(
        [
            message("a", "canceled", 1),
            message("b", "canceled", 0),
            message("c", "zzz", 0),
        ]
    )
    table = status.get_status_table(spark, out)
    await_termination(status.track_status(feed.stream(), table, settings))
    expected = [
        ("a", "created", at(9)),
        ("b", "canceled", at(0)),
        ("c", "created", at(0)),
    ]
    assert collect_multiset(table.read()) == collect_multiset(expected)


def test_revenue_is_recorded_once_at_first_approval(spark, tmp_path, out, settings):
    items = [
        (order_id, "1", "p", "s", None, Decimal("2.50"), None) for order_id in "aab"
    ]
    items_df = make_df(spark, ORDER_ITEMS.schema, items)
    table = revenue.get_revenue_table(spark, out)
    feed = Feed(spark, tmp_path / "in", ORDER_FEED.schema)
    feed.add([message("a", "approved", 700), message("a", "approved", 5)])
    await_termination(revenue.book_revenue(feed.stream(), items_df, table, settings))
    drop_last_commit(settings)
    feed.add([message("a", "approved", DAY), message("b", "approved", 599)])
    await_termination(revenue.book_revenue(feed.stream(), items_df, table, settings))
    assert collect_tuples(table.read()) == [(at(0), at(600), "s", 2, Decimal(5))]


def make_order_data(spark, num_rows, hot_key, duration_seconds):
    """Return order and item DataFrames with arrivals spread evenly over `duration_seconds`.

    Every third row uses `hot_key` as its order ID to simulate skew.
    """
    row_id = col("id")
    order_id = when(row_id % 3 == 0, hot_key).otherwise(row_id.cast("string"))
    arrival_time = timestamp_seconds(floor(row_id * duration_seconds / num_rows))
    orders_df = spark.range(num_rows).select(
        order_id.alias("order_id"), arrival_time.alias(ORDER_TIME)
    )
    items_df = orders_df.select(to_json_message("order_id"), ORDER_TIME).toDF(
        "msg_value", "received_at"
    )
    return orders_df, items_df


def test_detects_hot_keys_on_each_join_side(spark):
    orders_df, _ = make_order_data(spark, 90_000, "many messages", 600)
    _, items_df = make_order_data(spark, 90_000, "many lines", 600)
    [order_burst], [item_burst] = matching.find_hot_orders(orders_df, items_df)
    assert (order_burst.key, order_burst.start, order_burst.end) == (
        "many messages",
        0,
        600,
    )
    assert item_burst.key == "many lines"
    assert 1 < order_burst.shares <= get_parallelism(spark)


def test_key_spread_over_time_is_not_salted(spark):
    assert matching.find_hot_orders(
        *make_order_data(spark, 39_000, "steady", 5 * DAY)
    ) == (None, None)


def test_two_sided_salting_is_sized_to_shuffle_partitions(spark):
    with scoped_settings(spark, {SHUFFLE_PARTITIONS: "100"}):
        [order_burst], [item_burst] = matching.find_hot_orders(
            *make_order_data(spark, 90_000, "hot", 600)
        )
    assert 80 <= order_burst.shares * item_burst.shares <= 100
    assert max(order_burst.shares, item_burst.shares) <= 12


def test_hot_keys_added_on_restart_apply_only_to_future_rows(spark, tmp_path):
    initial = matching.register_hot_orders(spark, str(tmp_path), ["old"], [])
    (tmp_path / "offsets").mkdir()
    order_bursts, [new_burst] = matching.register_hot_orders(
        spark, str(tmp_path), [], ["new"]
    )
    assert order_bursts == initial.in_feed == [Burst("old", 2)]
    assert new_burst.start > time.time() + matching.TOLERANCE.total_seconds()


def test_total_is_published_once_for_first_created_event(
    spark, tmp_path, out, settings
):
    def make_item(order_id, item_id, price, second):
        return record(
            0, {"order_id": order_id, "order_item_id": item_id, "price": price}, second
        )

    orders = Feed(spark, tmp_path / "in", ORDER_FEED.schema)
    items = Feed(spark, tmp_path / "items")

    def publish():
        broker = FolderBroker(spark, out)
        hot_orders = matching.HotOrders([Burst("a", 2)], [Burst("a", 3)])
        await_termination(
            totals.publish_totals(
                orders.stream(), items.stream(), broker, "t", settings, hot_orders
            )
        )
        return broker.topic("t").read()

    created = [("a", 0), ("a", 500), ("without lines", 0), ("waiting", HOUR)]
    orders.add(message(order_id, "created", second) for order_id, second in created)
    order_a_items = [
        ("1", "2.5", -600),
        ("1", "3", 5),
        ("2", "n/a", 600.0009),
        ("3", "9", 600.001),
    ]
    items.add(
        [
            *(make_item("a", *fields) for fields in order_a_items),
            make_item("waiting", 1, "4", HOUR),
        ]
    )
    assert collect_tuples(publish(), "msg_key") == [(b"a",)]

    drop_last_commit(settings)
    created = [
        ("without lines", 2 * HOUR),
        ("due", DAY - 1200.001),
        ("young", DAY - 1200),
    ]
    orders.add(
        message(order_id, "created", second)
        for order_id, second in [*created, (None, DAY)]
    )
    items.add(
        make_item(order_id, "1", "1", second)
        for order_id, second in [*created, (None, DAY)]
    )
    expected = [
        ("a", at(0), 2, 3),
        ("waiting", at(HOUR), 1, 4),
        ("due", at(DAY - 1200.001), 1, 1),
    ]
    assert collect_multiset(totals.decode_totals(publish())) == collect_multiset(
        expected
    )
