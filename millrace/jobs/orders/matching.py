"""Join orders to their lines. Join keys are compared exactly, and null keys never match."""

from __future__ import annotations

import hashlib
import json
import math
import time
from collections.abc import Sequence
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, least, lit, when

from millrace.jobs.orders.records import (
    ITEM_TIME,
    ORDER_TIME,
    TEN_MINUTES,
    select_items,
)
from millrace.operators.skew import Burst, find_bursts, probe
from millrace.operators.stream_joins import (
    JoinSide,
    join_in_window,
    join_within,
    anti_join_within,
)
from millrace.operators.windows import BOUNDS, Windows
from millrace.session import get_parallelism
from millrace.storage.filesystem import FileSystem

TOLERANCE = timedelta(minutes=10)

_LINE_KEYS = ("order_id", "order_item_id")


class HotOrders(NamedTuple):
    """Hot-key bursts in the status and order line streams, which joins salt across tasks."""

    in_feed: Sequence[Burst] | None = None
    in_items: Sequence[Burst] | None = None


NO_HOT_ORDERS = HotOrders()


def find_hot_orders(order_history: DataFrame, item_history: DataFrame) -> HotOrders:
    """Find ten-minute windows in historical data where an order has too many rows for one task."""
    feed_bursts, item_bursts = find_bursts(
        probe(order_history).select("order_id", ORDER_TIME),
        select_items(probe(item_history), "order_id", ITEM_TIME),
        TEN_MINUTES.length,
    )
    return HotOrders(feed_bursts or None, item_bursts or None)


def register_hot_orders(
    spark: SparkSession,
    checkpoint: str,
    feed_order_ids: Sequence[str],
    item_order_ids: Sequence[str],
) -> HotOrders:
    """Persist hot orders for a live join to salt, and return all those registered across runs.

    On each side, the salt bucket count is the square root of the cluster's parallelism. An order
    added on restart may already have unsalted rows in the join state, so its salting starts only
    once those rows can no longer match.
    """
    fs = FileSystem(spark)
    salt_buckets = math.ceil(math.sqrt(get_parallelism(spark)))
    burst_kwargs = {}
    if fs.exists(f"{checkpoint}/offsets"):
        burst_kwargs["start"] = math.ceil(time.time() + 2 * TOLERANCE.total_seconds())

    def register_bursts(side: str, order_ids: Sequence[str]) -> list[Burst]:
        folder = f"{checkpoint}/hot_{side}"
        for order_id in order_ids:
            path = f"{folder}/{hashlib.sha256(order_id.encode()).hexdigest()}"
            fs.remember(
                path, partial(json.dumps, Burst(order_id, salt_buckets, **burst_kwargs))
            )
        serialized_bursts = (
            fs.read_text(f"{folder}/{name}") for name in fs.names(folder)
        )
        return [Burst(*json.loads(text)) for text in serialized_bursts]

    return HotOrders(
        register_bursts("in_feed", feed_order_ids),
        register_bursts("in_items", item_order_ids),
    )


def with_catalog_lines(orders: DataFrame, table: str) -> DataFrame:
    """Join each status message to its order's lines in the catalog table.

    The stream-static join is stateless, so Spark replans it for each micro-batch: it broadcasts
    whichever side is small, and otherwise splits the skewed partitions of a very large order.
    """
    lines = orders.sparkSession.table(table).select(*_LINE_KEYS, "product_id")
    return orders.join(lines, "order_id")


def in_same_window(
    orders: DataFrame,
    item_records: DataFrame,
    how: str = "inner",
    windows: Windows = TEN_MINUTES,
    hot: HotOrders = NO_HOT_ORDERS,
) -> DataFrame:
    """Join status messages to lines of the same order that arrive in the same window."""
    joined = join_in_window(
        *_build_join_sides(orders, item_records, hot), "order_id", windows, how
    )
    return joined.select(*_LINE_KEYS, "product_id", *BOUNDS)


def close_in_time(
    orders: DataFrame,
    item_records: DataFrame,
    tolerance: timedelta = TOLERANCE,
    hot: HotOrders = NO_HOT_ORDERS,
) -> DataFrame:
    """Interval-join status messages to lines of the same order that arrive within ``tolerance``."""
    joined = join_within(
        *_build_join_sides(orders, item_records, hot), "order_id", tolerance, tolerance
    )
    return joined.select(
        "order_id", ORDER_TIME, "order_item_id", "product_id", ITEM_TIME
    )


def created_without_lines(
    orders: DataFrame,
    item_records: DataFrame,
    tolerance: timedelta = TOLERANCE,
    hot: HotOrders = NO_HOT_ORDERS,
) -> DataFrame:
    """Return new orders with no line within ``tolerance``, emitted after twice that interval."""
    unmatched = anti_join_within(
        JoinSide(
            orders.select("order_id", "order_status", ORDER_TIME),
            ORDER_TIME,
            hot.in_feed,
        ),
        JoinSide(select_items(item_records, "order_id", ITEM_TIME), ITEM_TIME),
        "order_id",
        tolerance,
        grace=tolerance,
        expects_partner=(col("order_status") == "created")
        & col("order_id").isNotNull(),
    )
    return unmatched.drop("order_status")


def reconcile(item_records: DataFrame, catalog_lines: DataFrame) -> DataFrame:
    """Return order lines that exist in only one source or whose products differ between sources.

    Both sources are counted in a single aggregation, so duplicate lines cannot cause join fan-out.
    """
    columns = (*_LINE_KEYS, "product_id")
    log_lines = select_items(item_records, *columns).withColumn("logged", lit(True))
    table_lines = catalog_lines.select(*columns).withColumn("logged", lit(False))
    per_product = (
        log_lines.union(table_lines)
        .dropna(subset=list(_LINE_KEYS))
        .groupBy(*columns)
        .agg(
            count_if("logged").alias("in_log"),
            count_if(~col("logged")).alias("in_table"),
        )
    )
    is_unmatched_product = col("product_id").isNotNull() & (
        least("in_log", "in_table") == 0
    )
    per_line = per_product.groupBy(*_LINE_KEYS).agg(
        F.sum("in_log").alias("log_rows"),
        F.sum("in_table").alias("table_rows"),
        bool_or(is_unmatched_product).alias("differs"),
    )
    mismatch_type = (
        when(col("table_rows") == 0, "only_log")
        .when(col("log_rows") == 0, "only_table")
        .when(col("differs"), "product_differs")
    )
    return (
        per_line.withColumn("finding", mismatch_type)
        .dropna(subset="finding")
        .drop("differs")
    )


def _build_join_sides(
    orders: DataFrame, item_records: DataFrame, hot: HotOrders
) -> tuple[JoinSide, JoinSide]:
    return (
        JoinSide(orders.select("order_id", ORDER_TIME), ORDER_TIME, hot.in_feed),
        JoinSide(
            select_items(item_records, *_LINE_KEYS, "product_id", ITEM_TIME),
            ITEM_TIME,
            hot.in_items,
        ),
    )
