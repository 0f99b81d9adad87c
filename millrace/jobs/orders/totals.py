"""Publish the total of each new order once its join window for line items has closed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_trunc,
    from_json,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.functions.numbers import money
from millrace.functions.payloads import to_json_message
from millrace.jobs.orders.matching import NO_HOT_ORDERS, TOLERANCE, HotOrders
from millrace.jobs.orders.records import (
    ITEM_TIME,
    ORDER_TIME,
    TEN_MINUTES,
    select_items,
)
from millrace.operators.joins import prefilter_for_join
from millrace.operators.stream_joins import JoinSide, aggregate_within
from millrace.session import cached
from millrace.sources.topics import Broker
from millrace.storage.folders import read_folder
from millrace.streaming.batches import Batch, for_each_batch
from millrace.streaming.settings import StreamSettings
from millrace.streaming.sinks import as_messages

_MONEY = "decimal(24,2)"
TOTAL_SCHEMA = (
    f"order_id string, created_at timestamp, line_count bigint, order_total {_MONEY}"
)


def publish_totals(
    orders: DataFrame,
    item_records: DataFrame,
    broker: Broker,
    topic: str,
    settings: StreamSettings,
    hot: HotOrders = NO_HOT_ORDERS,
    tolerance: timedelta = TOLERANCE,
    also_print: bool = False,
) -> StreamingQuery:
    """Publish each order's total as one JSON message, keyed by order ID.

    Only orders with line items within ``tolerance`` of their first "created" event are published.
    Duplicate line items count once, at their highest valid price. Pending orders and line items
    are held in streaming state until the watermark evicts them. A "created" event can be resent
    days later, so the IDs of all finalized orders are stored in a table under the checkpoint.
    """
    settled_path = f"{settings.checkpoint}/settled_orders"

    def publish_batch(batch: Batch) -> None:
        with cached(_compute_earliest_totals(batch.rows)) as batch_totals:
            settled_orders = read_folder(
                batch_totals.sparkSession, settled_path
            ).filter(col("batch_id") < batch.id)
            new_orders = batch_totals.join(
                prefilter_for_join(settled_orders, batch_totals.select("order_id")),
                "order_id",
                "left_anti",
            )
            totals = new_orders.filter(col("line_count") > 0)
            messages = totals.select("order_id", to_json_message("*")).toDF(
                "key", "value"
            )
            broker.send(as_messages(messages, topic), batch.tag)
            if also_print:
                totals.show(truncate=False)
            batch_id = lit(batch.id).cast("bigint").alias("batch_id")
            batch.append(new_orders.select("order_id", batch_id), settled_path)

    line_items = _join_lines_to_created_orders(orders, item_records, hot, tolerance)
    output_schemas = {
        settled_path: StructType.fromDDL("order_id string, batch_id bigint")
    }
    return for_each_batch(line_items, publish_batch, settings, folders=output_schemas)


def decode_totals(records: DataFrame) -> DataFrame:
    """Parse the messages written by :func:`publish_totals` into columns."""
    fields = from_json(col("msg_value").cast("string"), TOTAL_SCHEMA)
    return records.select(fields.alias("fields")).select("fields.*")


def _join_lines_to_created_orders(
    orders: DataFrame, item_records: DataFrame, hot: HotOrders, tolerance: timedelta
) -> DataFrame:
    """Join "created" events to line items within the tolerance, keeping each item's max price."""
    created_at = date_trunc("millisecond", ORDER_TIME).alias("created_at")
    items = select_items(
        item_records, "order_id", "order_item_id", "price", ITEM_TIME
    ).select(
        when(isnotnull("order_item_id"), col("order_id")).alias("order_id"),
        "order_item_id",
        money(col("price"), signed=False).alias("price"),
        date_trunc("millisecond", ITEM_TIME).alias(ITEM_TIME),
    )
    return aggregate_within(
        JoinSide(
            orders.select("order_id", "order_status", created_at),
            "created_at",
            hot.in_feed,
        ),
        JoinSide(items, ITEM_TIME, hot.in_items),
        "order_id",
        tolerance,
        TEN_MINUTES.delay,
        (col("order_status") == "created") & isnotnull("order_id"),
        ["order_item_id"],
        F.max("price").alias("price"),
    )


def _compute_earliest_totals(line_items: DataFrame) -> DataFrame:
    """Return the line count and total for each order's earliest "created" event in a batch."""
    totals = line_items.groupBy("order_id", "created_at").agg(
        count("order_item_id").alias("line_count"),
        coalesce(F.sum("price"), lit(0)).cast(_MONEY).alias("order_total"),
    )
    earliest_total = F.min(struct("created_at", "line_count", "order_total")).alias(
        "first"
    )
    return totals.groupBy("order_id").agg(earliest_total).select("order_id", "first.*")
