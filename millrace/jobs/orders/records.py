"""Payload schema and parsing for the order line topic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from millrace.functions.payloads import select_json
from millrace.operators.windows import Windows, tag_windows
from millrace.sources.topics import POSITION

# The fields of an order line's JSON payload. All of them are strings.
ITEM_FIELDS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
)
ITEM_SCHEMA = StructType([StructField(name, StringType()) for name in ITEM_FIELDS])

ORDER_TIME = "order_receive_time"
ITEM_TIME = "order_items_receive_time"

TEN_MINUTES = Windows(timedelta(minutes=10), delay=timedelta(minutes=10))


def select_items(records: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the topic record's columns, arrival time and parsed payload."""
    renamed = records.withColumnRenamed("received_at", ITEM_TIME)
    return select_json(renamed, "msg_value", ITEM_SCHEMA, *columns)


def items_with_windows(records: DataFrame, windows: Windows = TEN_MINUTES) -> DataFrame:
    """Flatten each record into one row with its arrival time and window bounds."""
    items = select_items(records, *POSITION, *ITEM_FIELDS, ITEM_TIME)
    return tag_windows(items, ITEM_TIME, windows)
