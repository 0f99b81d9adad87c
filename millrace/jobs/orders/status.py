"""Track the latest status of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from millrace.jobs.orders.records import ORDER_TIME
from millrace.storage.keyed import KeyedTable
from millrace.streaming import sinks
from millrace.streaming.settings import StreamSettings

# Order statuses in lifecycle order. Unknown statuses rank lowest.
LIFE_CYCLE = ("created", "approved", "shipped", "delivered", "canceled")


def get_status_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return a keyed table of the latest message per order, breaking ties by later lifecycle stage.

    The table's merge resolves conflicts, so the result does not depend on batch order.
    """
    stage = array_position(lit(list(LIFE_CYCLE)), col("order_status"))
    merge_exprs = [
        max_by("order_status", struct(ORDER_TIME, stage, "order_status")).alias(
            "order_status"
        ),
        F.max(ORDER_TIME).alias(ORDER_TIME),
    ]
    return KeyedTable(spark, folder, ["order_id"], merge_exprs)


def track_status(
    orders: DataFrame, table: KeyedTable, settings: StreamSettings
) -> StreamingQuery:
    """Upsert messages with an ID, status and timestamp into the :func:`get_status_table` table."""
    messages = orders.select("order_id", "order_status", ORDER_TIME).dropna()
    return sinks.to_keyed_table(messages, table, settings)
