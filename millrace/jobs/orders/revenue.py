"""Revenue per seller and window, booked when an order is first approved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from millrace.jobs.orders.records import ORDER_TIME, TEN_MINUTES
from millrace.operators.joins import prefilter_for_join
from millrace.operators.windows import BOUNDS, Windows, tag_windows
from millrace.session import cached
from millrace.storage.keyed import KeyedTable
from millrace.streaming.batches import Batch, for_each_batch
from millrace.streaming.settings import StreamSettings

_MONEY = "decimal(24,2)"


def get_revenue_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the keyed table that accumulates totals per window and seller across batches."""
    merge_exprs = [
        F.sum("line_count").alias("line_count"),
        F.sum("revenue").cast(_MONEY).alias("revenue"),
    ]
    return KeyedTable(spark, folder, [*BOUNDS, "seller_id"], merge_exprs)


def book_revenue(
    orders: DataFrame,
    lines: DataFrame,
    table: KeyedTable,
    settings: StreamSettings,
    windows: Windows = TEN_MINUTES,
) -> StreamingQuery:
    """Add each newly approved order's distinct lines to the table from :func:`get_revenue_table`.

    A typical batch prefilters the catalog by its order IDs, so only matching lines are shuffled.
    """

    def build_revenue_rows(approvals: DataFrame, order_lines: DataFrame) -> DataFrame:
        approved_lines = approvals.join(order_lines, "order_id").distinct()
        amount = coalesce("price", lit(0)) + coalesce("freight_value", lit(0))
        return tag_windows(approved_lines, ORDER_TIME, windows).select(
            *BOUNDS,
            "seller_id",
            lit(1).cast("long").alias("line_count"),
            amount.cast(_MONEY).alias("revenue"),
        )

    def upsert_batch(batch: Batch) -> None:
        with cached(batch.rows) as approved:
            table.upsert(
                build_revenue_rows(
                    approved, prefilter_for_join(lines, approved.select("order_id"))
                ),
                batch.tag,
            )

    approvals = get_first_approvals(orders)
    table.declare(build_revenue_rows(approvals, lines).schema)
    return for_each_batch(approvals, upsert_batch, settings, "update")


def get_first_approvals(orders: DataFrame) -> DataFrame:
    """Emit each order once, with its earliest approval in the first batch that contains one.

    Requires update mode. This uses an aggregation because deduplication would keep an arbitrary
    approval from that batch. An order is new if all its approvals share the same batch timestamp.
    State is never evicted, because duplicate approvals can arrive days later.
    """
    is_approval = (col("order_status") == "approved") & col("order_id").isNotNull()
    approved = orders.filter(is_approval).withColumn("batch_time", current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    first_approvals = approved.groupBy("order_id").agg(
        F.min(ORDER_TIME).alias(ORDER_TIME), is_new.alias("is_new")
    )
    return first_approvals.filter("is_new").drop("is_new")
