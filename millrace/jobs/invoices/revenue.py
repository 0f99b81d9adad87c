"""Revenue per invoice day and country, updated incrementally as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from millrace.jobs.invoices.records import invoice_day, line_amount

REVENUE_KEYS = ("invoice_day", "country")


def aggregate_daily_revenue(lines: DataFrame) -> DataFrame:
    """Count and sum lines with a valid quantity and price per day and country, including returns.

    There is no watermark because shops send lines weeks late. The state holds one row per day and
    country, regardless of input volume.
    """
    amounts = lines.select(
        invoice_day().alias("invoice_day"), "country", line_amount().alias("due")
    )
    return (
        amounts.filter(col("due").isNotNull())
        .groupBy(*REVENUE_KEYS)
        .agg(count("*").alias("line_count"), F.sum("due").alias("revenue"))
    )
