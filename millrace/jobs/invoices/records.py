"""Invoice line schema (eight string fields), readers and row-level transformations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, dayofweek, length, when

from millrace.functions.numbers import money, whole_number
from millrace.functions.times import leading_day, utc_time
from millrace.sources.files import read_csv, read_csv_stream

# The header row of every landing file, and the corresponding column names.
HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
FIELDS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)
LINE_SCHEMA = ", ".join(f"{name} string" for name in FIELDS)

# Descriptions of up to this many characters count as short.
MAX_SHORT_DESCRIPTION_LENGTH = 10


def read_landing_files(
    spark: SparkSession, folder: str, separator: str = ","
) -> DataFrame:
    """Read invoice lines from all CSV files in a landing folder."""
    return read_csv(spark, folder, LINE_SCHEMA, separator)


def stream_landing_files(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    separator: str = ",",
) -> DataFrame:
    """Stream invoice lines from existing and newly arriving CSV files in a landing folder."""
    return read_csv_stream(spark, folder, LINE_SCHEMA, files_per_batch, separator)


def filter_long_descriptions(
    lines: DataFrame, longer_than: int = MAX_SHORT_DESCRIPTION_LENGTH
) -> DataFrame:
    """Keep lines with a long description, adding its length and the day of week (1 is Sunday)."""
    return lines.withColumns(
        {
            "description_length": length("description"),
            "invoice_day_of_week": dayofweek(invoice_day()),
        }
    ).filter(col("description_length") > longer_than)


def invoice_day() -> Column:
    """Return the invoice date, or null if ``invoice_date`` does not start with an ISO date."""
    return leading_day(col("invoice_date"))


def line_amount(signed: bool = True) -> Column:
    """Return quantity times unit price as an exact decimal, or null if either fails to parse."""
    quantity = whole_number(col("quantity"), signed).cast("decimal(9,0)")
    return quantity * money(col("unit_price"), signed)


def cast_fields(lines: DataFrame) -> DataFrame:
    """Cast quantity, date and price independently. Values that fail to parse become null."""
    return lines.withColumns(_typed_fields()).withColumnRenamed(
        "invoice_date", "invoice_time"
    )


def problem() -> Column:
    """Return the first validation error for a raw invoice line, or null if it is valid."""
    fields = _typed_fields()
    return (
        when(col("invoice_no").isNull(), "no_invoice_no")
        .when(col("stock_code").isNull(), "no_stock_code")
        .when(fields["quantity"].isNull(), "bad_quantity")
        .when(fields["invoice_date"].isNull(), "bad_date")
        .when(fields["unit_price"].isNull(), "bad_price")
    )


def _typed_fields() -> dict[str, Column]:
    return {
        "quantity": whole_number(col("quantity")),
        "invoice_date": utc_time(col("invoice_date")),
        "unit_price": money(col("unit_price")),
    }
