"""Tip payload schema and per-record transformations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from millrace.functions.payloads import select_json
from millrace.functions.times import leading_day
from millrace.operators.windows import Windows, tag_windows
from millrace.sources.topics import POSITION

# Schema of a tip's JSON payload.
TIP_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("business_id", StringType()),
        StructField("text", StringType()),
        StructField("date", StringType()),
        StructField("compliment_count", IntegerType()),
    ]
)
# Payload fields written to the ingested table.
OUTPUT_FIELDS = ("user_id", "text", "date", "compliment_count")

# Window definitions for grouping tips, with their watermark delays.
TUMBLING = Windows(timedelta(minutes=2), delay=timedelta(minutes=1))
SLIDING = Windows(
    timedelta(minutes=1), slide=timedelta(seconds=30), delay=timedelta(minutes=2)
)


def select_tips(records: DataFrame, *columns: str) -> DataFrame:
    """Select topic columns and parsed tip fields, returning one row per record."""
    return select_json(records, "msg_value", TIP_SCHEMA, *columns)


def select_all_tip_fields(records: DataFrame) -> DataFrame:
    """Select each record's partition, offset and all tip fields."""
    return select_tips(records, *POSITION, *TIP_SCHEMA.names)


def tip_rows(records: DataFrame, *more: str) -> DataFrame:
    """Select the partition, offset and output fields, followed by the columns in ``more``."""
    return select_tips(records, *POSITION, *OUTPUT_FIELDS, *more)


def tip_day() -> Column:
    """Return the date the tip was written, or null if ``date`` cannot be parsed."""
    return leading_day(col("date"))


def with_arrival_time(records: DataFrame) -> DataFrame:
    """Return tips with the record's fetch time as ``tip_receive_time``."""
    return tip_rows(records, "received_at").withColumnRenamed(
        "received_at", "tip_receive_time"
    )


def with_windows(records: DataFrame, windows: Windows) -> DataFrame:
    """Return one row per tip for each window that contains its arrival time."""
    return tag_windows(with_arrival_time(records), "tip_receive_time", windows)
