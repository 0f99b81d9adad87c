"""Publish tips to downstream topics and decode the published messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.functions.numbers import random_score
from millrace.functions.payloads import (
    parse_csv_message,
    to_csv_message,
    to_json_message,
    select_json,
)
from millrace.jobs.tips.records import OUTPUT_FIELDS, TUMBLING, select_tips, tip_rows
from millrace.operators.dedup import deduplicate_per_window
from millrace.operators.skew import SALT_BUCKETS
from millrace.operators.windows import BOUNDS
from millrace.sources.topics import POSITION, Broker
from millrace.storage.keyed import KeyedTable
from millrace.streaming import sinks
from millrace.streaming.settings import StreamSettings

PRAISED_TOPIC = "tips_praised"
OTHER_TOPIC = "tips_other"

# Schema of a published tip. The field order applies to both CSV and JSON.
MESSAGE_SCHEMA = (
    "user_id string, text string, date string, compliment_count int, "
    "offset bigint, random_number double"
)
ACTIVE_USER_SCHEMA = "window_start timestamp, window_end timestamp, user_id string"


def publish_csv(
    records: DataFrame,
    broker: Broker,
    topic: str,
    settings: StreamSettings,
    seed: int = 0,
) -> StreamingQuery:
    """Publish each record as an unkeyed CSV message."""
    messages = _select_message_fields(records, seed).select(
        to_csv_message("*").alias("value")
    )
    return sinks.to_topic(messages, broker, settings, topic)


def publish_json(
    records: DataFrame,
    broker: Broker,
    topic: str,
    settings: StreamSettings,
    seed: int = 0,
) -> StreamingQuery:
    """Publish each record as an unkeyed JSON message."""
    messages = _select_message_fields(records, seed).select(
        to_json_message("*").alias("value")
    )
    return sinks.to_topic(messages, broker, settings, topic)


def decode_csv(published: DataFrame) -> DataFrame:
    """Decode messages from :func:`publish_csv` into their raw text and parsed fields."""
    fields = parse_csv_message(col("out_value"), MESSAGE_SCHEMA)
    decoded = _decode_key_value(published).select("*", inline(array(fields)))
    return decoded.withColumnRenamed("offset", "msg_offset")


def decode_json(published: DataFrame) -> DataFrame:
    """Decode messages from :func:`publish_json` into their raw text and parsed fields."""
    messages = _decode_key_value(published)
    schema = StructType.fromDDL(MESSAGE_SCHEMA)
    decoded = select_json(
        messages, "out_value", schema, *messages.columns, *schema.names
    )
    return decoded.withColumnRenamed("offset", "msg_offset")


def route_by_praise(
    records: DataFrame, broker: Broker, unsent: str, settings: StreamSettings
) -> StreamingQuery:
    """Route each record, unchanged, to a topic based on whether it has any compliments.

    Records with a null value cannot be published and go to the dead-letter folder ``unsent``.
    """
    topic = when(col("compliment_count") > 0, PRAISED_TOPIC).otherwise(OTHER_TOPIC)
    messages = select_tips(
        records, *POSITION, "msg_key", "msg_value", "compliment_count"
    ).select(
        *POSITION,
        topic.alias("topic"),
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
    )
    return sinks.to_topic(messages, broker, settings, unsent=unsent)


def publish_active_users(
    records: DataFrame,
    broker: Broker,
    topic: str,
    settings: StreamSettings,
    spread: int = SALT_BUCKETS,
) -> StreamingQuery:
    """Publish one JSON message for each user and window in which they wrote a tip."""
    tips = select_tips(records, *POSITION, "user_id", "received_at").dropna(
        subset="user_id"
    )
    users = deduplicate_per_window(
        tips, ["user_id"], "received_at", TUMBLING, POSITION, spread
    )
    messages = users.select(
        col("user_id").alias("key"), to_json_message(*BOUNDS, "user_id").alias("value")
    )
    return sinks.to_topic(messages, broker, settings, topic)


def get_user_count_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of user counts per window, which sums each batch's counts on upsert."""
    return KeyedTable(
        spark, folder, BOUNDS, merge=[F.sum("user_count").alias("user_count")]
    )


def count_active_users(
    published: DataFrame, table: KeyedTable, settings: StreamSettings
) -> StreamingQuery:
    """Count :func:`publish_active_users` messages into the table from :func:`get_user_count_table`.

    Topics do not guarantee ordering across partitions. Because the table aggregates on upsert,
    this stream is stateless, needs no watermark and never drops late messages.
    """
    windows = select_json(
        published, "msg_value", StructType.fromDDL(ACTIVE_USER_SCHEMA), *BOUNDS
    )
    increments = windows.dropna().withColumn("user_count", lit(1).cast("long"))
    return sinks.to_keyed_table(increments, table, settings)


def _select_message_fields(records: DataFrame, seed: int) -> DataFrame:
    return tip_rows(records).select(
        *OUTPUT_FIELDS,
        col("msg_offset").alias("offset"),
        random_score(*POSITION, seed=seed).alias("random_number"),
    )


def _decode_key_value(published: DataFrame) -> DataFrame:
    return published.select(
        col("msg_key").cast("string").alias("out_key"),
        col("msg_value").cast("string").alias("out_value"),
    )
