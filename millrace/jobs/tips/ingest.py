"""Ingest tips into Parquet with date partitioning, batch metadata or data quality validation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    json_object_keys,
    lit,
    octet_length,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import day_stamp
from millrace.jobs.tips.records import TIP_SCHEMA, select_tips, tip_day, tip_rows
from millrace.session import cached
from millrace.sources.topics import POSITION
from millrace.storage.compaction import TARGET_FILE_BYTES, compact_partitions
from millrace.streaming import sinks
from millrace.streaming.batches import Batch, for_each_batch
from millrace.streaming.settings import StreamSettings

OK = "ok"


def ingest_by_day(
    records: DataFrame, folder: str, settings: StreamSettings
) -> StreamingQuery:
    """Append tips partitioned by UTC arrival date (``p_date=yyyyMMdd``)."""
    tips = tip_rows(records, "received_at")
    dated_tips = tips.withColumn("p_date", day_stamp("received_at")).drop("received_at")
    return sinks.to_folder(dated_tips, folder, settings, partition_by=["p_date"])


def compact_closed_days(
    spark: SparkSession,
    folder: str,
    today: date,
    backup: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> list[str]:
    """Compact the :func:`ingest_by_day` partitions before ``today``. Ingestion may keep running."""
    return compact_partitions(
        spark, folder, "p_date", f"{today:%Y%m%d}", backup, file_bytes
    )


def ingest_stamped(
    records: DataFrame, folder: str, settings: StreamSettings
) -> StreamingQuery:
    """Append tips with their ``batch_id`` and the batch timestamp as ``tip_receive_time``.

    Spark stores the batch timestamp in the checkpoint, so a retried batch gets the same value.
    """
    timestamped_tips = tip_rows(records).withColumn(
        "tip_receive_time", current_timestamp()
    )
    return sinks.to_folder(timestamped_tips, folder, settings, with_batch_id=True)


def ingest_validated(
    records: DataFrame, clean: str, quarantine: str, settings: StreamSettings
) -> StreamingQuery:
    """Append valid tips to ``clean`` and the raw bytes of invalid records to ``quarantine``."""
    tips = select_tips(
        records, *POSITION, *TIP_SCHEMA.names, "msg_key", "msg_value", "well_formed"
    )
    is_valid = col("verdict") == OK
    # Each batch is cached for both writes, so null out the raw payload of valid tips to save space.
    validated = tips.withColumn("verdict", _validation_status())
    validated = validated.withColumn("msg_value", when(~is_valid, col("msg_value")))

    def split_by_validity(df: DataFrame) -> dict[str, DataFrame]:
        return {
            clean: df.filter(is_valid).select(*POSITION, *TIP_SCHEMA.names),
            quarantine: df.filter(~is_valid).select(
                *POSITION, "msg_key", "msg_value", "verdict"
            ),
        }

    def write_batch(batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            for folder, df in split_by_validity(batch_df).items():
                batch.append(df, folder)

    output_schemas = {
        folder: df.schema for folder, df in split_by_validity(validated).items()
    }
    return for_each_batch(validated, write_batch, settings, folders=output_schemas)


def profile_field_usage(records: DataFrame) -> DataFrame:
    """Report each top-level payload field's record count, arrival range and ``declared`` flag.

    Parsing with a declared schema silently ignores new or misspelt fields. This exposes schema
    drift by showing which fields are being dropped and since when.
    """
    well_formed = select_tips(
        records, "msg_value", "received_at", "well_formed"
    ).filter("well_formed")
    field_names = array_distinct(json_object_keys(col("msg_value").cast("string")))
    return (
        well_formed.select(explode(field_names).alias("field_name"), "received_at")
        .groupBy(
            "field_name", col("field_name").isin(*TIP_SCHEMA.names).alias("declared")
        )
        .agg(
            count("*").alias("record_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def _validation_status() -> Column:
    def is_null_or_empty(col_name: str) -> Column:
        return coalesce(octet_length(col_name), lit(0)) == 0

    compliment_count = col("compliment_count")
    return (
        when(is_null_or_empty("msg_value"), "no_value")
        .when(~col("well_formed"), "malformed")
        .when(is_null_or_empty("user_id"), "no_user")
        .when(is_null_or_empty("business_id"), "no_business")
        .when(tip_day().isNull(), "bad_date")
        .when(compliment_count.isNull() | (compliment_count < 0), "bad_count")
        .otherwise(OK)
    )
