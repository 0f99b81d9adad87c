"""Windowed tip counts and hourly rankings of the top businesses by tip count."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from millrace.jobs.tips.records import TUMBLING, select_tips
from millrace.operators.joins import semi_join
from millrace.operators.ordering import top_per_key
from millrace.operators.windows import BOUNDS, Windows, count_per_window
from millrace.session import cached
from millrace.storage.keyed import KeyedTable, UpsertTable
from millrace.streaming import sinks
from millrace.streaming.batches import Batch, for_each_batch
from millrace.streaming.settings import StreamSettings

HOURLY = Windows(timedelta(hours=1), delay=timedelta(minutes=1))
RANKING_KEYS = ("window_start", "place")

_RANKING_COLUMNS = (*BOUNDS, "place", "business_id", "tip_count")


def per_window(
    records: DataFrame, windows: Windows = TUMBLING, time: str = "received_at"
) -> DataFrame:
    """Count records per window without parsing payloads.

    The sink determines when counts are emitted: ``to_keyed_table`` receives the counts updated by
    each batch, while ``to_parquet`` receives each count once, after the watermark passes its
    window.
    """
    return count_per_window(records, time, windows, "tip_count")


def replace_all_counts(
    records: DataFrame,
    table: KeyedTable,
    settings: StreamSettings,
    windows: Windows = TUMBLING,
) -> StreamingQuery:
    """Overwrite the table with all window counts after each batch.

    There is no watermark, so state is never evicted and no record is dropped as late.
    """
    return sinks.to_snapshot(
        per_window(records, replace(windows, delay=None)), table, settings
    )


def rank_businesses(
    records: DataFrame,
    ranking: UpsertTable,
    settings: StreamSettings,
    windows: Windows = HOURLY,
    places: int = 3,
) -> StreamingQuery:
    """Upsert the top N businesses per window into a table keyed by :data:`RANKING_KEYS`.

    Counts only increase, so the new top N can be computed from the stored top N and the top N of
    the counts updated by the batch. The full counts stay in streaming state, and the table scan
    skips windows older than the batch's earliest window.
    """
    tips = select_tips(records, "business_id", "received_at").dropna()
    counts = count_per_window(
        tips, "received_at", windows, "tip_count", ["business_id"]
    )

    def get_top_businesses(df: DataFrame) -> DataFrame:
        order_by = [desc("tip_count"), "business_id"]
        return top_per_key(df, ["window_start"], order_by, places).select(
            *_RANKING_COLUMNS
        )

    def update_ranking(batch: Batch) -> None:
        with cached(get_top_businesses(batch.rows)) as batch_top:
            [min_start_micros] = batch_top.agg(
                F.min(unix_micros("window_start"))
            ).first()
            is_recent = col("window_start") >= timestamp_micros(
                lit(min_start_micros).cast("bigint")
            )
            stored_top = semi_join(
                ranking.read().filter(is_recent), batch_top, ["window_start"]
            )
            candidates = batch_top.unionByName(stored_top).groupBy(
                *BOUNDS, "business_id"
            )
            latest_counts = candidates.agg(F.max("tip_count").alias("tip_count"))
            ranking.upsert(get_top_businesses(latest_counts), batch.tag)

    ranking.declare(get_top_businesses(counts).schema)
    return for_each_batch(counts, update_ranking, settings, "update")
