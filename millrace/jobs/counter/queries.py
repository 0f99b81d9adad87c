"""Counter job that runs on the recorded ticks in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.counter.ticks import label_even_ticks
from millrace.sources.tables import RATE_TICKS
from millrace.streaming.replay import Replay


def even_jubilee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stream and return the even ticks, with multiples of ten labelled."""
    return Replay(spark, data_dir, RATE_TICKS).appended(label_even_ticks)
