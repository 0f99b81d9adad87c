"""Fan out each batch of tips to multiple output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.numbers import bucketize, random_score
from millrace.functions.times import utc_day
from millrace.jobs.tips.records import select_tips, tip_day
from millrace.sources.topics import POSITION
from millrace.streaming import sinks
from millrace.streaming.settings import StreamSettings

# Inclusive upper bound for each label: the score and the age in days, respectively.
SCORE_CATEGORIES = {"low": 50, "average": 75, "high": float("inf")}
RECENCY = {"recent": 2000, "old": float("inf")}


def split_by_score(
    records: DataFrame, folder: str, settings: StreamSettings, seed: int = 0
) -> StreamingQuery:
    """Assign each tip a random score and route it to the subfolder for its ``score_category``."""
    scored_tips = (
        select_tips(records, *POSITION, "user_id", "text", "compliment_count")
        .withColumn("score", random_score(*POSITION, seed=seed))
        .withColumn("score_category", bucketize(col("score"), SCORE_CATEGORIES))
    )
    return sinks.to_routes(
        scored_tips, "score_category", list(SCORE_CATEGORIES), folder, settings
    )


def split_by_recency(
    records: DataFrame, folder: str, settings: StreamSettings, seed: int = 0
) -> StreamingQuery:
    """Route tips to subfolders by ``recency`` at arrival, dropping those without a valid date."""
    age_days = datediff(utc_day("received_at"), tip_day())
    labelled_tips = select_tips(
        records, *POSITION, "text", "date", "received_at"
    ).select(
        *POSITION,
        "text",
        random_score(*POSITION, seed=seed).alias("score"),
        "date",
        bucketize(age_days, RECENCY).alias("recency"),
    )
    return sinks.to_routes(labelled_tips, "recency", list(RECENCY), folder, settings)
