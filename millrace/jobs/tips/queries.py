"""Entry points that run the tip jobs against the recorded topic in a data directory."""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from millrace.jobs.tips import (
    authors,
    counts,
    dedup,
    fanout,
    ingest,
    lateness,
    network,
    praise,
    profiles,
    publish,
    records,
    sketches,
)
from millrace.jobs.tips.live import LiveTipsTable
from millrace.jobs.tips.records import SLIDING, TUMBLING
from millrace.operators.windows import BOUNDS
from millrace.session import splitting_skewed_joins
from millrace.sources.tables import TIP_LOG, USERS
from millrace.sources.topics import POSITION, FolderBroker
from millrace.storage.catalog import unique_table_name
from millrace.storage.folders import read_folder, save
from millrace.storage.keyed import KeyedTable
from millrace.storage.workspace import create_workspace, scratch_workspace
from millrace.streaming import sinks
from millrace.streaming.progress import create_metrics_df
from millrace.streaming.replay import Replay, StateGrowth

START_OFFSETS = '{"tips": {"0": 10}}'
RELAY_TOPIC = "active_users"
TODAY = date(2024, 3, 3)
COMPACTED_AT = datetime(2024, 3, 1, 12, tzinfo=UTC)
CUTOVER_TIME = datetime(2024, 3, 1, tzinfo=UTC)
TRAINED_AT = datetime(2024, 3, 2, tzinfo=UTC)

GROWTH_SCHEMA = "delivery_day date, table_rows bigint, one_compliment_tips bigint"


# Ingestion


def parse_from_offset(
    spark: SparkSession, data_dir: str, start: str = START_OFFSETS
) -> DataFrame:
    """Parse all tip fields, starting from the given offsets."""
    replay = Replay(spark, data_dir, TIP_LOG)
    stream = TIP_LOG.topic(spark, data_dir).stream(
        start, checkpoint=replay.settings().checkpoint
    )
    replay.catch_up(
        sinks.to_parquet, records.select_all_tip_fields(stream), replay.output("tips")
    )
    return read_folder(spark, replay.output("tips"))


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each tip to Parquet exactly once across a stream restart and return the output."""
    return Replay(spark, data_dir, TIP_LOG).restarted().appended(records.tip_rows)


def daily_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest tips partitioned by arrival date and return the output."""
    replay = Replay(spark, data_dir, TIP_LOG).restarted()
    replay.run(ingest.ingest_by_day, replay.output("tips"))
    return read_folder(spark, replay.output("tips"))


def compact_closed_days(
    spark: SparkSession, data_dir: str, compacted_at: datetime = COMPACTED_AT
) -> DataFrame:
    """Ingest tips into daily partitions, compacting the closed partitions mid-stream."""
    replay = Replay(spark, data_dir, TIP_LOG).restarted(at=compacted_at)
    output_dir = replay.output("tips")
    today = compacted_at.astimezone(UTC).date()
    [initial_stream], [full_stream] = replay.runs()
    replay.catch_up(ingest.ingest_by_day, initial_stream, output_dir)
    ingest.compact_closed_days(spark, output_dir, today, replay.output("backup"))
    replay.catch_up(ingest.ingest_by_day, full_stream, output_dir)
    return read_folder(spark, output_dir)


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of every record in the clean and quarantine tables."""
    replay = Replay(spark, data_dir, TIP_LOG)
    clean_dir = replay.output("clean")
    quarantine_dir = replay.output("quarantine")
    replay.run(ingest.ingest_validated, clean_dir, quarantine_dir)
    valid_df = read_folder(spark, clean_dir).select(
        *POSITION, lit(ingest.OK).alias("verdict")
    )
    return valid_df.unionByName(
        read_folder(spark, quarantine_dir).select(*POSITION, "verdict")
    )


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed payload fields and whether each is declared in the schema."""
    return ingest.profile_field_usage(TIP_LOG.read(spark, data_dir))


def stamp_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tip with the ID and processing time of its micro-batch."""
    replay = Replay(spark, data_dir, TIP_LOG).restarted()
    replay.run(ingest.ingest_stamped, replay.output("tips"))
    columns = (*POSITION, *records.OUTPUT_FIELDS, "batch_id", "tip_receive_time")
    return read_folder(spark, replay.output("tips")).select(*columns)


def score_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route tips to low, average and high outputs by a random score and return their union."""
    replay = Replay(spark, data_dir, TIP_LOG)
    replay.run(fanout.split_by_score, replay.output("tips"))
    return read_folder(spark, replay.output("tips"))


def recency_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route tips with a valid date to recent and old outputs and return their union."""
    replay = Replay(spark, data_dir, TIP_LOG).restarted()
    replay.run(fanout.split_by_recency, replay.output("tips"))
    return read_folder(spark, replay.output("tips"))


# Live table


def live_distinct_compliments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct compliment counts in the live table."""
    table = _create_live_table(spark)
    Replay(spark, data_dir, TIP_LOG).run(table.fill)
    return table.compliment_counts()


def live_age(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the age of each tip in the live table."""
    table = _create_live_table(spark)
    Replay(spark, data_dir, TIP_LOG).run(table.fill)
    return table.ages(today)


def live_one_compliment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the live table's total and one-compliment counts after each day as the stream runs."""
    table = _create_live_table(spark)
    daily_counts = []

    def record_daily_counts(day: date, query: StreamingQuery) -> None:
        daily_counts.append({"delivery_day": day, **table.tally().first().asDict()})

    replay = Replay(spark, data_dir, TIP_LOG)
    replay.run_day_by_day(
        table.fill, columns=[*POSITION, "msg_value"], after_day=record_daily_counts
    )
    return create_metrics_df(spark, daily_counts, GROWTH_SCHEMA)


def _create_live_table(spark: SparkSession) -> LiveTipsTable:
    return LiveTipsTable(
        spark, unique_table_name("live_tips"), f"{create_workspace(spark)}/live_tips"
    )


# Publishing


def publish_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tips as CSV and return the output topic's messages with their decoded fields."""
    broker = _create_broker(spark)
    Replay(spark, data_dir, TIP_LOG).restarted().run(
        publish.publish_csv, broker, "tips_csv"
    )
    return publish.decode_csv(broker.topic("tips_csv").read())


def publish_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tips as JSON and return the output topic's messages with their decoded fields."""
    broker = _create_broker(spark)
    Replay(spark, data_dir, TIP_LOG).restarted().run(
        publish.publish_json, broker, "tips_json"
    )
    return publish.decode_json(broker.topic("tips_json").read())


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route tips with and without compliments to separate topics and return all messages."""
    broker = _create_broker(spark)
    replay = Replay(spark, data_dir, TIP_LOG).restarted()
    replay.run(publish.route_by_praise, broker, replay.output("unsent"))
    praised_topic = broker.topic(publish.PRAISED_TOPIC)
    other_topic = broker.topic(publish.OTHER_TOPIC)
    return (
        praised_topic.read()
        .union(other_topic.read())
        .select("topic", "msg_key", "msg_value")
    )


def relay_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per window with two streams chained through an intermediate topic."""
    broker = _create_broker(spark)
    replay = Replay(spark, data_dir, TIP_LOG, state=StateGrowth.PER_KEY)
    table = publish.get_user_count_table(spark, replay.output("user_counts"))
    publish_settings = replay.settings("publish_users")
    count_settings = replay.settings("count_users")
    salt_buckets = dedup.estimate_user_salt_buckets(TIP_LOG.read(spark, data_dir))
    replay.run(
        publish.publish_active_users,
        broker,
        RELAY_TOPIC,
        settings=publish_settings,
        spread=salt_buckets,
    )
    relay_stream = broker.topic(RELAY_TOPIC).stream()
    replay.catch_up(
        publish.count_active_users, relay_stream, table, settings=count_settings
    )
    return table.read()


def _create_broker(spark: SparkSession) -> FolderBroker:
    return FolderBroker(spark, f"{create_workspace(spark)}/topics")


# Deduplication


def drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tips, keeping the partition and offset of an arbitrary occurrence."""
    replay = Replay(spark, data_dir, TIP_LOG, state=StateGrowth.PER_KEY).restarted()
    salt_buckets = dedup.estimate_resend_salt_buckets(TIP_LOG.read(spark, data_dir))
    return replay.appended(dedup.without_resends, salt_buckets)


def drop_recent_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate tips that arrive at most one hour after the previous occurrence."""
    replay = Replay(spark, data_dir, TIP_LOG, state=StateGrowth.PER_KEY).restarted()
    output_dir = replay.output("tips")
    replay.run(dedup.store_without_recent_resends, output_dir)
    return dedup.read_deduplicated_tips(spark, output_dir, replay.settings().checkpoint)


def dedup_per_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tips by user and arrival time."""
    replay = Replay(spark, data_dir, TIP_LOG, state=StateGrowth.PER_KEY).restarted()
    salt_buckets = dedup.estimate_user_salt_buckets(TIP_LOG.read(spark, data_dir))
    return replay.appended(dedup.one_per_arrival, salt_buckets)


def dedup_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tips by user within each two-minute tumbling window."""
    replay = Replay(spark, data_dir, TIP_LOG, state=StateGrowth.PER_KEY).restarted()
    salt_buckets = dedup.estimate_user_salt_buckets(TIP_LOG.read(spark, data_dir))
    return replay.appended(dedup.one_per_window, TUMBLING, salt_buckets)


def dedup_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tips by user within each one-minute sliding window."""
    replay = Replay(spark, data_dir, TIP_LOG, state=StateGrowth.PER_KEY).restarted()
    salt_buckets = dedup.estimate_user_salt_buckets(TIP_LOG.read(spark, data_dir))
    return replay.appended(dedup.one_per_window, SLIDING, salt_buckets)


# Windows


def tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tip to a two-minute tumbling window by arrival time."""
    return Replay(spark, data_dir, TIP_LOG).appended(records.with_windows, TUMBLING)


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tip to both sliding windows that contain its arrival time."""
    return Replay(spark, data_dir, TIP_LOG).appended(records.with_windows, SLIDING)


def window_counts_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tips per two-minute window in update mode, upserting each batch's changed counts."""
    replay = Replay(spark, data_dir, TIP_LOG, state=StateGrowth.PER_WINDOW).restarted()
    return replay.upserted(counts.per_window, TUMBLING, keys=BOUNDS)


def window_counts_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tips per two-minute window in complete mode, overwriting the table each batch."""
    replay = Replay(spark, data_dir, TIP_LOG, state=StateGrowth.PER_WINDOW).restarted()
    table = KeyedTable(spark, replay.output("counts"), BOUNDS)
    replay.run(counts.replace_all_counts, table)
    return table.read()


def window_counts_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tips per two-minute window, appending only windows closed by the watermark."""
    replay = Replay(spark, data_dir, TIP_LOG, state=StateGrowth.PER_WINDOW).restarted()
    return replay.appended(counts.per_window, TUMBLING)


def sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tips per one-minute sliding window."""
    replay = Replay(spark, data_dir, TIP_LOG, state=StateGrowth.PER_WINDOW).restarted()
    return replay.upserted(counts.per_window, SLIDING, keys=BOUNDS)


def window_top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three businesses by tip count for each hour."""
    replay = Replay(spark, data_dir, TIP_LOG, state=StateGrowth.PER_KEY)
    ranking = KeyedTable(spark, replay.output("ranking"), counts.RANKING_KEYS)
    replay.run(counts.rank_businesses, ranking)
    return ranking.read()


# Late data


def event_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tips per closed event-time window, dropping those that arrive after it closes."""
    replay = Replay(spark, data_dir, TIP_LOG, state=StateGrowth.PER_WINDOW)
    count_job = partial(lateness.count_in_time, folder=replay.output("windows"))
    replay.run_day_by_day(count_job, columns=["sent_at"])
    return read_folder(spark, replay.output("windows"))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late records dropped by :func:`event_time_counts` and the watermark on arrival."""
    replay = Replay(spark, data_dir, TIP_LOG)
    replay.run_day_by_day(partial(lateness.capture_late, folder=replay.output("late")))
    late_df = read_folder(spark, replay.output("late"))
    return late_df.select(*POSITION, "sent_at", *BOUNDS, "watermark")


def late_corrected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed-window counts of :func:`event_time_counts` with late records merged in."""
    replay = Replay(spark, data_dir, TIP_LOG, state=StateGrowth.PER_WINDOW)
    windows_dir = replay.output("windows")
    late_dir = replay.output("late")
    count_job = partial(lateness.count_in_time, folder=windows_dir)
    replay.run_day_by_day(
        count_job, partial(lateness.capture_late, folder=late_dir), columns=["sent_at"]
    )
    return lateness.merge_late_counts(
        read_folder(spark, windows_dir), read_folder(spark, late_dir)
    )


def watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that would be late under each candidate watermark delay."""
    with scratch_workspace(spark) as scratch_dir, splitting_skewed_joins(spark):
        losses = lateness.compute_watermark_loss(
            TIP_LOG.read(spark, data_dir), scratch_dir
        )
        return save(losses, f"{create_workspace(spark)}/losses")


# Users and businesses


def enrich_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each tip with its author's attributes from the user table."""
    replay = Replay(spark, data_dir, TIP_LOG)
    replay.run(
        authors.add_authors, lambda: USERS.read(spark, data_dir), replay.output("tips")
    )
    return read_folder(spark, replay.output("tips"))


def user_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's running totals into a keyed table and return its contents."""
    replay = Replay(spark, data_dir, TIP_LOG, state=StateGrowth.PER_KEY).restarted()
    return replay.upserted(authors.totals_per_user, keys=["user_id"])


def backfill_handover(
    spark: SparkSession, data_dir: str, handed_over_at: datetime = CUTOVER_TIME
) -> DataFrame:
    """Backfill the keyed table of business profiles, then cut over to streaming updates."""
    replay = Replay(spark, data_dir, TIP_LOG)
    topic = TIP_LOG.topic(spark, data_dir)
    table = profiles.BusinessProfiles(spark, replay.output("profiles"))
    replay.catch_up(table.follow, topic, handed_over_at)
    return table.read()


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize tips by user and return both open and closed sessions."""
    replay = Replay(spark, data_dir, TIP_LOG, state=StateGrowth.PER_KEY).restarted()
    replay.run(authors.track_sessions, replay.output("sessions"))
    return authors.read_sessions(
        spark, replay.output("sessions"), replay.settings().checkpoint
    )


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per day and overall from stored daily sketches."""
    replay = Replay(spark, data_dir, TIP_LOG, state=StateGrowth.PER_WINDOW)
    return sketches.estimate_distinct_users(
        replay.upserted(sketches.daily_user_sketches, keys=["day"])
    )


def heavy_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter businesses with their approximate tip counts."""
    replay = Replay(spark, data_dir, TIP_LOG, state=StateGrowth.PER_WINDOW)
    table = KeyedTable(spark, replay.output("businesses"), ["business_id"])
    replay.run(sketches.track_heavy_businesses, table)
    return table.read()


def user_business_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the user-business tip graph."""
    return network.write_connected_components(
        TIP_LOG.read(spark, data_dir), f"{create_workspace(spark)}/groups"
    )


def business_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank of each business in the user-business tip graph."""
    output_dir = f"{create_workspace(spark)}/ranks"
    return network.write_business_ranks(TIP_LOG.read(spark, data_dir), output_dir)


def compliment_model(
    spark: SparkSession, data_dir: str, trained_at: datetime = TRAINED_AT
) -> DataFrame:
    """Train on tips received before ``trained_at``; predict compliment probability for the rest."""
    replay = Replay(spark, data_dir, TIP_LOG)
    is_training = col("received_at") < trained_at
    model_dir = replay.output("model")
    praise.train(TIP_LOG.read(spark, data_dir).filter(is_training), model_dir)
    return replay.appended(
        lambda stream: praise.score(stream.filter(~is_training), model_dir)
    )
