"""Process the topic of user tips about businesses."""

from __future__ import annotations

from argparse import Action, ArgumentParser, Namespace
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.cli.options import (
    add_broker,
    add_command,
    add_destination,
    add_stream,
    add_topic,
    add_topic_stream,
    broker,
    console,
    build_stream_settings,
    topic,
    read_topic_stream,
)
from millrace.jobs.tips import (
    authors,
    counts,
    dedup,
    fanout,
    ingest,
    lateness,
    profiles,
    publish,
)
from millrace.jobs.tips.records import SLIDING, TUMBLING
from millrace.operators.skew import SALT_BUCKETS
from millrace.operators.windows import BOUNDS
from millrace.sources.files import read_parquet
from millrace.sources.tables import USERS
from millrace.storage.keyed import KeyedTable
from millrace.streaming import sinks

_FOLDER = "a Parquet folder"
_TABLE = "the folder of a keyed table"

_WINDOWS = {"tumbling": TUMBLING, "sliding": SLIDING}
_SPLITS = {"score": fanout.split_by_score, "recency": fanout.split_by_recency}
_FORMATS = {"json": publish.publish_json, "csv": publish.publish_csv}
_DEDUPLICATIONS = {
    "arrival": dedup.one_per_arrival,
    "tumbling": partial(dedup.one_per_window, windows=TUMBLING),
    "sliding": partial(dedup.one_per_window, windows=SLIDING),
    "content": dedup.without_resends,
    "recent-content": lambda records, spread: dedup.deduplicate_within_horizon(records),
}


def add_commands(subparsers: Action) -> None:
    """Register the ``tips`` subcommands and their options."""
    add_command(subparsers, store, add_topic_stream, target=_FOLDER)
    add_command(
        subparsers, validate, add_topic_stream, clean=_FOLDER, quarantine=_FOLDER
    )
    add_command(subparsers, split, _add_split, add_topic_stream, target=_FOLDER)
    add_command(
        subparsers, deduplicate, _add_deduplication, add_topic_stream, add_destination
    )
    add_command(subparsers, count, _add_counting, add_topic_stream, add_destination)
    add_command(
        subparsers, profile, _add_history, add_topic, add_stream, target="their folder"
    )
    add_command(subparsers, capture_late, add_topic_stream, target=_FOLDER)
    add_command(
        subparsers,
        add_authors,
        add_topic_stream,
        users="the user table",
        target=_FOLDER,
    )
    add_command(subparsers, totals, add_topic_stream, target=_TABLE)
    add_command(subparsers, sessions, add_topic_stream, target=_FOLDER)
    add_command(subparsers, republish, _add_publishing, add_topic_stream, add_broker)
    add_command(
        subparsers,
        route,
        add_topic_stream,
        add_broker,
        unsent="for records without a value",
    )


def store(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Append parsed tips to Parquet, partitioned by arrival date."""
    return ingest.ingest_by_day(
        read_topic_stream(spark, given), given.target, build_stream_settings(given)
    )


def validate(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Split the topic into valid tips and quarantined records with rejection reasons."""
    records = read_topic_stream(spark, given)
    settings = build_stream_settings(given)
    return ingest.ingest_validated(records, given.clean, given.quarantine, settings)


def split(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Route each tip to a subdirectory by random score or by recency."""
    return _SPLITS[given.by](
        read_topic_stream(spark, given), given.target, build_stream_settings(given)
    )


def deduplicate(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Deduplicate tips by user and arrival time, by user and window, or by content."""
    deduplicated_df = _DEDUPLICATIONS[given.by](
        read_topic_stream(spark, given), spread=given.spread
    )
    if given.console:
        return console(deduplicated_df, given, given.mode)
    return sinks.to_parquet(deduplicated_df, given.target, build_stream_settings(given))


def count(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Count tips per arrival-time window."""
    records = read_topic_stream(spark, given)
    windows = _WINDOWS[given.windows]
    if given.console:
        return console(counts.per_window(records, windows), given, given.mode)
    settings = build_stream_settings(given)
    table = KeyedTable(spark, given.target, BOUNDS)
    if given.mode == "complete":
        return counts.replace_all_counts(records, table, settings, windows)
    if given.mode == "update":
        return sinks.to_keyed_table(
            counts.per_window(records, windows), table, settings
        )
    return sinks.to_parquet(counts.per_window(records, windows), given.target, settings)


def profile(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Backfill business profiles from the topic's history, then update them incrementally."""
    table = profiles.BusinessProfiles(spark, given.target)
    settings = build_stream_settings(given)
    return table.follow(topic(spark, given), given.history_before, settings)


def capture_late(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Capture the late records that a count by producer timestamp would drop."""
    return lateness.capture_late(
        read_topic_stream(spark, given), given.target, build_stream_settings(given)
    )


def add_authors(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Enrich each tip with author details from the user table and append it to Parquet."""
    records = read_topic_stream(spark, given)
    settings = build_stream_settings(given)
    read_users = partial(read_parquet, spark, given.users, USERS.schema)
    return authors.add_authors(records, read_users, given.target, settings)


def totals(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Upsert each user's running totals into a keyed table."""
    user_totals_df = authors.totals_per_user(read_topic_stream(spark, given))
    table = KeyedTable(spark, given.target, ["user_id"])
    return sinks.to_keyed_table(user_totals_df, table, build_stream_settings(given))


def sessions(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Sessionize user activity and append each session when it closes."""
    return authors.track_sessions(
        read_topic_stream(spark, given), given.target, build_stream_settings(given)
    )


def republish(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Publish parsed tips, each with a random number, to another topic."""
    records = read_topic_stream(spark, given)
    settings = build_stream_settings(given)
    return _FORMATS[given.format](
        records, broker(spark, given), given.to_topic, settings
    )


def route(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Route records unchanged to separate topics for praised tips and all other tips."""
    records = read_topic_stream(spark, given)
    settings = build_stream_settings(given)
    return publish.route_by_praise(
        records, broker(spark, given), given.unsent, settings
    )


def _add_split(parser: ArgumentParser) -> None:
    parser.add_argument("--by", choices=_SPLITS, required=True)


def _add_deduplication(parser: ArgumentParser) -> None:
    parser.add_argument("--by", choices=_DEDUPLICATIONS, required=True)
    parser.add_argument(
        "--spread",
        type=int,
        default=SALT_BUCKETS,
        help="tasks per hot key; 1 if none is (%(default)s)",
    )
    parser.add_argument(
        "--mode", choices=("append", "update"), default="append", help="on console"
    )


def _add_history(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--history-before",
        required=True,
        type=datetime.fromisoformat,
        metavar="TIME",
        help="where the history ends, such as 2024-03-01T00:00Z; fixed by the first start",
    )


def _add_counting(parser: ArgumentParser) -> None:
    parser.add_argument("--windows", choices=_WINDOWS, default="tumbling")
    parser.add_argument(
        "--mode",
        choices=("update", "complete", "append"),
        default="update",
        help="upsert the changed counts, replace all counts, or append each closed window",
    )


def _add_publishing(parser: ArgumentParser) -> None:
    parser.add_argument("--to-topic", required=True, metavar="TOPIC")
    parser.add_argument("--format", choices=_FORMATS, default="json")
