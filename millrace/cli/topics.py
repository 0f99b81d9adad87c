"""Read any topic by offset and check its health."""

from __future__ import annotations

from argparse import Action, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from millrace.cli.options import (
    add_command,
    add_report,
    add_topic,
    add_topic_stream,
    console,
    report,
    build_stream_settings,
    topic,
    read_topic_stream,
)
from millrace.jobs.topic import consumers, copying, health
from millrace.sources.files import read_parquet
from millrace.sources.offsets import EARLIEST, LATEST
from millrace.sources.tables import TIP_LOG_COMMITS

_COMMITS_HELP = "the positions that consumer groups have stored, as Parquet"


def add_commands(subparsers: Action) -> None:
    """Register the ``topics`` subcommands and their options."""
    parser = add_command(subparsers, read, add_topic, add_report)
    parser.add_argument(
        "--start", default=EARLIEST, help="earliest, or offsets as JSON"
    )
    parser.add_argument(
        "--end", default=LATEST, help="latest, or excluded offsets as JSON"
    )
    parser = add_command(subparsers, watch, add_topic_stream)
    parser.add_argument(
        "--untruncated", action="store_true", help="print long values in full"
    )
    parser = add_command(subparsers, copy, add_topic_stream, target="a Parquet folder")
    parser.set_defaults(records_per_batch=copying.RECORDS_PER_BATCH)
    add_command(subparsers, gaps, add_topic, add_report)
    add_command(subparsers, lag, add_topic, add_report, commits=_COMMITS_HELP)
    parser = add_command(
        subparsers,
        take_over,
        add_topic,
        commits=_COMMITS_HELP,
        target="for the records",
    )
    parser.add_argument("--group", required=True, help="the consumer group")


def read(spark: SparkSession, given: Namespace) -> None:
    """Batch-read the records between the start and end offsets."""
    records = topic(spark, given).read(given.start, given.end)
    report(records if given.output else _cast_binary_to_string(records), given)


def watch(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Print the first records of each micro-batch."""
    return console(_cast_binary_to_string(read_topic_stream(spark, given)), given)


def copy(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Copy records to Parquet with their batch id, five per micro-batch by default."""
    source = topic(spark, given)
    settings = build_stream_settings(given)
    batch_size = given.records_per_batch
    return copying.copy_records(source, given.target, settings, batch_size, given.start)


def gaps(spark: SparkSession, given: Namespace) -> None:
    """Report missing offset ranges."""
    report(health.offset_gaps(topic(spark, given).read()), given)


def lag(spark: SparkSession, given: Namespace) -> None:
    """Report each consumer group's lag as a count of unread records."""
    commits_df = read_parquet(spark, given.commits, TIP_LOG_COMMITS.schema)
    report(
        consumers.compute_consumer_lag(topic(spark, given).read(), commits_df), given
    )


def take_over(spark: SparkSession, given: Namespace) -> None:
    """Write a stopped consumer group's unread records and commit its new offsets."""
    consumers.resume_consumer_group(
        topic(spark, given), given.group, given.target, given.commits
    )


def _cast_binary_to_string(records: DataFrame) -> DataFrame:
    string_cols = {name: col(name).cast("string") for name in ("msg_key", "msg_value")}
    return records.withColumns(string_cols)
