"""Shared CLI option groups and helpers that build objects from the parsed arguments."""

from __future__ import annotations

from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.sources.kafka import KafkaBroker
from millrace.sources.offsets import EARLIEST
from millrace.sources.topics import Broker, FolderBroker, FolderTopic, Topic
from millrace.storage.folders import save
from millrace.streaming import sinks
from millrace.streaming.settings import UNTIL_CAUGHT_UP, StreamSettings
from millrace.streaming.supervisor import HEARTBEAT_SECONDS

DEFAULT_TRIGGER = "10 seconds"

# Batch commands return None; streaming commands return the query they started.
Command = Callable[[SparkSession, Namespace], StreamingQuery | None]


def add_command(
    subparsers: Action,
    run: Command,
    *option_groups: Callable[[ArgumentParser], None],
    **path_options: str,
) -> ArgumentParser:
    """Register a subcommand named after ``run``, using its docstring as the help text.

    Each keyword argument becomes a required path option, with its value as the help text.
    """
    name = run.__name__.replace("_", "-")
    parser = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
    parser.set_defaults(run=run)
    for option, help_text in path_options.items():
        flag = f"--{option.replace('_', '-')}"
        parser.add_argument(flag, required=True, metavar="PATH", help=help_text)
    for add_group in option_groups:
        add_group(parser)
    return parser


def add_stream(parser: ArgumentParser) -> None:
    """Add the options used by :func:`build_stream_settings` and the query supervisor."""
    add = parser.add_argument_group("running the stream").add_argument
    add(
        "--checkpoint",
        metavar="PATH",
        help="this stream's own folder, from which it resumes",
    )
    add("--trigger", default=DEFAULT_TRIGGER, help="time between batches (%(default)s)")
    add(
        "--until-caught-up",
        dest="trigger",
        action="store_const",
        const=UNTIL_CAUGHT_UP,
        help="process the input that is there, then exit",
    )
    add(
        "--stop-after",
        type=float,
        metavar="SECONDS",
        help="stop the stream after this time",
    )
    add(
        "--state-partitions",
        type=int,
        metavar="N",
        help="fixed by the checkpoint's first start",
    )
    add(
        "--heartbeat",
        type=float,
        default=HEARTBEAT_SECONDS,
        help="seconds between status lines",
    )
    add(
        "--metrics",
        metavar="PATH",
        help="a monitoring table that gets a row for each batch",
    )
    add(
        "--explain",
        action="store_true",
        help="print the latest batch's plan at every heartbeat",
    )


def build_stream_settings(args: Namespace) -> StreamSettings:
    """Build settings named after the command, so that no other command can reuse its checkpoint."""
    query_name = f"{args.subject}_{args.command}".replace("-", "_")
    if getattr(args, "console", False):
        query_name += "_console"
    return StreamSettings(
        args.checkpoint, args.trigger, query_name, args.state_partitions
    )


def add_destination(parser: ArgumentParser) -> None:
    """Add the sink options: ``--target`` for a path, or ``--console`` for :func:`console`."""
    group = parser.add_argument_group("where the stream goes")
    sink_group = group.add_mutually_exclusive_group(required=True)
    sink_group.add_argument(
        "--target", metavar="PATH", help="a Parquet folder or that of a keyed table"
    )
    sink_group.add_argument(
        "--console", action="store_true", help="print the first rows of each batch"
    )
    group.add_argument(
        "--untruncated", action="store_true", help="print long values in full"
    )


def console(
    stream_df: DataFrame, args: Namespace, mode: str = "append"
) -> StreamingQuery:
    """Write a stream to the console sink in the given output mode."""
    return sinks.to_console(
        stream_df, build_stream_settings(args), mode, truncate=not args.untruncated
    )


def add_topic(parser: ArgumentParser) -> None:
    """Add the options used by :func:`topic`."""
    group = parser.add_argument_group("the topic to read")
    group.add_argument("--topic", required=True, help="its name")
    source_group = group.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="the bootstrap servers of its cluster"
    )
    source_group.add_argument(
        "--records", metavar="PATH", help="Parquet files that hold its records"
    )
    group.add_argument(
        "--partitions", type=int, metavar="N", help="its partitions in Kafka"
    )
    group.add_argument(
        "--segment-records",
        type=int,
        metavar="N",
        help="the most records in a file, if files appear in the order of their offsets",
    )


def topic(spark: SparkSession, args: Namespace) -> Topic:
    """Return the source topic, backed by Kafka or a directory."""
    if args.kafka:
        return KafkaBroker(spark, args.kafka).topic(args.topic, args.partitions)
    return FolderTopic(spark, args.topic, args.records, args.segment_records)


def add_topic_stream(parser: ArgumentParser) -> None:
    """Add the options used by :func:`read_topic_stream` and :func:`build_stream_settings`."""
    add_topic(parser)
    parser.add_argument(
        "--start", default=EARLIEST, help="earliest, latest or offsets as JSON"
    )
    parser.add_argument(
        "--records-per-batch", type=int, metavar="N", help="the most in a batch"
    )
    add_stream(parser)


def read_topic_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the records of :func:`topic` as a streaming DataFrame."""
    return topic(spark, args).stream(
        args.start, args.records_per_batch, args.checkpoint
    )


def add_broker(parser: ArgumentParser) -> None:
    """Add the options used by :func:`broker`."""
    group = parser.add_argument_group("where to publish")
    broker_group = group.add_mutually_exclusive_group(required=True)
    broker_group.add_argument(
        "--to-kafka", metavar="SERVERS", help="the bootstrap servers of a cluster"
    )
    broker_group.add_argument(
        "--to-folder", metavar="PATH", help="a folder with a sub-folder per topic"
    )


def broker(spark: SparkSession, args: Namespace) -> Broker:
    """Return the broker to publish to, backed by Kafka or a directory of topics."""
    if args.to_kafka:
        return KafkaBroker(spark, args.to_kafka)
    return FolderBroker(spark, args.to_folder)


def add_report(parser: ArgumentParser) -> None:
    """Add the options used by :func:`report`."""
    add = parser.add_argument_group("the result").add_argument
    add(
        "--output",
        metavar="PATH",
        help="write it to this new Parquet folder instead of printing",
    )
    add("--rows", type=int, default=20, help="how many rows to print (%(default)s)")
    add("--explain", action="store_true", help="print its schema and its plan first")


def report(df: DataFrame, args: Namespace) -> None:
    """Write a result to Parquet, or print its first rows."""
    if args.explain:
        df.printSchema()
        df.explain("formatted")
    if args.output:
        save(df, args.output)
    else:
        df.show(args.rows, truncate=False)
