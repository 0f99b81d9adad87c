"""Smoke-test streaming with a live counter."""

from __future__ import annotations

from argparse import Action, Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.cli.options import add_command, add_stream, console
from millrace.jobs.counter.ticks import label_even_ticks
from millrace.sources.counter import live_counter
from millrace.streaming.settings import AS_SOON_AS_POSSIBLE


def add_commands(subparsers: Action) -> None:
    """Register the ``counter`` subcommands and their options."""
    parser = add_command(subparsers, watch, add_stream)
    parser.add_argument("--ticks-per-second", type=int, default=1, metavar="N")
    parser.add_argument(
        "--untruncated", action="store_true", help="print long values in full"
    )
    parser.set_defaults(trigger=AS_SOON_AS_POSSIBLE)


def watch(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Print the even ticks, with every multiple of ten labelled."""
    ticks_df = label_even_ticks(live_counter(spark, given.ticks_per_second))
    return console(ticks_df, given)
