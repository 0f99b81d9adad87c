"""Run any job end to end on the recorded tables in a data directory."""

from __future__ import annotations

from argparse import Action, Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from millrace.cli.options import add_command, add_report, report
from millrace.jobs.index import all_queries


def add_commands(subparsers: Action) -> None:
    """Register the ``recordings`` subcommands and their options."""
    queries = all_queries()
    parser = add_command(
        subparsers, replay, add_report, data="the folder of <table>.parquet"
    )
    parser.add_argument(
        "query", choices=queries, metavar="QUERY", help="one of those listed below"
    )
    summaries = (
        f"  {name}\n    {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in queries.items()
    )
    parser.epilog = "queries:\n" + "\n".join(summaries)
    parser.formatter_class = RawDescriptionHelpFormatter


def replay(spark: SparkSession, given: Namespace) -> None:
    """Run a query over recorded tables, including its streams, restarts and sinks."""
    report(all_queries()[given.query](spark, given.data), given)
