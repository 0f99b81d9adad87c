"""Ingest CSV files of invoice lines and manage the invoice archive."""

from __future__ import annotations

from argparse import Action, ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.cli.options import (
    add_command,
    add_report,
    add_stream,
    report,
    build_stream_settings,
)
from millrace.functions.times import check_load_stamp, load_stamp
from millrace.jobs.invoices import archive, intake, loading, records
from millrace.jobs.invoices.revenue import REVENUE_KEYS, aggregate_daily_revenue
from millrace.storage.keyed import KeyedTable
from millrace.streaming import sinks
from millrace.streaming.settings import UNTIL_CAUGHT_UP

_SOURCE_HELP = "the folder into which headered CSV files are dropped"
_ARCHIVE_HELP = "the archive, with a sub-folder per load"


def add_commands(subparsers: Action) -> None:
    """Register the ``invoices`` subcommands and their options."""
    add_command(
        subparsers,
        load,
        _add_load_time,
        _add_separator,
        source=_SOURCE_HELP,
        target=_ARCHIVE_HELP,
    )
    add_command(
        subparsers,
        merge,
        _add_load_time,
        _add_separator,
        source=_SOURCE_HELP,
        target=_ARCHIVE_HELP,
    )
    add_command(
        subparsers,
        catch_up,
        _add_load_time,
        _add_watching,
        source=_SOURCE_HELP,
        target=_ARCHIVE_HELP,
    ).set_defaults(trigger=UNTIL_CAUGHT_UP)
    add_command(
        subparsers, follow, _add_watching, source=_SOURCE_HELP, target=_ARCHIVE_HELP
    )
    output_help = {
        "target": _ARCHIVE_HELP,
        "quarantine": "for broken lines",
        "ledger": "for a row per file",
    }
    add_command(subparsers, take_in, _add_watching, source=_SOURCE_HELP, **output_help)
    add_command(
        subparsers,
        enrich,
        _add_watching,
        source=_SOURCE_HELP,
        target="a Parquet folder",
    )
    add_command(
        subparsers, revenue, _add_watching, source=_SOURCE_HELP, target="a keyed table"
    )
    add_command(
        subparsers,
        validate,
        archive=_ARCHIVE_HELP,
        valid="a new folder",
        quarantine="another",
    )
    add_command(subparsers, audit, add_report, archive=_ARCHIVE_HELP)


def load(spark: SparkSession, given: Namespace) -> None:
    """Ingest all landing files into the archive as a single load."""
    loading.load_all(
        spark, given.source, given.target, given.load_time, given.separator
    )


def merge(spark: SparkSession, given: Namespace) -> None:
    """Load only the invoice lines that are not already in the archive."""
    loading.load_new_rows(
        spark, given.source, given.target, given.load_time, given.separator
    )


def catch_up(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Ingest the files added since the last run as a single load, then exit."""
    lines_df = _read_line_stream(spark, given)
    return loading.load_per_run(
        lines_df, given.target, given.load_time, build_stream_settings(given)
    )


def follow(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Ingest each micro-batch of landing files as a separate load, until stopped."""
    return loading.load_per_batch(
        _read_line_stream(spark, given), given.target, build_stream_settings(given)
    )


def take_in(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Load new valid lines, quarantine invalid ones, and record every file in the ledger."""
    lines_df = intake.watch_files(spark, given.source, given.files_per_batch)
    paths = intake.IngestPaths(given.target, given.quarantine, given.ledger)
    return intake.take_in(
        lines_df, paths, build_stream_settings(given), given.separator
    )


def enrich(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Filter to lines with a long description, adding the description length and the weekday."""
    enriched_df = records.filter_long_descriptions(_read_line_stream(spark, given))
    return sinks.to_parquet(enriched_df, given.target, build_stream_settings(given))


def revenue(spark: SparkSession, given: Namespace) -> StreamingQuery:
    """Aggregate revenue by invoice date and country, and upsert it into a keyed table."""
    table = KeyedTable(spark, given.target, REVENUE_KEYS)
    return sinks.to_keyed_table(
        aggregate_daily_revenue(_read_line_stream(spark, given)),
        table,
        build_stream_settings(given),
    )


def validate(spark: SparkSession, given: Namespace) -> None:
    """Split the archive into valid typed rows and quarantined rows with rejection reasons."""
    archive.validate(
        loading.read_archive(spark, given.archive), given.valid, given.quarantine
    )


def audit(spark: SparkSession, given: Namespace) -> None:
    """Report each load's row count and how many of its rows appeared in earlier loads."""
    report(archive.audit_loads(loading.read_archive(spark, given.archive)), given)


def _add_load_time(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--load-time",
        type=check_load_stamp,
        default=load_stamp(),
        metavar="yyyyMMddHHmmss",
        help="names the load's folder; the present time in UTC by default",
    )


def _add_separator(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--separator", default=",", help="what stands between fields (%(default)s)"
    )


def _add_watching(parser: ArgumentParser) -> None:
    _add_separator(parser)
    parser.add_argument(
        "--files-per-batch", type=int, metavar="N", help="unlimited by default"
    )
    add_stream(parser)


def _read_line_stream(spark: SparkSession, given: Namespace) -> DataFrame:
    return records.stream_landing_files(
        spark, given.source, given.files_per_batch, given.separator
    )
