"""Write, query, export and compact keyed tables and Parquet directories."""

from __future__ import annotations

from argparse import Action, ArgumentParser, Namespace

from pyspark.sql import SparkSession

from millrace.cli.options import add_command, add_report, report
from millrace.jobs.animals import tables
from millrace.jobs.users import lookups
from millrace.operators.ordering import latest_per_key
from millrace.plans.pushdown import measure_scan
from millrace.session import MIB
from millrace.storage import compaction
from millrace.storage.keyed import CassandraTable, FolderStore, KeyedTable, UpsertTable

_PARENT_HELP = "a folder with one sub-folder per partition"
_BACKUP_HELP = "a folder outside it that takes the replaced files"
_VIEW = "looked_up"


def add_commands(subparsers: Action) -> None:
    """Register the ``tables`` subcommands and their options."""
    parser = add_command(
        subparsers, upsert, _add_table, source="Parquet files of whole rows"
    )
    parser.add_argument(
        "--latest-by",
        nargs="+",
        metavar="COLUMN",
        help="which of the source's rows of one key wins; without it, any one",
    )
    parser = add_command(subparsers, put, _add_table)
    parser.add_argument(
        "--values", nargs="+", required=True, help="in the order of the columns"
    )
    add_command(subparsers, look_up, _add_condition, _add_table, add_report)
    add_command(
        subparsers,
        export,
        _add_table,
        target="a Parquet folder that does not exist yet",
    )
    add_command(subparsers, superseded, folder="the folder of a keyed table")

    parser = add_command(
        subparsers, compact, _add_size, folder="a flat folder", backup=_BACKUP_HELP
    )
    parser.add_argument(
        "--stream-finished",
        action="store_true",
        help="the file sink that wrote the folder will never resume",
    )
    parser = add_command(
        subparsers, compact_closed, _add_size, folder=_PARENT_HELP, backup=_BACKUP_HELP
    )
    parser.add_argument(
        "--column", default="p_date", help="the partition column (%(default)s)"
    )
    parser.add_argument(
        "--before", required=True, help="the first partition that is still open"
    )


def upsert(spark: SparkSession, given: Namespace) -> None:
    """Deduplicate the source rows by key and upsert them into a keyed table."""
    source_df = spark.read.parquet(given.source)
    if given.latest_by:
        source_df = latest_per_key(source_df, given.key, given.latest_by)
    else:
        source_df = source_df.dropDuplicates(given.key)
    _table(spark, given).upsert(source_df)


def put(spark: SparkSession, given: Namespace) -> None:
    """Upsert a single row into a keyed table."""
    tables.upsert_row(_table(spark, given), given.values)


def look_up(spark: SparkSession, given: Namespace) -> None:
    """Query a keyed table and log whether the filter is pushed down to the source."""
    table_df = _table(spark, given).read()
    if given.between:
        filtered_df = lookups.where_between(
            table_df, _VIEW, given.column, *given.between
        )
    elif given.among:
        filtered_df = lookups.where_in(table_df, _VIEW, given.column, given.among)
    else:
        filtered_df = lookups.where_equal(table_df, given.column, given.equals)
    if given.measure:
        print(measure_scan(filtered_df, table_df.count()))
    report(filtered_df, given)


def export(spark: SparkSession, given: Namespace) -> None:
    """Export an entire keyed table to a new Parquet directory."""
    tables.export_table(_table(spark, given), given.target)


def superseded(spark: SparkSession, given: Namespace) -> None:
    """List the keyed table directories that new readers no longer need, for a retention job."""
    for path in KeyedTable(spark, given.folder, keys=[]).superseded():
        print(path)


def compact(spark: SparkSession, given: Namespace) -> None:
    """Compact the small files in a Parquet directory into fewer, larger files."""
    target_bytes = given.file_mib * MIB
    compaction.compact_folder(
        spark, given.folder, given.backup, target_bytes, given.stream_finished
    )


def compact_closed(spark: SparkSession, given: Namespace) -> None:
    """Compact each closed partition while a stream continues writing to the open one."""
    target_bytes = given.file_mib * MIB
    path, partition_col = given.folder, given.column
    compaction.compact_partitions(
        spark, path, partition_col, given.before, given.backup, target_bytes
    )


def _add_table(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("the keyed table")
    backend_group = group.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--store", metavar="PATH", help="the root folder of keyed tables"
    )
    backend_group.add_argument(
        "--cassandra", action="store_true", help="the cluster in Spark's settings"
    )
    group.add_argument("--keyspace", required=True)
    group.add_argument("--table", required=True)
    group.add_argument("--key", nargs="+", required=True, metavar="COLUMN")


def _table(spark: SparkSession, given: Namespace) -> UpsertTable:
    if given.cassandra:
        return CassandraTable(spark, given.keyspace, given.table)
    return FolderStore(spark, given.store).table(given.keyspace, given.table, given.key)


def _add_condition(parser: ArgumentParser) -> None:
    parser.add_argument("--column", required=True)
    parser.add_argument(
        "--measure", action="store_true", help="say how many rows had to be read"
    )
    filter_group = parser.add_mutually_exclusive_group(required=True)
    filter_group.add_argument("--equals", metavar="VALUE")
    filter_group.add_argument("--between", nargs=2, type=int, metavar=("LOW", "HIGH"))
    filter_group.add_argument("--among", nargs="+", type=int, metavar="VALUE")


def _add_size(parser: ArgumentParser) -> None:
    default = compaction.TARGET_FILE_BYTES // MIB
    parser.add_argument(
        "--file-mib", type=int, default=default, help="file size (%(default)s)"
    )
