"""Keyed-table jobs that run on the recorded table and changelogs in a data directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace.jobs.animals import tables
from millrace.jobs.animals.tables import ANIMAL_CHANGELOG, CELL_COLUMNS, StatementTable
from millrace.operators.cells import cell_versions, get_current_rows, rows_as_of
from millrace.sources.tables import ANIMAL_CELLS, ANIMAL_WRITES, ANIMALS
from millrace.storage.folders import save
from millrace.storage.keyed import FolderStore, KeyedTable
from millrace.storage.workspace import create_workspace
from millrace.streaming.replay import Replay

KEYSPACE = "zoo"
AS_OF_TIME = datetime(2024, 3, 1, tzinfo=UTC)


def create_animals_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    """Create a keyed table seeded with the animals dataset."""
    table = _create_store(spark).table(KEYSPACE, ANIMALS.name, [ANIMAL_CHANGELOG.key])
    table.replace(ANIMALS.read(spark, data_dir))
    return table


def export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the keyed table to a new Parquet directory and return the exported rows."""
    return tables.export_table(
        create_animals_table(spark, data_dir), f"{create_workspace(spark)}/export"
    )


def bulk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all full-row inserts (last write wins per key) and return the table."""
    table = create_animals_table(spark, data_dir)
    tables.upsert_full_rows(table, ANIMAL_WRITES.read(spark, data_dir))
    return table.read()


def partial_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all inserts, setting only the columns each one names, and return the table."""
    return _create_table_with_inserts(spark, data_dir).read()


def soft_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all inserts, publish the live rows, and return the soft-deleted (all-null) rows."""
    table = _create_table_with_inserts(spark, data_dir)
    save(table.live_rows(), f"{create_workspace(spark)}/live_animals")
    return table.soft_deleted(before=ANIMALS.read(spark, data_dir))


def writes_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct quarantined statements with their rejection reasons."""
    statements = ANIMAL_WRITES.read(spark, data_dir)
    workspace = create_workspace(spark)
    rejected = tables.split_statements(
        statements, f"{workspace}/valid", f"{workspace}/quarantine"
    )
    return rejected.select("write_id", "animal_id", "reason").distinct()


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streamed inserts and deletes, with a mid-stream restart, and return the table."""
    table = _create_statement_table(spark, data_dir)
    replay = Replay(spark, data_dir, ANIMAL_WRITES).restarted()
    replay.run(table.follow, replay.output("quarantine"))
    return table.read()


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net changes from applying all statements, with old and new values."""
    table = _create_statement_table(spark, data_dir)
    table.merge(ANIMAL_WRITES.read(spark, data_dir))
    changes = table.changes_since(ANIMALS.read(spark, data_dir)).select(
        "animal_id",
        "change_type",
        col("old.animal_name").alias("old_name"),
        col("old.animal_size").alias("old_size"),
        col("new.animal_name").alias("new_name"),
        col("new.animal_size").alias("new_size"),
    )
    return save(changes, f"{create_workspace(spark)}/changes")


def cells_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the cell changelog as a keyed table and return its current rows."""
    rows = get_current_rows(ANIMAL_CELLS.read(spark, data_dir), list(CELL_COLUMNS))
    table = _create_store(spark).table(KEYSPACE, "animal_rows", ["row_key"])
    table.replace(rows.withColumnsRenamed(CELL_COLUMNS))
    return table.read()


def cells_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table of every cell version and its validity interval."""
    versions = cell_versions(ANIMAL_CELLS.read(spark, data_dir), list(CELL_COLUMNS))
    return save(versions, f"{create_workspace(spark)}/cell_history")


def cells_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AS_OF_TIME
) -> DataFrame:
    """Reconstruct a snapshot of the wide-column table as of ``moment`` from its history."""
    rows = rows_as_of(cells_history(spark, data_dir), lit(moment), list(CELL_COLUMNS))
    return rows.withColumnsRenamed(CELL_COLUMNS)


def _create_store(spark: SparkSession) -> FolderStore:
    return FolderStore(spark, create_workspace(spark))


def _create_statement_table(spark: SparkSession, data_dir: str) -> StatementTable:
    table = StatementTable(_create_store(spark), KEYSPACE, ANIMALS.name)
    table.load(ANIMALS.read(spark, data_dir))
    return table


def _create_table_with_inserts(spark: SparkSession, data_dir: str) -> StatementTable:
    table = _create_statement_table(spark, data_dir)
    table.merge(ANIMAL_CHANGELOG.inserts(ANIMAL_WRITES.read(spark, data_dir)))
    return table
