"""Maintain a keyed table from full-row upserts or a changelog of statements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, coalesce, col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.changelog import RowChangelog
from millrace.operators.ordering import latest_per_key
from millrace.session import cached
from millrace.storage.folders import save
from millrace.storage.keyed import FolderStore, KeyedTable, UpsertTable
from millrace.streaming.batches import Batch, for_each_batch
from millrace.streaming.settings import StreamSettings

ANIMAL_CHANGELOG = RowChangelog("animal_id", ("animal_name", "animal_size"))

# Maps each column family of the wide-column table to its output column.
CELL_COLUMNS = {"name": "animal_name", "size": "animal_size"}


def export_table(table: UpsertTable, folder: str) -> DataFrame:
    """Export the full table to a new directory. An existing export is never overwritten."""
    return save(table.read(), folder)


def upsert_row(table: UpsertTable, values: Sequence[object]) -> None:
    """Upsert a single row. ``values`` must follow the table's column order."""
    existing = table.read()
    literals = [
        lit(value).cast(field.dataType).alias(field.name)
        for value, field in zip(values, existing.schema, strict=True)
    ]
    table.upsert(existing.sparkSession.range(1, numPartitions=1).select(*literals))


def upsert_full_rows(
    table: KeyedTable, statements: DataFrame, changelog: RowChangelog = ANIMAL_CHANGELOG
) -> None:
    """Upsert the latest full-row insert for each key. This operation is idempotent."""
    inserts = changelog.whole_row_inserts(statements)
    latest = latest_per_key(inserts, [changelog.key], ["written_at", "write_id"])
    table.upsert(latest.select(changelog.key, *changelog.columns))
    table.consolidate()


def split_statements(
    statements: DataFrame,
    valid_path: str,
    quarantine_path: str,
    changelog: RowChangelog = ANIMAL_CHANGELOG,
) -> DataFrame:
    """Write valid statements unchanged; quarantine and return invalid ones with their reason."""
    save(changelog.valid(statements), valid_path)
    return save(changelog.rejected(statements), quarantine_path)


class StatementTable:
    """A keyed table that tolerates out-of-order and duplicate statements.

    It tracks the last write time per column and the last delete time per row, so a late-arriving
    statement cannot overwrite a newer value or resurrect a deleted row.
    """

    def __init__(
        self,
        store: FolderStore,
        keyspace: str,
        name: str,
        changelog: RowChangelog = ANIMAL_CHANGELOG,
    ) -> None:
        self._changelog = changelog
        self._states = store.table(
            keyspace, name, [changelog.key], changelog.merge_rule()
        )

    def load(self, rows: DataFrame) -> None:
        """Load an initial snapshot with one row per key, treated as older than any statement."""
        self._states.replace(self._changelog.states_of_rows(rows))

    def merge(self, statements: DataFrame) -> None:
        """Merge a batch of statements into the table, skipping invalid ones."""
        self._states.upsert(self._changelog.states_of_statements(statements))
        self._states.consolidate()

    def follow(
        self, statements: DataFrame, quarantine_path: str, settings: StreamSettings
    ) -> StreamingQuery:
        """Apply a stream of statements, and append the invalid ones to ``quarantine_path``."""
        changelog = self._changelog

        def process_batch(batch: Batch) -> None:
            with cached(batch.rows) as rows:
                batch.append(changelog.rejected(rows), quarantine_path)
                self._states.upsert(changelog.states_of_statements(rows), batch.tag)

        self._states.declare(changelog.states_of_statements(statements).schema)
        schemas = {quarantine_path: changelog.rejected(statements).schema}
        return for_each_batch(statements, process_batch, settings, folders=schemas)

    def read(self) -> DataFrame:
        """Return all current rows, including those whose value columns are all null."""
        return self._rows().drop("changed_at")

    def live_rows(self) -> DataFrame:
        """Return the rows with at least one non-null value column."""
        return self.read().dropna(how="all", subset=list(self._changelog.columns))

    def soft_deleted(self, before: DataFrame) -> DataFrame:
        """Return the keys whose value columns are all null, with their ``deleted_at`` time.

        ``had_value`` indicates whether the key had a non-null value in ``before``.
        """
        key = self._changelog.key
        columns = self._changelog.columns
        has_value = array_contains(array(*map(isnotnull, columns)), True)
        deleted = self._rows().filter(~has_value)
        previous = before.select(key, has_value.alias("had_value"))
        return deleted.join(previous, key, "left").select(
            key,
            col("changed_at").alias("deleted_at"),
            coalesce("had_value", lit(False)).alias("had_value"),
        )

    def changes_since(self, before: DataFrame) -> DataFrame:
        """Return ``change_type``, ``old`` and ``new`` for each key that differs from ``before``."""
        return self._changelog.net_changes(before, self.read())

    def _rows(self) -> DataFrame:
        return self._changelog.rows_of_states(self._states.read())
