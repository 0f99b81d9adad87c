"""Changelogs of statements that insert or delete entire rows or individual columns.

A statement has the key, ``op`` (``insert`` or ``delete``), ``named_columns``, a value for each
column, and the ordering columns ``written_at`` and ``write_id``.

* An insert is an upsert: it creates the row if missing and sets the named columns, even to null.
* A delete sets the named columns to null. If no columns are named, it deletes the row.

Statements are never replayed in order. A key's *state* holds its latest insert, its latest row
delete and the latest write to each column, and states are merged by taking the maximum of each.
Applying statements is therefore idempotent and independent of order and batching, and hot keys
are partially aggregated in each task before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    coalesce,
    col,
    lit,
    size,
    struct,
    when,
)


def _version(written_at: Column, write_id: Column) -> Column:
    return struct(written_at.alias("written_at"), write_id.alias("write_id"))


def _cell(version: Column, value: Column) -> Column:
    return struct(version.alias("version"), value.alias("value"))


@dataclass(frozen=True)
class RowChangelog:
    """Changelog operations for a table with one key column and the given value columns."""

    key: str
    columns: tuple[str, ...]

    def rejection(self) -> Column:
        """Return a statement's rejection reason, or null if it is valid."""
        named_columns = self._named()
        return (
            when(col(self.key).isNull(), "null_key")
            .when(
                col("op").isNull() | ~col("op").isin("insert", "delete"), "unknown_op"
            )
            .when(array_contains(named_columns, self.key), "key_column")
            .when(
                size(array_except(named_columns, lit(list(self.columns)))) > 0,
                "unknown_column",
            )
        )

    def valid(self, statements: DataFrame) -> DataFrame:
        """Return the valid statements unchanged."""
        return statements.filter(self.rejection().isNull())

    def rejected(self, statements: DataFrame) -> DataFrame:
        """Return the invalid statements with all their columns and a rejection ``reason``."""
        return statements.withColumn("reason", self.rejection()).filter(
            col("reason").isNotNull()
        )

    def inserts(self, statements: DataFrame) -> DataFrame:
        """Return the valid inserts."""
        return self.valid(statements).filter(col("op") == "insert")

    def whole_row_inserts(self, statements: DataFrame) -> DataFrame:
        """Return the valid inserts that set every column."""
        sets_all_columns = size(array_distinct(self._named())) == len(self.columns)
        return self.inserts(statements).filter(sets_all_columns)

    def states_of_rows(self, df: DataFrame) -> DataFrame:
        """Convert stored rows to states. Both version fields are null, so they sort first."""
        min_version = _version(lit(None).cast("timestamp"), lit(None).cast("bigint"))
        return df.select(
            self.key,
            min_version.alias("inserted"),
            when(lit(False), min_version).alias("removed"),
            *(_cell(min_version, col(name)).alias(name) for name in self.columns),
        )

    def states_of_statements(self, statements: DataFrame) -> DataFrame:
        """Convert each valid statement to a state."""
        version = _version(col("written_at"), col("write_id"))
        named_columns = self._named()
        is_insert = col("op") == "insert"

        def build_cell(name: str) -> Column:
            cell = _cell(version, when(is_insert, col(name)))
            return when(array_contains(named_columns, name), cell).alias(name)

        return self.valid(statements).select(
            self.key,
            when(is_insert, version).alias("inserted"),
            when(~is_insert & (size(named_columns) == 0), version).alias("removed"),
            *map(build_cell, self.columns),
        )

    def merge_rule(self) -> list[Column]:
        """Return the aggregate expressions that merge the states of one key."""
        return [
            F.max(name).alias(name) for name in ("inserted", "removed", *self.columns)
        ]

    def rows_of_states(self, states: DataFrame) -> DataFrame:
        """Convert merged states to rows, with the latest column write time as ``changed_at``."""

        def is_after_delete(version: Column) -> Column:
            return col("removed").isNull() | (version > col("removed"))

        def resolve_value(name: str) -> Column:
            cell = col(name)
            return when(is_after_delete(cell["version"]), cell["value"]).alias(name)

        write_times = array(
            *(col(name)["version"]["written_at"] for name in self.columns)
        )
        row_exists = col("inserted").isNotNull() & is_after_delete(col("inserted"))
        return states.filter(row_exists).select(
            self.key,
            *map(resolve_value, self.columns),
            array_max(write_times).alias("changed_at"),
        )

    def net_changes(self, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
        """Return ``change_type`` and the ``old`` and ``new`` structs for each changed key."""
        old_df = before_df.select(self.key, struct(*self.columns).alias("old"))
        new_df = after_df.select(self.key, struct(*self.columns).alias("new"))
        change_type = (
            when(col("old").isNull(), "inserted")
            .when(col("new").isNull(), "deleted")
            .otherwise("updated")
        )
        changed_df = old_df.join(new_df, self.key, "full").filter(
            ~col("old").eqNullSafe(col("new"))
        )
        return changed_df.select(
            self.key, change_type.alias("change_type"), "old", "new"
        )

    @staticmethod
    def _named() -> Column:
        return coalesce("named_columns", array())
