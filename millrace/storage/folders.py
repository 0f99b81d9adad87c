"""Idempotent writes to plain Parquet folders: retrying after a failure never duplicates rows.

These writes rely on atomic renames, as Spark's own streaming checkpoints do.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from millrace.storage.filesystem import FileSystem

SCHEMA_FILE = "_schema.json"
JOURNAL_FOLDER = "_appends"
FILE_SINK_LOG = "_spark_metadata"


def declare_schema(spark: SparkSession, folder: str, schema: StructType) -> None:
    """Persist a folder's schema, raising if it differs from the one already stored.

    The stored schema makes an empty folder readable and prevents a partition column such as
    ``p_date`` from being inferred as numeric.
    """
    incoming = StructType(
        [StructField(field.name, field.dataType) for field in schema]
    ).toNullable()
    stored = _parse_schema(
        FileSystem(spark).remember(f"{folder}/{SCHEMA_FILE}", incoming.json)
    )
    if stored.simpleString() != incoming.simpleString():
        raise ValueError(
            f"{folder} holds {stored.simpleString()}, not {incoming.simpleString()}"
        )


def read_declared_schema(spark: SparkSession, folder: str) -> StructType:
    """Return the schema stored by :func:`declare_schema`."""
    return _parse_schema(FileSystem(spark).read_text(f"{folder}/{SCHEMA_FILE}"))


def _parse_schema(schema_json: str) -> StructType:
    return StructType.fromJson(json.loads(schema_json))


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a Parquet folder using its declared schema."""
    schema = read_declared_schema(spark, folder)
    return spark.read.schema(schema).parquet(folder).select(*schema.names)


def save(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write rows to a folder that must not exist yet and read them back to truncate lineage."""
    rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(folder)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    )


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate a DataFrame and discard the output.

    A stateful stream commits its state only if the batch is evaluated, so this is required even
    for a retried batch whose output has already been written.
    """
    rows.write.format("noop").mode("append").save()


def write_if_absent(
    fs: FileSystem, rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``folder`` atomically. If it already exists, evaluate ``rows`` without writing."""
    if fs.exists(folder):
        force_evaluation(rows)
        return
    with fs.scratch(posixpath.dirname(folder)) as staging_dir:
        rows.write.mode("append").partitionBy(*partition_by).parquet(staging_dir)
        fs.move(staging_dir, folder)


class AppendJournal:
    """Appends rows to Parquet folders exactly once per tag.

    Rows are fully staged in a hidden journal entry named after the tag, then moved into place;
    each new partition is published in a single rename. A retry moves only the entry's remaining
    files, so an append is consistent across partitions even if its input is nondeterministic.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._files = FileSystem(spark)

    def append(
        self, rows: DataFrame, folder: str, tag: str, partition_by: Sequence[str] = ()
    ) -> list[str]:
        """Append rows unless ``tag`` is already committed; return the paths added by this call."""
        entry_dir = f"{folder}/{JOURNAL_FOLDER}/{tag}"
        write_if_absent(self._files, rows, entry_dir, partition_by)
        return self._files.move_content(entry_dir, folder)

    def forget(self) -> None:
        """Delete this instance's journal entries. Call only once their tags cannot be retried."""
        self._files.discard_all()
