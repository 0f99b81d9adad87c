"""Session catalog helpers. All tables are external, so dropping one preserves its files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.session import scoped_settings
from millrace.storage.filesystem import FileSystem


def unique_table_name(prefix: str) -> str:
    """Return a table name with a random suffix to avoid collisions."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def register_parquet(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Register Parquet data in place as an external table, unless the table already exists."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(
            name, _resolve_location(spark, path), source="parquet", schema=schema
        )


@contextmanager
def temporary_table(spark: SparkSession, path: str, schema: str) -> Iterator[str]:
    """Yield the name of a new table over Parquet data. Drop it on exit, preserving the data."""
    name = unique_table_name("temporary")
    register_parquet(spark, name, path, StructType.fromDDL(schema))
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")


def create_partitioned_table(
    df: DataFrame, name: str, folder: str, partition_col: str, compression: str
) -> None:
    """Write a new Parquet table partitioned by ``partition_col``."""
    writer = (
        _rebalance_by_partition(df, partition_col)
        .write.format("parquet")
        .partitionBy(partition_col)
    )
    writer.saveAsTable(
        name, path=_resolve_location(df.sparkSession, folder), compression=compression
    )


def overwrite_partitions(df: DataFrame, name: str, partition_col: str) -> None:
    """Overwrite the partitions present in ``df`` and leave all others untouched."""
    spark = df.sparkSession
    aligned_df = df.select(*spark.table(name).columns)
    with scoped_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        _rebalance_by_partition(aligned_df, partition_col).write.insertInto(
            name, overwrite=True
        )


def _resolve_location(spark: SparkSession, path: str) -> str:
    """Qualify a path so the catalog does not resolve it to an empty location in its warehouse."""
    return FileSystem(spark).qualified(path)


def _rebalance_by_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance so that a small partition yields one file and AQE splits large ones across tasks."""
    return df.hint("rebalance", partition_col)
