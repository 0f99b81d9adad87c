"""Write tables sorted by key to enable data skipping."""

from __future__ import annotations

import hashlib
import math
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.files import read_parquet
from millrace.storage.compaction import TARGET_FILE_BYTES
from millrace.storage.filesystem import FileSystem
from millrace.storage.workspace import get_shared_root

# Lets a lookup that reads two files skip 7/8 of the rows, even in a small table.
MIN_FILES = 16


def write_sorted_by_key(
    df: DataFrame,
    key: str,
    folder: str,
    table_bytes: int,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write sorted, evenly sized files with non-overlapping key ranges to a new directory.

    Filters on the key can then use Parquet statistics to skip non-matching files and pages.
    """
    file_count = max(MIN_FILES, math.ceil(table_bytes / file_bytes))
    df.repartitionByRange(file_count, key).sortWithinPartitions(key).write.parquet(
        folder
    )


def get_or_create_sorted_copy(
    spark: SparkSession, path: str, schema: str, key: str
) -> DataFrame:
    """Return a copy of a Parquet table sorted by key, writing it on first use.

    The copy is cached in the shared directory under a hash that includes the table's path, size
    and modification time. Later lookups from any session reuse it until the table changes.
    """
    fs = FileSystem(spark)
    cache_dir = f"{get_shared_root(spark)}/millrace-layouts"
    table_bytes = fs.size(path)
    cache_key = fs.qualified(path), table_bytes, fs.modified(path), schema, key
    sorted_dir = f"{cache_dir}/{hashlib.sha256(repr(cache_key).encode()).hexdigest()}"
    if not fs.exists(sorted_dir):
        with fs.scratch(cache_dir) as tmp_dir:
            write_sorted_by_key(
                read_parquet(spark, path, schema), key, f"{tmp_dir}/rows", table_bytes
            )
            # Another session may have written the same copy concurrently.
            with suppress(FileExistsError):
                fs.move(f"{tmp_dir}/rows", sorted_dir)
    return read_parquet(spark, sorted_dir, schema)
