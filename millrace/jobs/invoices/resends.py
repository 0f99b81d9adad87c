"""Detect duplicate files that a shop has resent under a different name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, min_by, struct, trim, xxhash64

_CONTENT_KEYS = ("line_count", "digest")


def find_duplicate_files(raw_lines: DataFrame) -> DataFrame:
    """Return files whose content duplicates an earlier file, along with that ``original_file``.

    Line order, headers and blank lines are ignored. Each file's 128-bit digest is built by summing
    line hashes, which allows partial aggregation, so no task has to collect a whole file.
    """
    lines = raw_lines.filter((col("line_no") > 1) & (trim("line_text") != ""))
    hash_sums = [
        F.sum(xxhash64(lit(seed), "line_text").cast("decimal(28,0)")) for seed in (0, 1)
    ]
    files = lines.groupBy("file_name").agg(
        F.min("dropped_at").alias("dropped_at"),
        count("*").alias("line_count"),
        array(*hash_sums).alias("digest"),
    )
    original_file = min_by("file_name", struct("dropped_at", "file_name")).alias(
        "original_file"
    )
    return (
        files.join(
            files.groupBy(*_CONTENT_KEYS).agg(original_file), list(_CONTENT_KEYS)
        )
        .filter(col("file_name") != col("original_file"))
        .select("file_name", "dropped_at", "line_count", "original_file")
    )
