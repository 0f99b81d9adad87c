"""Batch jobs that audit the archive, validate it and partition it by invoice day."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
)

from millrace.jobs.invoices.records import FIELDS, invoice_day, problem, cast_fields
from millrace.operators.joins import semi_join
from millrace.storage.catalog import create_partitioned_table, overwrite_partitions
from millrace.storage.folders import save

log = logging.getLogger(__name__)


def audit_loads(archive: DataFrame) -> DataFrame:
    """Count each load's total rows, distinct rows, and rows already present in an earlier load."""
    hashes = archive.select(_hash_line().alias("line"), "p_date")
    hash_counts = hashes.groupBy("line", "p_date").agg(count("*").alias("copies"))
    # Duplicates are already aggregated, so each window partition has at most one row per load.
    seen_earlier = col("p_date") > F.min("p_date").over(Window.partitionBy("line"))
    reloaded = when(seen_earlier, col("copies")).otherwise(0)
    return (
        hash_counts.withColumn("reloaded", reloaded)
        .groupBy("p_date")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            F.sum("reloaded").alias("reloaded_rows"),
        )
    )


def _hash_line() -> Column:
    """Return the SHA-256 hash of a line, to be shuffled instead of its fields.

    Length prefixes distinguish nulls from empty strings and make field boundaries unambiguous.
    Unlike a JSON-based fingerprint, this also distinguishes invalid UTF-8 byte sequences.
    """
    lengths = [coalesce(octet_length(name), lit(-1)) for name in FIELDS]
    digest = unhex(sha2(concat_ws(",", *lengths, *FIELDS), 256))
    # Spark's fast aggregation hash map supports string keys, but not binary keys.
    return digest.cast("string")


def validate(
    lines: DataFrame, valid_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Cast and write valid lines, and quarantine invalid ones unchanged with their ``problem``.

    Both paths must be new. Returns both outputs read back, after reconciling their row counts
    with the input.
    """
    validated = lines.withColumn("problem", problem())
    valid = save(
        cast_fields(validated.filter(col("problem").isNull()).drop("problem")),
        valid_path,
    )
    invalid = save(validated.filter(col("problem").isNotNull()), quarantine_path)
    total = lines.count()
    valid_count = valid.count()
    invalid_count = invalid.count()
    if valid_count + invalid_count != total:
        raise RuntimeError(
            f"{valid_count} valid and {invalid_count} quarantined lines, but {total} came in"
        )
    log.info("validated %d lines and quarantined %d", total, invalid_count)
    return valid, invalid


def create_day_table(archive: DataFrame, table: str, folder: str) -> None:
    """Write the archive as a gzip-compressed catalog table, partitioned by ``invoice_day``."""
    by_day = archive.withColumn("invoice_day", invoice_day())
    create_partitioned_table(by_day, table, folder, "invoice_day", compression="gzip")


def refresh_day_table(
    archive: DataFrame, table: str, load_time: str | None = None
) -> None:
    """Fully overwrite the day partitions affected by a load (default: the latest load)."""
    load_time = load_time or archive.agg(F.max("p_date")).first()[0]
    by_day = archive.withColumn("invoice_day", invoice_day())
    # Safe to broadcast: the number of distinct days is bounded regardless of load size.
    days = broadcast(
        by_day.filter(col("p_date") == load_time).select("invoice_day").distinct()
    )
    overwrite_partitions(semi_join(by_day, days, ["invoice_day"]), table, "invoice_day")
