"""Ingest landing files: quarantine, skip or load each line, and record the counts in a ledger."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    equal_null,
    forall,
    isnotnull,
    isnull,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.functions.payloads import fingerprint, has_sound_quoting
from millrace.functions.times import format_load_stamp
from millrace.jobs.invoices.loading import read_archive
from millrace.jobs.invoices.records import FIELDS, LINE_SCHEMA
from millrace.operators.joins import prefilter_for_join
from millrace.sources.files import source_file_name, read_lines_stream, with_fields
from millrace.storage.folders import save
from millrace.storage.workspace import scratch_workspace
from millrace.streaming.batches import Batch, for_each_batch
from millrace.streaming.settings import StreamSettings

LEDGER_SCHEMA = (
    "file_name string, p_date string, "
    "quarantined_rows bigint, known_rows bigint, loaded_rows bigint"
)
QUARANTINE_SCHEMA = "file_name string, line string, reason string"

_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


class IngestPaths(NamedTuple):
    """Output paths for loaded lines, invalid lines and the per-file ledger."""

    archive: str
    quarantine: str
    ledger: str


def watch_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from ``folder`` for :func:`take_in`, using file mtime as ``dropped_at``."""
    lines = read_lines_stream(spark, folder, files_per_batch).withColumn(
        "file_name", source_file_name()
    )
    return lines.withColumn("dropped_at", col("_metadata.file_modification_time"))


def take_in(
    lines: DataFrame,
    targets: IngestPaths,
    settings: StreamSettings,
    separator: str = ",",
) -> StreamingQuery:
    """Load valid lines not already in the archive or an earlier file, partitioned by arrival time.

    The archive is written last, so a retry either classifies lines exactly as the first attempt
    did, or finds all three writes staged and only commits them.
    """

    def process_batch(batch: Batch) -> None:
        spark = batch.rows.sparkSession
        with scratch_workspace(spark) as scratch:
            validated = save(batch.rows, f"{scratch}/checked")
            first_files = _find_first_source_files(
                validated, read_archive(spark, targets.archive)
            )
            joined = validated.join(
                save(first_files, f"{scratch}/firsts"), "fingerprint", "left"
            )
            is_invalid = isnotnull("reason")
            is_valid = isnotnull("fingerprint")
            is_new = equal_null("first_file", "file_name")
            counts = (
                count_if(cond) for cond in (is_invalid, is_valid & ~is_new, is_new)
            )
            ledger = joined.groupBy("file_name", "p_date").agg(*counts)

            quarantined = validated.filter(is_invalid).select(
                *schemas[targets.quarantine].names
            )
            batch.append(quarantined, targets.quarantine)
            batch.append(ledger.toDF(*schemas[targets.ledger].names), targets.ledger)
            new_rows = joined.filter(is_new).select(*FIELDS, "p_date")
            batch.append(new_rows, targets.archive, partition_by=["p_date"])

    schemas = {
        targets.quarantine: StructType.fromDDL(QUARANTINE_SCHEMA),
        targets.ledger: StructType.fromDDL(LEDGER_SCHEMA),
    }
    return for_each_batch(
        _validate_lines(lines, separator), process_batch, settings, folders=schemas
    )


def _validate_lines(lines: DataFrame, separator: str) -> DataFrame:
    """Parse records, setting ``reason`` and ``line`` if invalid, or ``fingerprint`` if valid."""
    is_record = col("is_record")
    is_invalid = isnotnull("reason")
    parsed = with_fields(lines, LINE_SCHEMA, separator)
    return parsed.withColumn("reason", when(is_record, _rejection_reason())).select(
        "file_name",
        "dropped_at",
        format_load_stamp("dropped_at").alias("p_date"),
        *FIELDS,
        "reason",
        when(is_invalid, col("line")).alias("line"),
        when(is_record & ~is_invalid, fingerprint(*FIELDS)).alias("fingerprint"),
    )


def _rejection_reason() -> Column:
    def is_non_numeric(name: str) -> Column:
        return isnull(name) | ~col(name).rlike(_NUMBER_PATTERN)

    return (
        when(~forall("raw_fields", has_sound_quoting), "bad_quoting")
        .when(size("raw_fields") != len(FIELDS), "wrong_field_count")
        .when(is_non_numeric("quantity"), "bad_quantity")
        .when(is_non_numeric("unit_price"), "bad_price")
    )


def _find_first_source_files(validated: DataFrame, archived: DataFrame) -> DataFrame:
    """Return the earliest file (``first_file``) for each ``fingerprint`` not in the archive."""
    valid = validated.dropna(subset="fingerprint")
    existing = prefilter_for_join(archived.select(*FIELDS), valid.select(*FIELDS))
    # Archived rows have null file metadata, so they sort before all incoming rows.
    combined = valid.select("fingerprint", "dropped_at", "file_name").unionByName(
        existing.select(fingerprint(*FIELDS).alias("fingerprint")),
        allowMissingColumns=True,
    )
    first_file = F.min(struct("dropped_at", "file_name"))["file_name"].alias(
        "first_file"
    )
    return combined.groupBy("fingerprint").agg(first_file).dropna()
