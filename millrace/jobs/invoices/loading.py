"""Four strategies for loading landing files, all of which can share one archive directory.

The archive has one ``p_date=<load time>`` partition per load, and loads never modify each
other's rows.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import check_load_stamp, load_stamp
from millrace.jobs.invoices.records import read_landing_files
from millrace.operators.joins import find_new_rows
from millrace.sources.tables import INVOICE_ARCHIVE
from millrace.storage.filesystem import FileSystem
from millrace.storage.folders import AppendJournal
from millrace.streaming.batches import Batch, for_each_batch
from millrace.streaming.settings import StreamSettings

log = logging.getLogger(__name__)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read all loads, or return an empty DataFrame if nothing has been loaded yet."""
    return _read_archive_paths(
        spark, archive, [archive] if FileSystem(spark).exists(archive) else []
    )


def load_all(
    spark: SparkSession, source: str, archive: str, load_time: str, separator: str = ","
) -> None:
    """Load every file in ``source``.

    Idempotent per ``load_time``: a rerun only completes an unfinished load.
    """
    lines = read_landing_files(spark, source, separator)
    _append_load(AppendJournal(spark), lines, archive, load_time, f"load-{load_time}")


def load_new_rows(
    spark: SparkSession, source: str, archive: str, load_time: str, separator: str = ","
) -> DataFrame:
    """Load and return the distinct lines that are not already in the archive."""
    lines = find_new_rows(
        read_landing_files(spark, source, separator), read_archive(spark, archive)
    )
    paths = _append_load(
        AppendJournal(spark), lines, archive, load_time, f"merge-{uuid.uuid4().hex}"
    )
    return _read_archive_paths(spark, archive, paths)


def load_per_run(
    lines: DataFrame, archive: str, load_time: str, settings: StreamSettings
) -> StreamingQuery:
    """Stream all new lines since the checkpoint into this run's ``load_time`` partition."""
    check_load_stamp(load_time)
    return load_per_batch(lines, archive, settings, clock=lambda: load_time)


def load_per_batch(
    lines: DataFrame,
    archive: str,
    settings: StreamSettings,
    clock: Callable[[], str] = load_stamp,
) -> StreamingQuery:
    """Write each micro-batch to the partition for the load time returned by ``clock``.

    A batch that failed after being written keeps its original load time on retry.
    """

    def process_batch(batch: Batch) -> None:
        _append_load(batch.journal, batch.rows, archive, clock(), batch.tag)

    return for_each_batch(lines, process_batch, settings)


def _append_load(
    journal: AppendJournal, rows: DataFrame, archive: str, load_time: str, tag: str
) -> list[str]:
    with_load_time = rows.withColumn("p_date", lit(check_load_stamp(load_time)))
    log.info("load %s into %s started", load_time, archive)
    paths = journal.append(with_load_time, archive, tag, partition_by=["p_date"])
    log.info("load %s into %s finished", load_time, archive)
    return paths


def _read_archive_paths(
    spark: SparkSession, archive: str, paths: list[str]
) -> DataFrame:
    reader = spark.read.schema(INVOICE_ARCHIVE.schema)
    return (
        reader.option("basePath", archive).parquet(*paths)
        if paths
        else reader.parquet()
    )
