"""In-place compaction of small Parquet files into fewer, larger ones."""

from __future__ import annotations

import json
import logging
import math
import posixpath
import uuid
from itertools import compress
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from millrace.session import MIB, run_concurrently
from millrace.storage.filesystem import FileSystem
from millrace.storage.folders import FILE_SINK_LOG, save

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * MIB

_WORK_FOLDER = "_compaction"
_COPY = f"{_WORK_FOLDER}/copy"
_MANIFEST = f"{_WORK_FOLDER}/replaces.json"


def compact_folder(
    spark: SparkSession,
    folder: str,
    backup: str,
    file_bytes: int = TARGET_FILE_BYTES,
    stream_finished: bool = False,
) -> bool:
    """Compact a folder into at most ``ceil(bytes / file_bytes)`` files; return True if rewritten.

    The output is staged in a hidden subfolder and its row count is validated. A manifest then
    records the files to replace, the new files are moved in, and only then are the originals moved
    to ``backup``, where they are retained. Rows are never missing, but an interrupted swap leaves
    duplicates until the next run completes it. Concurrently appended files are not touched.

    A file sink's commit log would not list the new files, so a sink's output is compacted only
    with ``stream_finished`` and becomes a plain Parquet folder afterwards.
    """
    if file_bytes <= 0:
        raise ValueError("the target file size must be positive")
    _validate_backup_path(backup, folder)
    fs = FileSystem(spark)
    _complete_file_swap(fs, folder, backup)

    originals = fs.data_files(folder)
    if any("/" in path for path in originals):
        raise ValueError(f"{folder} has sub-folders; compact its partitions instead")
    file_count = math.ceil(sum(originals.values()) / file_bytes)
    if len(originals) <= file_count:
        return False

    if fs.exists(f"{folder}/{FILE_SINK_LOG}") and not stream_finished:
        raise ValueError(
            f"{folder} belongs to a file sink that could not resume afterwards"
        )
    df = _read_listed_files(spark, folder, originals)

    fs.create_folder(f"{folder}/{_WORK_FOLDER}")
    try:
        row_count = save(df.coalesce(file_count), f"{folder}/{_COPY}").count()
        if row_count != (expected := df.count()):
            raise RuntimeError(
                f"the copy of {folder} has {row_count} rows instead of {expected}"
            )
    except Exception:
        fs.discard(f"{folder}/{_WORK_FOLDER}")
        raise
    fs.write_text(f"{folder}/{_MANIFEST}", json.dumps(list(originals)))
    _complete_file_swap(fs, folder, backup)
    log.info(
        "compacted %s: %d rows, %d files into %d",
        folder,
        row_count,
        len(originals),
        file_count,
    )
    return True


def compact_partitions(
    spark: SparkSession,
    folder: str,
    column: str,
    before: str,
    backup: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> list[str]:
    """Compact the ``column=value`` partitions whose value sorts before ``before``.

    A stream may keep appending concurrently. Returns the partition values that were compacted.
    """
    _validate_backup_path(backup, folder)
    fs = FileSystem(spark)
    if fs.exists(f"{folder}/{FILE_SINK_LOG}"):
        raise ValueError(
            f"{folder} belongs to a file sink, whose log would hide compacted files"
        )
    partitions = (name.partition("=") for name in fs.names(folder))
    eligible_values = [
        value for key, _, value in partitions if key == column and value < before
    ]

    def compact(value: str) -> bool:
        name = f"{column}={value}"
        return compact_folder(spark, f"{folder}/{name}", f"{backup}/{name}", file_bytes)

    return list(
        compress(eligible_values, run_concurrently(spark, compact, eligible_values))
    )


def _validate_backup_path(backup: str, folder: str) -> None:
    if PurePosixPath(backup).is_relative_to(folder):
        raise ValueError(
            f"the backup {backup} lies in {folder}, where its rows would count twice"
        )


def _read_listed_files(
    spark: SparkSession, folder: str, listed: dict[str, int]
) -> DataFrame:
    """Read the folder, respecting any file sink log and excluding files not in ``listed``."""
    reader = spark.read.option("mergeSchema", "true")
    df = reader.parquet(folder)
    input_files = df.inputFiles()
    selected = [
        path for path in input_files if unquote(posixpath.basename(path)) in listed
    ]
    return (
        df
        if len(selected) == len(input_files)
        else reader.parquet(*map(unquote, selected))
    )


def _complete_file_swap(fs: FileSystem, folder: str, backup: str) -> None:
    """Apply the file swap recorded in the manifest, if any, and clean up the staging folder."""
    staging_dir = f"{folder}/{_WORK_FOLDER}"
    backup_dir = f"{backup}/{uuid.uuid4().hex}"
    if not fs.exists(staging_dir):
        return
    if fs.exists(f"{folder}/{_MANIFEST}"):
        fs.move_content(f"{folder}/{_COPY}", folder)
        if fs.exists(f"{folder}/{FILE_SINK_LOG}"):
            fs.move(f"{folder}/{FILE_SINK_LOG}", f"{backup_dir}/{FILE_SINK_LOG}")
        replaced_files = set(json.loads(fs.read_text(f"{folder}/{_MANIFEST}")))
        remaining_files = [name for name in fs.names(folder) if name in replaced_files]
        fs.ensure_folder(backup_dir)
        fs.move_all(
            [(f"{folder}/{name}", f"{backup_dir}/{name}") for name in remaining_files]
        )
    if fs.owns(staging_dir):
        fs.discard(staging_dir)
    else:
        # Back up an interrupted run's staging folder alongside the original files.
        fs.move(staging_dir, f"{backup_dir}/{_WORK_FOLDER}")
