"""Rebuild CSV files in a landing directory from their recorded lines."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    format_string,
    regexp_extract,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

from millrace.functions.times import utc_day
from millrace.jobs.invoices.records import HEADER
from millrace.operators.ordering import with_position
from millrace.session import splitting_skewed_joins
from millrace.sources.files import percent_decode
from millrace.storage.folders import save
from millrace.storage.workspace import scratch_workspace
from millrace.streaming.inbox import Inbox, staged_deliveries

LINES_PER_PART = 1_000_000

# Unlike the text writer, the CSV writer can add a header to every file. Its special characters
# are set to ones that never occur in a line, so a single column is written verbatim.
_RAW_LINE_CSV_OPTIONS = {
    "header": "true",
    "sep": "\r",
    "comment": "\n",
    "quote": "\uffff",
    "escape": "\uffff",
    "escapeQuotes": "false",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def stage_recorded_lines(
    recorded: DataFrame, delivery: Column
) -> AbstractContextManager[Inbox]:
    """Stage the recorded lines by ``delivery``, without preserving source file boundaries.

    Each task writes its part of a delivery as a file with a header. This avoids a shuffle, so
    one very large source file costs no more than many small ones.
    """
    lines = recorded.filter(col("line_no") > 1)
    labelled = lines.select(col("line_text").alias(HEADER), delivery.alias("delivery"))
    return staged_deliveries(labelled, "csv", _RAW_LINE_CSV_OPTIONS)


@contextmanager
def dropped_files(
    recorded: DataFrame,
    files_per_delivery: int | None = None,
    lines_per_part: int = LINES_PER_PART,
) -> Iterator[Inbox]:
    """Stage whole recorded files in arrival order, in groups of ``files_per_delivery``.

    By default each delivery contains one day's files. Each file becomes a directory of part files,
    each with a header, so that large files can be written and read in parallel.
    """
    lines = recorded.select("file_name", when(col("line_no") > 1, col("line_text")))
    # Keep the header row as a blank line so that files without records are still staged.
    lines = lines.toDF("file_name", "line_text").fillna(" ", "line_text")
    files = recorded.groupBy("file_name").agg(F.min("dropped_at").alias("dropped_at"))
    with ExitStack() as stack:
        scratch = stack.enter_context(scratch_workspace(recorded.sparkSession))
        delivery = utc_day("dropped_at")
        if files_per_delivery is not None:
            files = with_position(
                files, ["dropped_at", "file_name"], "place", f"{scratch}/order"
            )
            delivery = format_string(
                "%012d", floor((col("place") - 1) / files_per_delivery)
            )
        labelled = lines.join(save(files, f"{scratch}/files"), "file_name").select(
            col("line_text").alias(HEADER),
            delivery.alias("delivery"),
            concat_ws("_", unix_micros("dropped_at"), "file_name").alias("file"),
        )
        options = {**_RAW_LINE_CSV_OPTIONS, "maxRecordsPerFile": str(lines_per_part)}
        by_file = labelled.hint("rebalance", "file")
        with splitting_skewed_joins(recorded.sparkSession):
            inbox = stack.enter_context(
                staged_deliveries(by_file, "csv", options, ["file"])
            )
        yield inbox


def with_file_metadata(lines: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``dropped_at`` columns to lines read from :func:`dropped_files`."""
    folder = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    micros, name = (
        regexp_extract(folder, "file=([^_]*)_(.*)", group) for group in (1, 2)
    )
    # The name was percent-encoded twice: once for the partition directory and once for the URI.
    file_name = percent_decode(percent_decode(name))
    dropped_at = timestamp_micros(micros.cast("bigint"))
    return lines.withColumns({"file_name": file_name, "dropped_at": dropped_at})
