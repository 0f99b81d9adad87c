"""Batch and streaming readers for directories of CSV or Parquet files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy
import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    get,
    lit,
    replace,
    trim,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from millrace.functions.payloads import split_csv_line, unquote_field
from millrace.storage.filesystem import FileSystem

# By default, a file stream ignores files over a week older than the newest one, so a file copied
# in with its original modification time could be silently skipped.
_ANY_FILE_AGE = "36500d"


def read_csv(
    spark: SparkSession, folder: str, schema: str, separator: str = ","
) -> DataFrame:
    """Recursively read CSV files as one record per line, skipping headers and blank lines.

    Empty and missing fields become null. Any number of extra fields is ignored.
    """
    lines_df = _with_is_record(spark.read.text(folder, recursiveFileLookup=True))
    return _parse_records(lines_df, _require_schema(schema), separator)


def read_csv_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int | None = None,
    separator: str = ",",
) -> DataFrame:
    """Streaming version of :func:`read_csv` that processes each file once, oldest first."""
    return _parse_records(
        read_lines_stream(spark, folder, files_per_batch),
        _require_schema(schema),
        separator,
    )


def read_lines_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each ``line`` of the files, with ``is_record`` false for headers and blank lines."""
    reader = spark.readStream.options(**file_stream_options(files_per_batch))
    return _with_is_record(reader.text(folder, recursiveFileLookup=True))


def with_fields(lines_df: DataFrame, schema: str, separator: str) -> DataFrame:
    """Split ``line`` into ``raw_fields`` and add the typed columns defined by ``schema``."""
    parsed_schema = StructType.fromDDL(schema)
    raw_fields = split_csv_line(col("line"), len(parsed_schema), separator)
    typed_cols = {
        field.name: unquote_field(get("raw_fields", index)).try_cast(field.dataType)
        for index, field in enumerate(parsed_schema)
    }
    # Wrapping the split in a generator evaluates it once, rather than once per filter on a field.
    return lines_df.withColumn("raw_fields", explode(array(raw_fields))).withColumns(
        typed_cols
    )


def _parse_records(lines_df: DataFrame, schema: str, separator: str) -> DataFrame:
    records_df = with_fields(lines_df.filter("is_record"), schema, separator)
    return records_df.select(*StructType.fromDDL(schema).names)


def _with_is_record(text_df: DataFrame) -> DataFrame:
    """Flag each line as a record unless it is a file header, is empty or contains only spaces.

    Spark's CSV reader would also skip tab-only lines and fail on lines with too many fields. The
    text reader has no line numbers, so headers are detected by a change of source file between
    consecutive lines. Only one integer per line is sent to Python for this check.
    """

    @arrow_udf("boolean")
    def is_header(batches: Iterator[pyarrow.Array]) -> Iterator[pyarrow.Array]:
        file_hashes = numpy.zeros(1, numpy.int64)
        for batch in batches:
            file_hashes = numpy.append(file_hashes[-1], batch.to_numpy())
            yield pyarrow.array(
                (file_hashes[1:] != file_hashes[:-1]) & (file_hashes[1:] != 0)
            )

    in_first_split = col("_metadata.file_block_start") == 0
    file_hash = when(in_first_split, xxhash64("_metadata.file_path")).otherwise(0)
    is_record = ~is_header.asNondeterministic()(file_hash) & (trim("value") != "")
    return text_df.select(col("value").alias("line"), is_record.alias("is_record"))


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet from a file, a glob pattern or, recursively, a directory."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of :func:`read_parquet` that processes each file once, oldest first."""
    if FileSystem(spark).is_file(path):
        # File streams require a directory or a glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(_require_schema(schema)).option(
        "recursiveFileLookup", "true"
    )
    return reader.options(**file_stream_options(files_per_batch)).parquet(path)


def source_file_name() -> Column:
    """Return the name of each row's source file."""
    return percent_decode(col("_metadata.file_name"))


def percent_decode(encoded_path: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def _require_schema(schema: str) -> str:
    if not schema:
        raise ValueError(
            "a schema must be declared; it is never inferred from the files"
        )
    return schema


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Build file stream options that accept files of any age and optionally cap the batch size."""
    options = {"maxFileAge": _ANY_FILE_AGE}
    if files_per_batch is not None:
        if files_per_batch < 1:
            raise ValueError("a batch must be allowed at least one file")
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return options
