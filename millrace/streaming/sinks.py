"""Streaming sinks. Each sink starts its stream and returns the running query."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, lit, raise_error
from pyspark.sql.streaming import StreamingQuery

from millrace.session import cached
from millrace.sources.topics import Broker
from millrace.storage.catalog import register_parquet
from millrace.storage.filesystem import FileSystem
from millrace.storage.folders import declare_schema
from millrace.storage.keyed import KeyedTable, UpsertTable
from millrace.streaming.batches import Batch, for_each_batch, create_stream_writer
from millrace.streaming.settings import StreamSettings

log = logging.getLogger(__name__)


def to_console(
    stream: DataFrame,
    settings: StreamSettings,
    mode: str = "append",
    truncate: bool = True,
    rows_shown: int = 20,
) -> StreamingQuery:
    """Print the first rows of each batch.

    Spark's built-in console sink collects the entire batch to the driver just to print a few rows.
    This sink keeps the batch on the executors, so it works for streams of any size.
    """

    def show_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            # count() evaluates the whole batch, which a stateful stream needs to commit its state.
            print(f"Batch {batch_id}: {cached_df.count()} rows")
            cached_df.show(rows_shown, truncate)

    return settings.start(
        stream.sparkSession, create_stream_writer(stream, mode).foreachBatch(show_batch)
    )


def to_memory(
    stream: DataFrame, settings: StreamSettings, mode: str = "append"
) -> StreamingQuery:
    """Write to an in-memory view named after the stream. Use :func:`to_live_table` at scale."""
    return settings.start(
        stream.sparkSession, create_stream_writer(stream, mode).format("memory")
    )


def to_parquet(
    stream: DataFrame,
    folder: str,
    settings: StreamSettings,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append using Spark's file sink, whose metadata log exposes only committed batches."""
    spark = stream.sparkSession
    writer = (
        create_stream_writer(stream, "append").format("parquet").option("path", folder)
    )
    stream_id = settings.claim_checkpoint(spark)
    # The sink skips batch IDs it has already committed, so a second stream would lose rows.
    if FileSystem(spark).remember(f"{folder}/_writer", lambda: stream_id) != stream_id:
        raise ValueError(f"{folder} is written by a stream with another checkpoint")
    declare_schema(spark, folder, stream.schema)
    return settings.start(spark, writer.partitionBy(*partition_by))


def to_folder(
    stream: DataFrame,
    folder: str,
    settings: StreamSettings,
    partition_by: Sequence[str] = (),
    mode: str = "append",
    with_batch_id: bool = False,
) -> StreamingQuery:
    """Append to a plain Parquet directory with exactly-once semantics.

    Unlike :func:`to_parquet`, this keeps no metadata log, so the directory can be compacted while
    the stream runs and shared with other writers. A batch becomes visible file by file.
    """

    def add_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return (
            df.withColumn("batch_id", lit(batch_id).cast("long"))
            if with_batch_id
            else df
        )

    def append_batch(batch: Batch) -> None:
        batch.append(add_batch_id(batch.rows, batch.id), folder, partition_by)

    return for_each_batch(
        stream, append_batch, settings, mode, {folder: add_batch_id(stream, 0).schema}
    )


def to_routes(
    stream: DataFrame,
    column: str,
    routes: Sequence[str],
    folder: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Write each batch to ``column=route`` partitions, dropping rows that match no route.

    All routes are written and counted in a single pass, so no caching is needed.
    """

    def write_batch(batch: Batch) -> None:
        observation = Observation()
        counts = [count_if(col(column) == route).alias(route) for route in routes]
        batch.append(batch.rows.observe(observation, *counts), folder, [column])
        for route, row_count in observation.get.items():
            log.info(
                "batch %d: %d rows in %s/%s=%s",
                batch.id,
                row_count,
                folder,
                column,
                route,
            )

    routed_df = stream.filter(col(column).isin(*routes))
    return for_each_batch(
        routed_df, write_batch, settings, folders={folder: stream.schema}
    )


def to_live_table(
    stream: DataFrame, table: str, folder: str, settings: StreamSettings
) -> StreamingQuery:
    """Append to a catalog table that can be queried with SQL during and after the stream's run."""
    spark = stream.sparkSession

    def append_batch(batch: Batch) -> None:
        batch.append(batch.rows, folder)
        spark.catalog.refreshTable(table)

    FileSystem(spark).ensure_folder(folder)
    register_parquet(spark, table, folder, stream.schema)
    return for_each_batch(
        stream, append_batch, settings, folders={folder: stream.schema}
    )


def to_keyed_table(
    stream: DataFrame, table: UpsertTable, settings: StreamSettings
) -> StreamingQuery:
    """Upsert the new and updated rows from each batch."""
    table.declare(stream.schema)
    return for_each_batch(
        stream, lambda batch: table.upsert(batch.rows, batch.tag), settings, "update"
    )


def to_snapshot(
    stream: DataFrame, table: KeyedTable, settings: StreamSettings
) -> StreamingQuery:
    """Overwrite the table with the complete aggregation result after each batch."""
    table.declare(stream.schema)
    return for_each_batch(
        stream, lambda batch: table.replace(batch.rows, batch.tag), settings, "complete"
    )


def to_topic(
    stream: DataFrame,
    broker: Broker,
    settings: StreamSettings,
    topic: str | None = None,
    unsent: str | None = None,
) -> StreamingQuery:
    """Publish each row's ``key`` and ``value`` to ``topic``, defaulting to its topic column.

    Rows with a null value or topic cannot be published. They are written unchanged to the
    dead-letter directory ``unsent``; if it is not set, they fail the stream.
    """
    as_messages(stream, topic)
    is_valid = (
        col("value").isNotNull() & (lit(topic) if topic else col("topic")).isNotNull()
    )

    def publish_batch(batch: Batch) -> None:
        if unsent is None:
            broker.send(as_messages(batch.rows, topic), batch.tag)
            return
        with cached(batch.rows) as cached_df:
            batch.append(cached_df.filter(~is_valid), unsent)
            broker.send(as_messages(cached_df.filter(is_valid), topic), batch.tag)

    folders = None if unsent is None else {unsent: stream.schema}
    return for_each_batch(stream, publish_batch, settings, folders=folders)


def as_messages(df: DataFrame, topic: str | None = None) -> DataFrame:
    """Validate rows for publishing and project them to ``topic``, ``key`` and ``value``."""
    dtypes = dict(df.dtypes)
    if "value" not in dtypes:
        raise ValueError("messages need a value column")
    for name in ("key", "value"):
        if dtypes.get(name, "binary") not in ("string", "binary"):
            raise ValueError(
                f"the {name} of a message must be text or bytes, not {dtypes[name]}"
            )
    if not topic and dtypes.get("topic") != "string":
        raise ValueError("messages need a topic setting or a topic column of text")
    topic_col = lit(topic) if topic else col("topic")
    return df.select(
        coalesce(topic_col, raise_error("a message has no topic")).alias("topic"),
        (col("key") if "key" in dtypes else lit(None)).cast("binary").alias("key"),
        coalesce("value", raise_error("a message has no value"))
        .cast("binary")
        .alias("value"),
    )
