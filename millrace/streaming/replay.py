"""Replay historical tables through streaming jobs, for backfills and dry runs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import replace
from datetime import date, datetime
from enum import Enum
from functools import cached_property, reduce
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import utc_day
from millrace.session import get_parallelism, partitions_for
from millrace.sources.tables import Table
from millrace.storage.filesystem import FileSystem
from millrace.storage.folders import read_folder
from millrace.storage.keyed import KeyedTable
from millrace.storage.workspace import create_workspace
from millrace.streaming import sinks
from millrace.streaming.inbox import Inbox, staged_deliveries
from millrace.streaming.settings import (
    AS_SOON_AS_POSSIBLE,
    UNTIL_CAUGHT_UP,
    StreamSettings,
)
from millrace.streaming.supervisor import Supervisor

# Approximate row limit per task in a batch, because state is only evicted between batches.
BATCH_ROWS_PER_TASK = 1_000_000

_LARGE_BATCH_STATE_CONF = {
    # A batch updates most of the state, so a changelog would be as large as a snapshot, and a
    # restart would have to replay it row by row.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    # Without compaction, every later scan has to skip the tombstones of all evicted rows.
    "spark.sql.streaming.stateStore.rocksdb.compactOnCommit": "true",
}

Job = Callable[..., StreamingQuery]
Transform = Callable[..., DataFrame]


class StateGrowth(Enum):
    """How a job's state grows. Values are approximate bytes of state per input row."""

    NONE = 0
    PER_WINDOW = 2
    PER_KEY = 100


class Replay:
    """A replay of historical tables, with a workspace for its outputs and checkpoints.

    A *transform* takes one stream per table as its first arguments and returns a stream. A *job*
    takes the same arguments plus a ``settings`` keyword, and returns the query it started.

    ``state`` is used to estimate the job's state size for the tables. A job with per-key state
    reads them in arrival-time ranges sized to fit ``BATCH_ROWS_PER_TASK``, so its peak state size
    does not grow with the length of the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        *tables: Table,
        state: StateGrowth = StateGrowth.NONE,
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._tables = tables
        self._state = state
        self._files = FileSystem(spark)
        self._workspace = create_workspace(spark)
        self._restart_seconds: set[float] = set()

    def restarted(self, at: datetime | None = None) -> Replay:
        """Schedule a job restart once the rows that arrived before ``at`` are processed.

        Defaults to the midpoint between the first arrival and the earliest end of any table. A
        checkpoint stores only the slowest input's watermark, so an input with no rows after the
        restart would stall the watermark permanently.
        """
        self._restart_seconds.add(at.timestamp() if at else self._extent.half_way)
        return self

    def output(self, name: str) -> str:
        """Return a path in the replay's workspace."""
        return f"{self._workspace}/{name}"

    def settings(
        self, name: str | None = None, trigger: str = UNTIL_CAUGHT_UP
    ) -> StreamSettings:
        """Build stream settings with a separate checkpoint for each name."""
        settings = StreamSettings(
            self.output(f"checkpoints/{name or 'stream'}"), trigger, name
        )
        if self._state is StateGrowth.NONE:
            return settings
        return replace(
            settings,
            state_partitions=partitions_for(
                self._spark, self._extent.rows * self._state.value
            ),
            spark_settings=_LARGE_BATCH_STATE_CONF,
        )

    def runs(self) -> Iterator[list[DataFrame]]:
        """Yield the input streams for each job run, one per table, without copying any data."""
        boundaries = sorted(self._restart_seconds.union(self._batch_bounds()))
        if not boundaries:
            yield [table.stream(self._spark, self._data_dir) for table in self._tables]
            return
        empty_dir = self._files.new_folder(self._workspace, "empty")
        for num_active in range(1, len(boundaries) + 2):
            yield [
                self._in_spans(table, boundaries, num_active, empty_dir)
                for table in self._tables
            ]

    def catch_up(self, job: Job, *args: Any, **kwargs: Any) -> None:
        """Start a job with the given arguments and wait until it has processed its input."""
        kwargs.setdefault("settings", self.settings())
        Supervisor([job(*args, **kwargs)]).wait()

    def run(self, job: Job, *args: Any, **kwargs: Any) -> None:
        """Run a job over the tables."""
        for streams in self.runs():
            self.catch_up(job, *streams, *args, **kwargs)

    def appended(self, transform: Transform, *args: Any) -> DataFrame:
        """Stream the tables through a transform, append to Parquet and return the result."""
        folder = self.output("rows")
        for streams in self.runs():
            self.catch_up(sinks.to_parquet, transform(*streams, *args), folder)
        return read_folder(self._spark, folder)

    def upserted(
        self, transform: Transform, *args: Any, keys: Sequence[str]
    ) -> DataFrame:
        """Stream the tables through an aggregation, upsert by ``keys`` and return the result."""
        table = KeyedTable(self._spark, self.output("table"), keys)
        for streams in self.runs():
            self.catch_up(sinks.to_keyed_table, transform(*streams, *args), table)
        return table.read()

    def daily_deliveries(
        self, columns: Sequence[str] = ("*",)
    ) -> AbstractContextManager[Inbox]:
        """Stage a temporary copy of the single table's ``columns``, one delivery per UTC day."""
        [table] = self._tables
        df = table.read(self._spark, self._data_dir)
        return staged_deliveries(
            df.select(*columns, utc_day(table.arrival).alias("delivery"))
        )

    def run_day_by_day(
        self,
        *jobs: Job,
        columns: Sequence[str] = ("*",),
        after_day: Callable[..., None] = lambda day, *queries: None,
    ) -> None:
        """Run jobs concurrently on the same :meth:`daily_deliveries`, released one at a time.

        Once all jobs have processed a delivery, ``after_day`` is called with its date and their
        queries. Only then is the next delivery released.
        """
        [table] = self._tables
        with self.daily_deliveries(columns) as inbox, Supervisor() as supervisor:
            stream = table.watch(self._spark, inbox.folder).select(*columns)
            settings = self.settings(trigger=AS_SOON_AS_POSSIBLE)
            for index, job in enumerate(jobs):
                job_settings = replace(
                    settings, checkpoint=f"{settings.checkpoint}-{index}"
                )
                supervisor.add(job(stream, settings=job_settings))
            for day in inbox.one_by_one():
                supervisor.catch_up()
                after_day(date.fromisoformat(day), *supervisor.queries)

    def _in_spans(
        self, table: Table, boundaries: Sequence[float], num_active: int, empty_dir: str
    ) -> DataFrame:
        """Union one source per arrival-time range. Only the checkpoint tracks what was consumed."""
        arrival = col(table.arrival)
        timestamps = [
            timestamp_micros(lit(round(second * 1_000_000))) for second in boundaries
        ]
        filters = [
            arrival < timestamps[0],
            *(
                (arrival >= start) & (arrival < end)
                for start, end in pairwise(timestamps)
            ),
            (arrival >= timestamps[-1]) | arrival.isNull(),
        ]
        paths = [table.path(self._data_dir)] * num_active + [empty_dir] * (
            len(filters) - num_active
        )
        sources = (table.watch(self._spark, path) for path in paths)
        return reduce(DataFrame.union, map(DataFrame.where, sources, filters))

    def _batch_bounds(self) -> list[int]:
        """Return epoch-second boundaries of evenly sized batches, up to the earliest table end."""
        if self._state is not StateGrowth.PER_KEY:
            return []
        num_batches = math.ceil(
            self._extent.rows / (BATCH_ROWS_PER_TASK * get_parallelism(self._spark))
        )
        if num_batches <= 1:
            return []
        quantiles = [index / num_batches for index in range(1, num_batches)]
        arrivals_df = reduce(DataFrame.union, self._arrival_seconds())
        [boundaries] = arrivals_df.agg(percentile_approx("second", quantiles)).first()
        return [
            boundary for boundary in boundaries if boundary <= self._extent.first_end
        ]

    def _arrival_seconds(self) -> Iterator[DataFrame]:
        for table in self._tables:
            df = table.read(self._spark, self._data_dir)
            yield df.select(unix_seconds(table.arrival).alias("second"))

    @cached_property
    def _extent(self) -> Row:
        """The total row count, plus the earliest table end and midpoint to it in epoch seconds."""
        table_stats = [
            df.agg(count("*"), F.min("second"), F.max("second")).toDF(
                "rows", "start", "end"
            )
            for df in self._arrival_seconds()
        ]
        midpoint = coalesce((F.min("start") + F.min("end")) / 2, lit(0))
        extent_df = reduce(DataFrame.union, table_stats).agg(
            F.sum("rows"), F.min("end"), midpoint
        )
        return extent_df.toDF("rows", "first_end", "half_way").first()
