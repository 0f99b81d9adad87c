"""Streaming test helpers for supplying input, awaiting queries and injecting failures."""

import os
import time
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.sources.files import read_parquet_stream
from millrace.sources.topics import RECORD_SCHEMA
from millrace.storage.filesystem import FileSystem
from millrace.streaming.settings import StreamSettings
from tests.support.rows import make_arrow_table


class SimulatedCrash(BaseException):
    """A simulated process crash that bypasses cleanup in ``except Exception`` handlers."""


class Feed:
    """A streaming source folder that tests populate one Parquet file at a time."""

    def __init__(
        self, spark: SparkSession, folder: Path, schema: str = RECORD_SCHEMA
    ) -> None:
        folder.mkdir()
        self.path = str(folder)
        self._spark = spark
        self._schema = schema
        self._numbers = count()

    def add(self, rows: Iterable[Sequence]) -> "Feed":
        file_index = next(self._numbers)
        staging_path = Path(self.path, f"_{file_index}")
        parquet.write_table(make_arrow_table(self._schema, rows), staging_path)
        # The file source orders files by modification time, so each needs a distinct mtime.
        os.utime(staging_path, (time.time() + file_index,) * 2)
        staging_path.rename(staging_path.with_name(f"{file_index}.parquet"))
        return self

    def stream(self, files_per_batch: int | None = 1) -> DataFrame:
        return read_parquet_stream(
            self._spark, self.path, self._schema, files_per_batch
        )


def await_termination(query: StreamingQuery) -> StreamingQuery:
    """Wait for a self-terminating streaming query to finish, failing on timeout."""
    assert query.awaitTermination(120)
    return query


def state_rows(query: StreamingQuery) -> int:
    """Return the total state row count across all stateful operators after the last batch."""
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def drop_last_commit(settings: StreamSettings) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(settings.checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


@contextmanager
def failing_move(number: int, error: BaseException, into: str = "") -> Iterator[None]:
    """Raise ``error`` on the ``number``-th rename (zero-based) to a path containing ``into``."""
    original_move = FileSystem.move
    match_counter = count()

    def move_or_fail(fs: FileSystem, source: str, target: str) -> None:
        if into in target and next(match_counter) == number:
            raise error
        original_move(fs, source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FileSystem, "move", move_or_fail)
        yield
