"""Monitor streaming queries with a periodic heartbeat and stop them as a group."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)

HEARTBEAT_SECONDS = 9.0


class StreamFailed(RuntimeError):
    """Raised when a supervised query terminates with an error."""


def stream_label(query: StreamingQuery) -> str:
    """Return the query's name, or its ID if unnamed, for logs and metrics."""
    return query.name or query.id


def stop_all(spark: SparkSession) -> None:
    """Stop all active queries in the session, including those whose handles were lost."""
    Supervisor(spark.streams.active).stop_all()


class Supervisor:
    """Monitors an application's streaming queries and stops them all on context exit.

    ``on_heartbeat`` is called with the queries on every heartbeat and when a wait completes.
    """

    def __init__(
        self,
        queries: Iterable[StreamingQuery] = (),
        heartbeat_seconds: float = HEARTBEAT_SECONDS,
        on_heartbeat: Callable[[list[StreamingQuery]], None] | None = None,
    ) -> None:
        self.queries = list(queries)
        self._heartbeat_seconds = heartbeat_seconds
        self._on_heartbeat = on_heartbeat or (lambda queries: None)

    def __enter__(self) -> Supervisor:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop_all()

    def add(self, query: StreamingQuery) -> None:
        """Add a query to monitor."""
        self.queries.append(query)

    def wait(self, timeout_seconds: float | None = None) -> None:
        """Wait for all queries to terminate, stopping any still active at the timeout."""
        self._wait_for(StreamingQuery.awaitTermination, timeout_seconds)

    def catch_up(self) -> None:
        """Wait for all queries to process the available input, and leave them running."""
        self._wait_for(StreamingQuery.processAllAvailable, None)

    def stop_all(self) -> None:
        """Stop all active queries, logging each one."""
        for query in self.queries:
            if query.isActive:
                log.info("stopping stream %s", stream_label(query))
                query.stop()

    def _wait_for(
        self, wait_fn: Callable[[StreamingQuery], object], timeout_seconds: float | None
    ) -> None:
        deadline = time.monotonic() + (
            float("inf") if timeout_seconds is None else timeout_seconds
        )
        with ThreadPoolExecutor(max(1, len(self.queries))) as pool:
            future_to_query = {
                pool.submit(wait_fn, query): query for query in self.queries
            }
            pending = set(future_to_query)
            try:
                while pending and (remaining := deadline - time.monotonic()) > 0:
                    self._log_heartbeat()
                    done, _ = wait(
                        pending,
                        min(remaining, self._heartbeat_seconds),
                        FIRST_EXCEPTION,
                    )
                    self._on_heartbeat(self.queries)
                    for future in done:
                        if error := future.exception():
                            label = stream_label(future_to_query[future])
                            log.error("stream %s failed: %s", label, error)
                            raise StreamFailed(
                                f"stream {label} failed: {error}"
                            ) from error
                    pending -= done
            finally:
                if pending:
                    self.stop_all()

    def _log_heartbeat(self) -> None:
        for query in self.queries:
            log.info(
                "heartbeat of stream %s: %s",
                stream_label(query),
                query.status["message"],
            )
