"""Inspect predicate pushdown and measure how much data it lets a source skip."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.session import scoped_settings

# Matches a comparison in a scan's PushedFilters, such as "EqualTo(user_id,10)".
_COMPARISON = re.compile(r"\b(\w+)\(`?([\w.]+)`?,")


@dataclass(frozen=True)
class Pushdown:
    """The comparisons on one column that were pushed down to the source."""

    column: str
    comparisons: tuple[str, ...]

    @property
    def applied(self) -> bool:
        """Whether the source filters by this column. :func:`measure_scan` tells if that helps."""
        return bool(self.comparisons)

    def __str__(self) -> str:
        if self.applied:
            return f"the source filters {self.column} by {', '.join(self.comparisons)}"
        return f"the source does not filter {self.column}; every row is read"


@dataclass(frozen=True)
class ScanCost:
    """Row counts for a lookup: total rows in the table, rows matched and rows scanned."""

    table_rows: int
    matched_rows: int
    rows_read: int

    @property
    def speed(self) -> str:
        """A lookup is "fast" if it read at most a quarter of the table, and otherwise "slow"."""
        return "fast" if 4 * self.rows_read <= self.table_rows else "slow"

    def __str__(self) -> str:
        scan_summary = f"read {self.rows_read} of {self.table_rows} rows"
        return (
            f"a {self.speed} lookup: it {scan_summary} and matched {self.matched_rows}"
        )


def get_streaming_plan(query: StreamingQuery) -> str:
    """Return the physical plan of a streaming query's latest micro-batch."""
    with redirect_stdout(io.StringIO()) as output:
        query.explain()
    return output.getvalue()


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``df.explain(mode)`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def inspect_pushdown(df: DataFrame, column: str) -> Pushdown:
    """Return the pushed filters on ``column``, excluding null checks, without running the query."""
    pushed_filters = " ".join(re.findall(r"PushedFilters: (.*)", plan_text(df)))
    comparisons = (
        operator
        for operator, name in _COMPARISON.findall(pushed_filters)
        if name == column
    )
    return Pushdown(column, tuple(dict.fromkeys(comparisons)))


def measure_scan(df: DataFrame, table_rows: int) -> ScanCost:
    """Run a lookup and report the number of rows read according to its scan metrics."""
    # Unlike df.count(), this exposes the executed plan. AQE would hide the scans in query stages.
    count_df = df.groupBy().count()
    with scoped_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        [[matched_rows]] = count_df.collect()
    scans = count_df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (
        scans.apply(index).metrics().get("numOutputRows")
        for index in range(scans.size())
    )
    rows_read = sum(metric.get().value() for metric in metrics if metric.isDefined())
    return ScanCost(table_rows, matched_rows, rows_read)
