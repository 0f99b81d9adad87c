"""Helpers for converting between Python values and small test DataFrames."""

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MIDNIGHT = datetime(2024, 3, 1, tzinfo=UTC)
MINUTE, HOUR, DAY = 60, 3600, 86_400


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``MIDNIGHT``, the boundary all windows align to."""
    return MIDNIGHT + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pyarrow.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pyarrow.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples with timezone-aware timestamps, optionally selecting ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Collect rows into a multiset for comparisons that ignore order but count duplicates."""
    return Counter(
        collect_tuples(rows, *columns) if isinstance(rows, DataFrame) else rows
    )


def values(df: DataFrame, column: str) -> list:
    """Return a column's values in ascending order, with nulls last."""
    return sorted(
        (value for [value] in collect_tuples(df, column)), key=lambda v: (v is None, v)
    )


def record(
    offset: int,
    value: dict | bytes | None = None,
    received: float = 0,
    sent: float | None = None,
    partition: int = 0,
    key: bytes | None = None,
) -> tuple:
    """Build a topic record, serializing a dict ``value`` as JSON.

    ``received`` and ``sent`` are seconds after ``MIDNIGHT`` (see :func:`at`).
    """
    payload = json.dumps(value).encode() if isinstance(value, dict) else value
    sent_at = at(received if sent is None else sent)
    return partition, offset, "tips", key, payload, sent_at, 0, at(received)
