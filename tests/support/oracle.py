"""Helpers for comparing DataFrames with DuckDB reference results over the same tables."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.support.rows import collect_tuples


def fetch_sql_rows(sql: str, data_dir: str, *columns: str) -> list[tuple]:
    """Run ``sql`` on the tables in ``data_dir`` and return normalized rows.

    If given, ``columns`` are SQL expressions to select from the query result.
    """
    _, rows = _execute(f"SELECT {', '.join(columns) or '*'} FROM ({sql})", data_dir)
    return [_normalize_value(row) for row in rows]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB result of ``sql``.

    Row order is ignored, and doubles are compared to nine significant digits.
    """
    columns, expected_rows = _execute(sql, data_dir)
    assert df.columns == columns
    actual, expected = (
        Counter(map(_normalize_value, rows))
        for rows in (collect_tuples(df), expected_rows)
    )
    assert {"extra": actual - expected, "missing": expected - actual} == {
        "extra": {},
        "missing": {},
    }


def _execute(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _normalize_value(value: object) -> object:
    if isinstance(value, tuple | list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    return f"{value:.9g}" if isinstance(value, float) else value
