"""Lookups on a keyed table. Each logs whether its filter is pushed down to the source."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from millrace.plans.pushdown import inspect_pushdown

log = logging.getLogger(__name__)


def where_equal(df: DataFrame, column: str, raw_value: str) -> DataFrame:
    """Return the rows where ``column`` equals a value given as a string.

    The value is cast to the column's type, because casting the column would prevent predicate
    pushdown. A value that cannot be cast matches no rows.
    """
    value = lit(raw_value).try_cast(df.schema[column].dataType)
    return _report_lookup(df.filter(col(column) == value), column)


def where_between(
    df: DataFrame, view: str, column: str, low: int, high: int
) -> DataFrame:
    """Register ``df`` as the temp view ``view`` and select an inclusive range."""
    return _select(
        df, view, column, "BETWEEN :low AND :high", {"low": low, "high": high}
    )


def where_in(df: DataFrame, view: str, column: str, values: Sequence[int]) -> DataFrame:
    """Register ``df`` as the temp view ``view`` and select the rows matching any of ``values``."""
    params = {f"value_{i}": value for i, value in enumerate(values or [None])}
    return _select(
        df, view, column, f"IN ({', '.join(':' + name for name in params)})", params
    )


def _select(
    df: DataFrame, view: str, column: str, predicate: str, params: dict
) -> DataFrame:
    df.createOrReplaceTempView(view)
    statement = f"SELECT * FROM IDENTIFIER(:view) WHERE IDENTIFIER(:column) {predicate}"
    result_df = df.sparkSession.sql(
        statement, args={"view": view, "column": column, **params}
    )
    return _report_lookup(result_df, column)


def _report_lookup(df: DataFrame, column: str) -> DataFrame:
    report = inspect_pushdown(df, column)
    log.log(logging.INFO if report.applied else logging.WARNING, "%s", report)
    return df
