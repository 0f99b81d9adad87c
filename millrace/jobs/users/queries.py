"""Lookup queries that share one key-sorted copy of a data directory's users table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.users import lookups
from millrace.jobs.users.layout import get_or_create_sorted_copy
from millrace.plans.pushdown import measure_scan
from millrace.sources.files import source_file_name
from millrace.sources.tables import USERS
from millrace.streaming.progress import create_metrics_df

VIEW = "keyed_users"
SCAN_REPORT_SCHEMA = "lookup_name string, table_rows bigint, matched_rows bigint, rows_read bigint, speed string"


def key_lookup(spark: SparkSession, data_dir: str, user_id: str = "10") -> DataFrame:
    """Look up a user by ID, which is passed as a string and compared as a number."""
    return lookups.where_equal(_read_sorted_users(spark, data_dir), "user_id", user_id)


def gender_lookup(spark: SparkSession, data_dir: str, gender: str = "10") -> DataFrame:
    """Return the users whose gender exactly matches the given string."""
    return lookups.where_equal(_read_sorted_users(spark, data_dir), "gender", gender)


def key_range(
    spark: SparkSession, data_dir: str, low: int = 1999, high: int = 2000
) -> DataFrame:
    """Return the users with IDs from ``low`` to ``high`` inclusive, using Spark SQL."""
    return lookups.where_between(
        _read_sorted_users(spark, data_dir), VIEW, "user_id", low, high
    )


def key_list(
    spark: SparkSession,
    data_dir: str,
    user_ids: Sequence[int] = (3884632855, 3562535987),
) -> DataFrame:
    """Return the users with the given IDs, using Spark SQL."""
    return lookups.where_in(
        _read_sorted_users(spark, data_dir), VIEW, "user_id", user_ids
    )


def keyed_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users with their source file name in the key-sorted copy."""
    return _read_sorted_users(spark, data_dir).withColumn(
        "file_name", source_file_name()
    )


def lookup_scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows of the sorted table each of the four lookups scans."""
    table_rows = _read_sorted_users(spark, data_dir).count()
    queries = {
        "key": key_lookup,
        "list": key_list,
        "range": key_range,
        "gender": gender_lookup,
    }
    report = []
    for name, lookup in queries.items():
        metrics = measure_scan(lookup(spark, data_dir), table_rows)
        report.append({"lookup_name": name, **asdict(metrics), "speed": metrics.speed})
    return create_metrics_df(spark, report, SCAN_REPORT_SCHEMA)


def _read_sorted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_or_create_sorted_copy(
        spark, USERS.path(data_dir), USERS.schema, "user_id"
    )
