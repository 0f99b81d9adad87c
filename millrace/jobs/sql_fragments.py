"""DuckDB SQL fragments shared across jobs. All timestamps are returned in UTC."""

from __future__ import annotations


def to_utc(ts_expr: str) -> str:
    """Return SQL that converts a timestamp to UTC, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({ts_expr}))"


def utc_day(ts_expr: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST({to_utc(ts_expr)} AS DATE)"


def parse_date_prefix(text_expr: str) -> str:
    """Return SQL that parses the first ten characters as an ISO date, or NULL if invalid."""
    return f"""CASE
        WHEN regexp_matches({text_expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text_expr} NOT LIKE '0000%'
        THEN TRY_CAST(left({text_expr}, 10) AS DATE) END"""


def window(ts_expr: str, seconds: int) -> str:
    """Return SQL for the ``window_start`` and ``window_end`` columns of a tumbling window."""
    start = f"time_bucket(INTERVAL {seconds} SECOND, {to_utc(ts_expr)}, TIMESTAMP '1970-01-01')"
    return f"{start} AS window_start, {start} + INTERVAL {seconds} SECOND AS window_end"


def with_json_body(topic_table: str) -> str:
    """Return a subquery that adds ``body``: the payload if it is a UTF-8 JSON object, else NULL."""
    return f"""(
        SELECT * EXCLUDE (payload),
               CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]')
                    THEN payload END AS body
        FROM (SELECT *, TRY(decode(msg_value)) AS payload FROM {topic_table})
    )"""
