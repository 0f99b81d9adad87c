"""DuckDB reference SQL for the counter query."""

from millrace.jobs.sql_fragments import to_utc

EVEN_TICKS_SQL = f"""
SELECT tick_value, {to_utc("tick_time")} AS tick_time,
       CASE WHEN tick_value % 10 = 0 THEN 'jubilee' ELSE 'not yet' END AS my_value
FROM rate_ticks
WHERE tick_value % 2 = 0
"""
