"""DuckDB reference SQL for the monitoring queries."""

from millrace.jobs.sql_fragments import to_utc, utc_day, window

PROGRESS_SQL = f"""
WITH deliveries AS (
    SELECT {utc_day("received_at")} AS delivery_day, count(*) AS input_rows,
           date_trunc('millisecond', {to_utc("max(received_at)")}) - INTERVAL 1 MINUTE AS watermark
    FROM tip_log
    GROUP BY delivery_day
),
windows AS (SELECT DISTINCT {window("received_at", 120)} FROM tip_log)
SELECT delivery_day, input_rows, watermark,
       count(*) FILTER (WHERE window_end <= watermark) AS closed_windows,
       count(*) FILTER (WHERE window_end > watermark) AS open_windows
FROM deliveries JOIN windows ON CAST(window_start AS DATE) <= delivery_day
GROUP BY delivery_day, input_rows, watermark
"""

COPIED_ROWS_SQL = """
SELECT 'rate_ticks' AS stream_name, count(*) AS rows_written, false AS is_active FROM rate_ticks
UNION ALL SELECT 'tip_log', count(*), false FROM tip_log
UNION ALL SELECT 'order_feed', count(*), false FROM order_feed
"""
