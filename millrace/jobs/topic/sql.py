"""DuckDB SQL that computes the expected results of the topic queries."""

from millrace.jobs.sql_fragments import to_utc

_COMMITTED_OFFSETS_CTE = """
positions AS (
    SELECT consumer_group, partition_no, next_offset
    FROM tip_log_commits
    QUALIFY row_number() OVER (
        PARTITION BY consumer_group, partition_no ORDER BY committed_at DESC, next_offset DESC
    ) = 1
)"""

_RECORDS_PER_GROUP_CTE = f"""{_COMMITTED_OFFSETS_CTE},
records AS (
    SELECT partition_no, msg_offset, {to_utc("sent_at")} AS sent_at,
           unnest((SELECT list(DISTINCT consumer_group) FROM positions)) AS consumer_group
    FROM tip_log
)"""

ALL_RECORDS_SQL = f"""
SELECT partition_no, msg_offset, topic, msg_key, msg_value, {to_utc("sent_at")} AS sent_at,
       timestamp_type
FROM tip_log
"""

RECORDS_UNTIL_OFFSET_SQL = (
    f"{ALL_RECORDS_SQL} WHERE partition_no <> 0 OR msg_offset < 10"
)

RECORDS_AFTER_SUBSCRIBING_SQL = f"""
{ALL_RECORDS_SQL}
QUALIFY (
    msg_offset <= max(msg_offset) FILTER (WHERE {to_utc("received_at")} < '2024-02-29 12:00:00')
        OVER (PARTITION BY partition_no)
) IS NOT TRUE
"""

UNREAD_RECORDS_SQL = f"""
WITH {_COMMITTED_OFFSETS_CTE}
{ALL_RECORDS_SQL}
LEFT JOIN (SELECT * FROM positions WHERE consumer_group = 'audit') USING (partition_no)
WHERE next_offset IS NULL OR msg_offset >= next_offset
"""

CONSUMER_LAG_SQL = f"""
WITH {_RECORDS_PER_GROUP_CTE}
SELECT consumer_group, partition_no, next_offset, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (WHERE next_offset IS NULL OR msg_offset >= next_offset) AS unread_records
FROM records LEFT JOIN positions USING (consumer_group, partition_no)
GROUP BY consumer_group, partition_no, next_offset
"""

EXPIRED_UNREAD_SQL = f"""
WITH {_RECORDS_PER_GROUP_CTE}
SELECT consumer_group, partition_no, count(*) AS lost_records
FROM records LEFT JOIN positions USING (consumer_group, partition_no)
WHERE sent_at < '2024-03-02' AND (next_offset IS NULL OR msg_offset >= next_offset)
GROUP BY consumer_group, partition_no
"""

REWINDS_SQL = f"""
SELECT consumer_group, partition_no, {to_utc("committed_at")} AS committed_at,
       lag(next_offset) OVER (
           PARTITION BY consumer_group, partition_no ORDER BY committed_at, next_offset
       ) AS from_offset,
       next_offset AS to_offset
FROM tip_log_commits
QUALIFY to_offset < from_offset
"""

OFFSET_GAPS_SQL = """
SELECT partition_no, msg_offset + 1 AS first_missing, next_offset - 1 AS last_missing,
       next_offset - msg_offset - 1 AS missing_count
FROM (
    SELECT *, lead(msg_offset) OVER (PARTITION BY partition_no ORDER BY msg_offset) AS next_offset
    FROM tip_log
)
WHERE next_offset > msg_offset + 1
"""
