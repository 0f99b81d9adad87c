"""DuckDB reference SQL for the tip queries."""

from millrace.jobs.sql_fragments import (
    parse_date_prefix,
    to_utc,
    utc_day,
    window,
    with_json_body,
)

_TIPS_CTE = f"""
tips AS (
    SELECT *, body ->> 'user_id' AS user_id, body ->> 'business_id' AS business_id,
           body ->> 'text' AS text, body ->> 'date' AS date,
           CASE WHEN json_type(body, 'compliment_count') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(body ->> 'compliment_count' AS INT) END AS compliment_count
    FROM {with_json_body("tip_log")}
)"""
_OUTPUT_COLUMNS = "partition_no, msg_offset, user_id, text, date, compliment_count"
_TIP_DAY = parse_date_prefix("date")
_ARRIVAL = f"{to_utc('received_at')} AS tip_receive_time"

_EDGES_CTE = """
links AS (
    SELECT DISTINCT user_id, business_id FROM tips
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL
)"""

_DELIVERED_CTE = f"""
watermarks AS (
    SELECT {utc_day("received_at")} AS day,
           max({to_utc("max(sent_at)")}) OVER (
               ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - INTERVAL 1 MINUTE AS watermark
    FROM tip_log
    GROUP BY day
),
delivered AS (
    SELECT partition_no, msg_offset, {to_utc("sent_at")} AS sent_at, {window("sent_at", 120)},
           watermark
    FROM tip_log JOIN watermarks ON day = {utc_day("received_at")}
)"""

TIPS_FROM_OFFSET_SQL = f"""
WITH {_TIPS_CTE}
SELECT partition_no, msg_offset, user_id, business_id, text, date, compliment_count
FROM tips
WHERE partition_no <> 0 OR msg_offset >= 10
"""

ALL_TIP_FIELDS_SQL = (
    f"WITH {_TIPS_CTE} SELECT {_OUTPUT_COLUMNS}, business_id, {_ARRIVAL} FROM tips"
)

TIP_ROWS_SQL = f"WITH {_TIPS_CTE} SELECT {_OUTPUT_COLUMNS} FROM tips"

TIPS_BY_DAY_SQL = f"""
WITH {_TIPS_CTE}
SELECT {_OUTPUT_COLUMNS}, strftime({to_utc("received_at")}, '%Y%m%d') AS p_date FROM tips
"""

VALIDATION_STATUS_SQL = f"""
WITH {_TIPS_CTE}
SELECT partition_no, msg_offset,
       CASE WHEN msg_value IS NULL OR octet_length(msg_value) = 0 THEN 'no_value'
            WHEN body IS NULL THEN 'malformed'
            WHEN coalesce(user_id, '') = '' THEN 'no_user'
            WHEN coalesce(business_id, '') = '' THEN 'no_business'
            WHEN {_TIP_DAY} IS NULL THEN 'bad_date'
            WHEN coalesce(compliment_count, -1) < 0 THEN 'bad_count'
            ELSE 'ok' END AS verdict
FROM tips
"""

TIPS_BY_RECENCY_SQL = f"""
WITH {_TIPS_CTE}
SELECT partition_no, msg_offset, text, date,
       CASE WHEN {utc_day("received_at")} - {_TIP_DAY} <= 2000
            THEN 'recent' ELSE 'old' END AS recency
FROM tips
WHERE {_TIP_DAY} IS NOT NULL
"""

FIELD_USAGE_SQL = f"""
WITH {_TIPS_CTE}
SELECT field_name,
       field_name IN ('user_id', 'business_id', 'text', 'date', 'compliment_count') AS declared,
       count(*) AS record_count,
       {to_utc("min(received_at)")} AS first_received, {to_utc("max(received_at)")} AS last_received
FROM (SELECT unnest(list_distinct(json_keys(body))) AS field_name, received_at FROM tips)
GROUP BY field_name
"""

COMPLIMENT_COUNTS_SQL = f"WITH {_TIPS_CTE} SELECT DISTINCT compliment_count FROM tips"

TIP_AGES_SQL = f"""
WITH {_TIPS_CTE}
SELECT partition_no, msg_offset, user_id, text, date,
       CAST(DATE '2024-03-03' - {_TIP_DAY} AS INT) AS diff_days,
       CAST(2024 - year({_TIP_DAY}) AS INT) AS diff_years
FROM tips
"""

LIVE_TABLE_GROWTH_SQL = f"""
WITH {_TIPS_CTE}
SELECT DISTINCT {utc_day("received_at")} AS delivery_day,
       count(*) OVER so_far AS table_rows,
       count(*) FILTER (WHERE compliment_count = 1) OVER so_far AS one_compliment_tips
FROM tips
WINDOW so_far AS (ORDER BY {utc_day("received_at")})
"""

ROUTED_MESSAGES_SQL = f"""
WITH {_TIPS_CTE}
SELECT CASE WHEN compliment_count > 0 THEN 'tips_praised' ELSE 'tips_other' END AS topic,
       msg_key, msg_value
FROM tips
WHERE msg_value IS NOT NULL
"""

USERS_PER_WINDOW_SQL = f"""
WITH {_TIPS_CTE}
SELECT {window("received_at", 120)}, count(DISTINCT user_id) AS user_count
FROM tips
WHERE user_id IS NOT NULL
GROUP BY window_start, window_end
"""

TUMBLING_WINDOWS_SQL = f"""
WITH {_TIPS_CTE}
SELECT {_OUTPUT_COLUMNS}, {_ARRIVAL}, {window("received_at", 120)} FROM tips
"""

SLIDING_WINDOWS_SQL = f"""
WITH {_TIPS_CTE},
halves AS (SELECT {_OUTPUT_COLUMNS}, {_ARRIVAL}, {window("received_at", 30)} FROM tips)
SELECT * REPLACE (window_start - INTERVAL 30 SECOND AS window_start) FROM halves
UNION ALL
SELECT * REPLACE (window_end + INTERVAL 30 SECOND AS window_end) FROM halves
"""

WINDOW_COUNTS_SQL = f"""
SELECT {window("received_at", 120)}, count(*) AS tip_count
FROM tip_log
GROUP BY window_start, window_end
"""

CLOSED_WINDOW_COUNTS_SQL = f"""
SELECT * FROM ({WINDOW_COUNTS_SQL})
WHERE window_end <= (SELECT {to_utc("max(received_at)")} - INTERVAL 1 MINUTE FROM tip_log)
"""

SLIDING_COUNTS_SQL = f"""
SELECT window_start, window_end, count(*) AS tip_count
FROM ({SLIDING_WINDOWS_SQL})
GROUP BY window_start, window_end
"""

TOP_BUSINESSES_SQL = f"""
WITH {_TIPS_CTE},
counts AS (
    SELECT {window("received_at", 3600)}, business_id, count(*) AS tip_count
    FROM tips
    WHERE business_id IS NOT NULL
    GROUP BY window_start, window_end, business_id
)
SELECT window_start, window_end,
       CAST(row_number() OVER (
           PARTITION BY window_start ORDER BY tip_count DESC, business_id
       ) AS INT) AS place,
       business_id, tip_count
FROM counts
QUALIFY place <= 3
"""

EVENT_TIME_COUNTS_SQL = f"""
WITH {_DELIVERED_CTE}
SELECT window_start, window_end, count(*) AS tip_count
FROM delivered
WHERE (watermark IS NULL OR window_end > watermark)
  AND window_end <= (SELECT max(sent_at) - INTERVAL 1 MINUTE FROM delivered)
GROUP BY window_start, window_end
"""

LATE_RECORDS_SQL = (
    f"WITH {_DELIVERED_CTE} SELECT * FROM delivered WHERE window_end <= watermark"
)

CORRECTED_COUNTS_SQL = f"""
WITH {_DELIVERED_CTE}
SELECT window_start, window_end, count(*) AS tip_count,
       count(*) FILTER (WHERE window_end <= watermark) AS late_count
FROM delivered
WHERE window_end <= (SELECT max(sent_at) - INTERVAL 1 MINUTE FROM delivered)
GROUP BY window_start, window_end
"""

WATERMARK_LOSS_SQL = """
WITH lags AS (
    SELECT epoch_us(max(sent_at) OVER (
               ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
           )) - epoch_us(sent_at) AS micros_behind
    FROM tip_log
),
losses AS (
    SELECT delay_seconds,
           (SELECT count(*) FROM lags WHERE micros_behind > CAST(delay_seconds AS BIGINT) * 1000000)
               AS records_behind
    FROM (SELECT unnest([60, 120, 600, 86400]) AS delay_seconds)
)
SELECT *, records_behind / (SELECT nullif(count(*), 0) FROM lags) AS share_behind FROM losses
"""

TIPS_WITH_AUTHORS_SQL = f"""
WITH {_TIPS_CTE}
SELECT partition_no, msg_offset, tips.user_id, business_id,
       users_many.user_id IS NOT NULL AS known_user, gender, home_town
FROM tips LEFT JOIN users_many ON tips.user_id = CAST(users_many.user_id AS VARCHAR)
"""

USER_TOTALS_SQL = f"""
WITH {_TIPS_CTE}
SELECT user_id, count(*) AS tip_count,
       CAST(sum(coalesce(compliment_count, 0)) AS BIGINT) AS compliment_total,
       {to_utc("min(received_at)")} AS first_received, {to_utc("max(received_at)")} AS last_received
FROM tips
WHERE user_id IS NOT NULL
GROUP BY user_id
"""

USER_SESSIONS_SQL = f"""
WITH {_TIPS_CTE},
arrivals AS (SELECT user_id, {to_utc("received_at")} AS arrival FROM tips WHERE user_id IS NOT NULL),
pauses AS (
    SELECT *, arrival - lag(arrival) OVER (PARTITION BY user_id ORDER BY arrival) AS pause
    FROM arrivals
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE pause > INTERVAL 10 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY arrival) AS session_no
    FROM pauses
)
SELECT user_id, min(arrival) AS session_start, max(arrival) + INTERVAL 10 MINUTE AS session_end,
       count(*) AS tip_count
FROM numbered
GROUP BY user_id, session_no
"""

BUSINESS_RANK_SQL = f"""
WITH RECURSIVE {_TIPS_CTE}, {_EDGES_CTE},
arcs AS (
    SELECT *, count(*) OVER (PARTITION BY node) AS degree
    FROM (
        SELECT 'u' || user_id AS node, 'b' || business_id AS neighbour FROM links
        UNION ALL
        SELECT 'b' || business_id, 'u' || user_id FROM links
    )
),
scores(iteration, node, score) AS (
    SELECT DISTINCT 0, node, CAST(1 AS DOUBLE) FROM arcs
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15 + 0.85 * sum(score / degree)
    FROM scores JOIN arcs USING (node)
    WHERE iteration < 10
    GROUP BY iteration, neighbour
)
SELECT business_id, count(*) AS user_count, score
FROM links JOIN scores ON node = 'b' || business_id AND iteration = 10
GROUP BY business_id, score
"""

DEDUP_WITHIN_HORIZON_SQL = f"""
WITH {_TIPS_CTE}
SELECT user_id, business_id, date, text, partition_no, msg_offset,
       {to_utc("received_at")} AS received_at
FROM tips
WHERE coalesce(user_id, business_id, date, text) IS NOT NULL
QUALIFY coalesce(epoch_us(tips.received_at) - lag(epoch_us(tips.received_at)) OVER (
    PARTITION BY user_id, business_id, date, text
    ORDER BY tips.received_at, partition_no, msg_offset) > 3600000000, true)
"""

BUSINESS_PROFILES_SQL = f"""
WITH {_TIPS_CTE}, phased AS (
    SELECT *, [user_id, date, text] AS tip,
           msg_offset <= max(msg_offset) FILTER ({to_utc("received_at")} < TIMESTAMP '2024-03-01')
               OVER (PARTITION BY partition_no) AS is_history
    FROM tips
)
SELECT business_id, count(DISTINCT tip) AS tip_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT tip) FILTER (is_history) AS backfilled_tips,
       max({to_utc("received_at")}) AS last_received
FROM phased
WHERE user_id IS NOT NULL AND business_id IS NOT NULL
GROUP BY business_id
"""
