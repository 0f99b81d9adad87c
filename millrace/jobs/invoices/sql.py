"""DuckDB reference SQL for the invoice queries."""

from millrace.jobs.sql_fragments import parse_date_prefix, to_utc

_FIELDS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"
_DAY = parse_date_prefix("invoice_date")
_QUANTITY = "CASE WHEN regexp_full_match(quantity, '-?[0-9]{1,9}') THEN CAST(quantity AS INT) END"
_PRICE = r"""CASE WHEN regexp_full_match(unit_price, '-?[0-9]{1,8}(\.[0-9]{1,2})?')
                  THEN CAST(unit_price AS DECIMAL(10, 2)) END"""

_LANDED_LINES_CTE = """
dropped AS (
    SELECT f[1] AS invoice_no, f[2] AS stock_code, f[3] AS description, f[4] AS quantity,
           f[5] AS invoice_date, f[6] AS unit_price, f[7] AS customer_id, f[8] AS country,
           file_name, dropped_at, line_text
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: nullif(
                CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        ) AS f
        FROM invoice_csv
        WHERE line_no > 1 AND trim(line_text, ' ') <> ''
    )
)"""

LINES_BY_FILE_SQL = f"WITH {_LANDED_LINES_CTE} SELECT file_name, {_FIELDS} FROM dropped"

ARCHIVE_AFTER_LOAD_SQL = f"""
WITH {_LANDED_LINES_CTE}
SELECT {_FIELDS}, p_date FROM invoice_archive
UNION ALL
SELECT {_FIELDS}, '20240303010000' FROM dropped
"""

NEW_ROWS_SQL = f"""
WITH {_LANDED_LINES_CTE}
SELECT *, '20240303010000' AS p_date
FROM (SELECT {_FIELDS} FROM dropped EXCEPT SELECT {_FIELDS} FROM invoice_archive)
"""

RUN_FOLDERS_SQL = f"""
WITH {_LANDED_LINES_CTE}
SELECT {_FIELDS},
       CASE WHEN {to_utc("dropped_at")} < TIMESTAMP '2024-03-01'
            THEN '20240301000000' ELSE '20240303010000' END AS p_date
FROM dropped
"""

BATCH_FOLDERS_SQL = f"""
WITH {_LANDED_LINES_CTE}
SELECT {_FIELDS}, strftime({to_utc("dropped_at")}, '%Y%m%d%H%M%S') AS p_date FROM dropped
"""

LONG_DESCRIPTIONS_SQL = f"""
WITH {_LANDED_LINES_CTE}
SELECT {_FIELDS}, CAST(length(description) AS INT) AS description_length,
       CAST(dayofweek({_DAY}) + 1 AS INT) AS invoice_day_of_week
FROM dropped
WHERE length(description) > 10
"""

DAILY_REVENUE_SQL = f"""
WITH {_LANDED_LINES_CTE}
SELECT invoice_day, country, count(*) AS line_count, CAST(sum(due) AS DECIMAL(30, 2)) AS revenue
FROM (
    SELECT {_DAY} AS invoice_day, country, CAST({_QUANTITY} AS DECIMAL(20, 0)) * {_PRICE} AS due
    FROM dropped
)
WHERE due IS NOT NULL
GROUP BY invoice_day, country
"""

LINES_BY_DAY_SQL = (
    f"SELECT {_FIELDS}, p_date, {_DAY} AS invoice_day FROM invoice_archive"
)

VALIDATED_LINES_SQL = rf"""
SELECT *,
       CASE WHEN invoice_no IS NULL THEN 'no_invoice_no'
            WHEN stock_code IS NULL THEN 'no_stock_code'
            WHEN quantity IS NULL THEN 'bad_quantity'
            WHEN invoice_time IS NULL THEN 'bad_date'
            WHEN unit_price IS NULL THEN 'bad_price' END AS problem
FROM (
    SELECT invoice_no, stock_code, description, {_QUANTITY} AS quantity,
           CASE WHEN regexp_full_match(invoice_date, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d\d\d\d \d\d?:\d\d')
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS invoice_time,
           {_PRICE} AS unit_price, customer_id, country, p_date
    FROM invoice_archive
)
"""

LOAD_AUDIT_SQL = f"""
WITH lines AS (SELECT p_date, row({_FIELDS}) AS line FROM invoice_archive)
SELECT p_date, count(*) AS row_count, count(DISTINCT line) AS distinct_rows,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM lines earlier
           WHERE earlier.line IS NOT DISTINCT FROM lines.line AND earlier.p_date < lines.p_date
       )) AS reloaded_rows
FROM lines
GROUP BY p_date
"""

RFM_METRICS_SQL = f"""
WITH sales AS (
    SELECT customer_id, invoice_no, {_DAY} AS day,
           CAST({_QUANTITY} AS DECIMAL(20, 0)) * {_PRICE} AS due
    FROM invoice_archive
    WHERE quantity NOT LIKE '-%' AND unit_price NOT LIKE '-%'
      AND customer_id IS NOT NULL AND invoice_no IS NOT NULL
      AND day IS NOT NULL AND due IS NOT NULL
)
SELECT customer_id, CAST((SELECT max(day) FROM sales) - max(day) AS INT) AS recency_days,
       count(DISTINCT invoice_no) AS invoice_count, CAST(sum(due) AS DECIMAL(30, 2)) AS spend
FROM sales
GROUP BY customer_id
"""

DUPLICATE_FILES_SQL = f"""
WITH files AS (
    SELECT file_name, {to_utc("min(dropped_at)")} AS dropped_at, count(*) AS line_count,
           list(line_text ORDER BY line_text) AS content
    FROM invoice_csv
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
    GROUP BY file_name
)
SELECT file_name, dropped_at, line_count,
       first(file_name) OVER (PARTITION BY content ORDER BY dropped_at, file_name) AS original_file
FROM files
QUALIFY file_name <> original_file
"""

_VALID_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"

LEDGER_SQL = f"""
WITH {_LANDED_LINES_CTE}, files AS (
    SELECT file_name, min({to_utc("dropped_at")}) AS first_drop,
           row_number() OVER (ORDER BY first_drop, file_name) AS place
    FROM invoice_csv GROUP BY file_name
), checked AS (
    SELECT file_name, place, to_json([{_FIELDS}]) AS fields,
           coalesce(regexp_full_match(line_text, '({_VALID_FIELD_PATTERN},){{7}}{_VALID_FIELD_PATTERN}')
                    AND regexp_full_match(quantity, '{_NUMBER_PATTERN}')
                    AND regexp_full_match(unit_price, '{_NUMBER_PATTERN}'), false) AS is_sound
    FROM dropped JOIN files USING (file_name)
), judged AS (
    SELECT *, place > min(place) OVER (PARTITION BY fields, is_sound)
              OR fields IN (SELECT to_json([{_FIELDS}]) FROM invoice_archive) AS is_known
    FROM checked
)
SELECT file_name, strftime(first_drop, '%Y%m%d%H%M%S') AS p_date,
       count(*) FILTER (NOT is_sound) AS quarantined_rows,
       count(*) FILTER (is_sound AND is_known) AS known_rows,
       count(*) FILTER (is_sound AND NOT is_known) AS loaded_rows
FROM files LEFT JOIN judged USING (file_name)
GROUP BY file_name, first_drop
"""
