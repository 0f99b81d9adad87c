"""DuckDB reference SQL for the order queries."""

from millrace.jobs.sql_fragments import to_utc, window, with_json_body

_ITEMS_CTE = f"""
items AS (
    SELECT partition_no, msg_offset,
           body ->> 'order_id' AS order_id, body ->> 'order_item_id' AS order_item_id,
           body ->> 'product_id' AS product_id, body ->> 'seller_id' AS seller_id,
           body ->> 'shipping_limit_date' AS shipping_limit_date, body ->> 'price' AS price,
           body ->> 'freight_value' AS freight_value,
           {to_utc("received_at")} AS order_items_receive_time, {window("received_at", 600)}
    FROM {with_json_body("order_item_log")}
)"""

_FEED_CTE = f"""
feed AS (
    SELECT order_id, order_status, order_purchase_timestamp,
           {to_utc("order_receive_time")} AS order_receive_time, {window("order_receive_time", 600)}
    FROM order_feed
)"""

_MIN_STREAM_PROGRESS = """least(
    (SELECT max(order_receive_time) FROM feed), (SELECT max(order_items_receive_time) FROM items)
)"""

_INTERVAL_JOIN_CONDITION = """feed.order_id = items.order_id
    AND abs(epoch_us(order_receive_time) - epoch_us(order_items_receive_time)) <= 600000000"""

PARSED_ITEMS_SQL = f"WITH {_ITEMS_CTE} SELECT * FROM items"

ORDERS_WITH_CATALOG_LINES_SQL = f"""
WITH {_FEED_CTE}
SELECT order_id, order_status, order_purchase_timestamp, order_receive_time,
       order_item_id, product_id
FROM feed JOIN order_items USING (order_id)
"""

WINDOW_INNER_JOIN_SQL = f"""
WITH {_FEED_CTE}, {_ITEMS_CTE}
SELECT order_id, order_item_id, product_id, window_start, window_end
FROM feed JOIN items USING (order_id, window_start, window_end)
"""

WINDOW_OUTER_JOIN_SQL = f"""
WITH {_FEED_CTE}, {_ITEMS_CTE}
SELECT order_id, order_item_id, product_id, window_start, window_end
FROM feed LEFT JOIN items USING (order_id, window_start, window_end)
WHERE msg_offset IS NOT NULL OR window_end <= {_MIN_STREAM_PROGRESS} - INTERVAL 10 MINUTE
"""

INTERVAL_JOIN_SQL = f"""
WITH {_FEED_CTE}, {_ITEMS_CTE}
SELECT feed.order_id, order_receive_time, order_item_id, product_id, order_items_receive_time
FROM feed JOIN items ON {_INTERVAL_JOIN_CONDITION}
"""

ORDERS_WITHOUT_LINES_SQL = f"""
WITH {_FEED_CTE}, {_ITEMS_CTE}
SELECT order_id, order_receive_time
FROM feed
WHERE order_status = 'created' AND order_id IS NOT NULL
  AND order_receive_time < {_MIN_STREAM_PROGRESS} - INTERVAL 20 MINUTE
  AND NOT EXISTS (SELECT 1 FROM items WHERE {_INTERVAL_JOIN_CONDITION})
"""

LATEST_STATUS_SQL = f"""
WITH {_FEED_CTE}
SELECT order_id, order_status, order_receive_time
FROM feed
WHERE order_id IS NOT NULL AND order_status IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_receive_time DESC,
             list_position(['created', 'approved', 'shipped', 'delivered', 'canceled'],
                           order_status) DESC NULLS LAST,
             order_status DESC
) = 1
"""

SELLER_REVENUE_SQL = f"""
WITH approvals AS (
    SELECT order_id, min(order_receive_time) AS approved_at
    FROM order_feed
    WHERE order_status = 'approved'
    GROUP BY order_id
)
SELECT {window("approved_at", 600)}, seller_id, count(*) AS line_count,
       CAST(sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS DECIMAL(24, 2)) AS revenue
FROM approvals JOIN (SELECT DISTINCT * FROM order_items) USING (order_id)
GROUP BY window_start, window_end, seller_id
"""

MISMATCHED_LINES_SQL = f"""
WITH {_ITEMS_CTE},
logged AS (
    SELECT order_id, order_item_id, count(*) AS log_rows,
           list_sort(list_distinct(list(product_id))) AS products
    FROM items GROUP BY order_id, order_item_id
),
listed AS (
    SELECT order_id, order_item_id, count(*) AS table_rows,
           list_sort(list_distinct(list(product_id))) AS products
    FROM order_items GROUP BY order_id, order_item_id
)
SELECT order_id, order_item_id,
       coalesce(logged.log_rows, 0) AS log_rows, coalesce(listed.table_rows, 0) AS table_rows,
       CASE WHEN listed.table_rows IS NULL THEN 'only_log'
            WHEN logged.log_rows IS NULL THEN 'only_table'
            WHEN logged.products <> listed.products THEN 'product_differs' END AS finding
FROM logged FULL JOIN listed USING (order_id, order_item_id)
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND finding IS NOT NULL
"""

ORDER_TOTALS_SQL = rf"""
WITH {_FEED_CTE}, {_ITEMS_CTE}, created AS (
    SELECT order_id, date_trunc('millisecond', min(order_receive_time)) AS created_at
    FROM feed WHERE order_status = 'created' GROUP BY order_id
), lines AS (
    SELECT order_id, created_at,
           max(CASE WHEN regexp_full_match(price, '[0-9]{{1,8}}(\.[0-9]{{1,2}})?')
                    THEN CAST(price AS DECIMAL(10, 2)) END) AS price
    FROM created JOIN items USING (order_id)
    WHERE order_item_id IS NOT NULL
      AND date_trunc('millisecond', order_items_receive_time)
          BETWEEN created_at - INTERVAL 10 MINUTE AND created_at + INTERVAL 10 MINUTE
    GROUP BY order_id, created_at, order_item_id
)
SELECT order_id, created_at, count(*) AS line_count,
       CAST(coalesce(sum(price), 0) AS DECIMAL(24, 2)) AS order_total
FROM lines
WHERE created_at < date_trunc('millisecond', {_MIN_STREAM_PROGRESS}) - INTERVAL 20 MINUTE
GROUP BY order_id, created_at
"""
