"""Reference SQL (DuckDB dialect) for the incremental refresh, the status history and the sales cube."""

from __future__ import annotations

from tillflow.operators.gold_sql import LAYER_CTES, trimmed

# Of the lines with the same order and line id, only the last arrival.
_LAST_ARRIVALS = f"""
WITH last_arrivals AS (
    SELECT * FROM raw_order_item_arrivals
    QUALIFY {trimmed('order_id')} IS NULL OR {trimmed('lineitem_id')} IS NULL OR
            row_number() OVER (PARTITION BY {trimmed('order_id')}, {trimmed('lineitem_id')} ORDER BY arrived_at DESC, arrival_id DESC) = 1
),
"""

INCREMENTAL_DAILY_REFRESH_SQL = (
    LAYER_CTES.replace("\nWITH ", _LAST_ARRIVALS, 1).replace("FROM raw_order_items", "FROM last_arrivals", 1)
    + """
SELECT order_date, brand, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(line_revenue) AS DECIMAL(31,2)) AS revenue
FROM clean GROUP BY order_date, brand
"""
)

CUSTOMER_STATUS_HISTORY_SQL = (
    LAYER_CTES
    + """,
moments AS (
    SELECT customer_id, order_ts, max(loyalty_id) AS scanned, coalesce(bool_or(is_reward), false) AS rewarded
    FROM silver_lines WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL GROUP BY ALL
),
states AS (
    SELECT customer_id, order_ts,
           last_value(scanned IGNORE NULLS) OVER w AS loyalty_id, max(rewarded) OVER w AS member
    FROM moments WINDOW w AS (PARTITION BY customer_id ORDER BY order_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
changes AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_ts)
    QUALIFY row_number() OVER w = 1 OR loyalty_id IS DISTINCT FROM lag(loyalty_id) OVER w OR member <> lag(member) OVER w
),
spans AS (
    SELECT customer_id, order_ts AS valid_from, lead(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts) AS valid_to,
           loyalty_id, CASE WHEN member THEN 'Member' ELSE 'Non-Member' END AS loyalty_status
    FROM changes
),
complete AS (
    SELECT customer_id, order_ts, price * qty AS revenue FROM silver_lines
    WHERE menu_item_id IS NOT NULL AND item_name IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
)
SELECT s.*, count(c.revenue) AS lines, CAST(coalesce(sum(c.revenue), 0) AS DECIMAL(31,2)) AS revenue
FROM spans s LEFT JOIN complete c
  ON c.customer_id = s.customer_id AND c.order_ts >= s.valid_from AND (s.valid_to IS NULL OR c.order_ts < s.valid_to)
GROUP BY ALL
"""
)

SALES_CUBE_SQL = (
    LAYER_CTES
    + """
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(brand) = 0 THEN 'brand' END,
                                CASE WHEN grouping(location_id) = 0 THEN 'location_id' END), ''), 'total') AS level,
       month, brand, location_id, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(line_revenue) AS DECIMAL(31,2)) AS revenue
FROM (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM clean WHERE order_date IS NOT NULL)
GROUP BY CUBE (month, brand, location_id)
"""
)
