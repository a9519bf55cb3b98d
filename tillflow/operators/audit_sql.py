"""Reference SQL (DuckDB dialect) for the audits, over the landed tables."""

from __future__ import annotations

from tillflow.operators.gold_sql import LAYER_CTES, iso_date, iso_timestamp, plain_decimal, plain_int, trimmed

RAW_ROW_COUNTS_SQL = """
SELECT 'raw_order_items' AS tbl, CAST(count(*) AS BIGINT) AS rows FROM raw_order_items
UNION ALL SELECT 'raw_order_item_options', CAST(count(*) AS BIGINT) FROM raw_order_item_options
UNION ALL SELECT 'raw_date_dim', CAST(count(*) AS BIGINT) FROM raw_date_dim
"""

_LINE_KEY = f"{trimmed('order_id')} AS k1, {trimmed('lineitem_id')} AS k2, CAST(NULL AS VARCHAR) AS k3"
_OPTION_KEY = f"{trimmed('order_id')} AS k1, {trimmed('lineitem_id')} AS k2, {trimmed('option_name')} AS k3"
_CAL_KEY = f"strftime({iso_date('date_str')}, '%Y-%m-%d') AS k1, CAST(NULL AS VARCHAR) AS k2, CAST(NULL AS VARCHAR) AS k3"

CURATED_ROW_COUNTS_SQL = f"""
SELECT 'order_items' AS tbl, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT DISTINCT k1, k2 FROM (SELECT {_LINE_KEY} FROM raw_order_items) WHERE k1 IS NOT NULL AND k2 IS NOT NULL)
UNION ALL
SELECT 'order_item_options', CAST(count(*) AS BIGINT) FROM (
    SELECT DISTINCT k1, k2, k3 FROM (SELECT {_OPTION_KEY} FROM raw_order_item_options)
    WHERE k1 IS NOT NULL AND k2 IS NOT NULL AND k3 IS NOT NULL)
UNION ALL
SELECT 'date_dim', CAST(count(*) AS BIGINT) FROM (
    SELECT DISTINCT k1 FROM (SELECT {_CAL_KEY} FROM raw_date_dim) WHERE k1 IS NOT NULL)
"""

KEY_VIOLATIONS_SQL = f"""
SELECT 'order_items' AS tbl, k1, k2, k3, CAST(count(*) AS BIGINT) AS n,
       count(DISTINCT row_text) = 1 AS identical
FROM (SELECT {_LINE_KEY}, CAST(r AS VARCHAR) AS row_text FROM raw_order_items r)
WHERE k1 IS NOT NULL AND k2 IS NOT NULL GROUP BY k1, k2, k3 HAVING count(*) >= 2
UNION ALL
SELECT 'order_item_options', k1, k2, k3, CAST(count(*) AS BIGINT), count(DISTINCT row_text) = 1
FROM (SELECT {_OPTION_KEY}, CAST(r AS VARCHAR) AS row_text FROM raw_order_item_options r)
WHERE k1 IS NOT NULL AND k2 IS NOT NULL AND k3 IS NOT NULL GROUP BY k1, k2, k3 HAVING count(*) >= 2
UNION ALL
SELECT 'date_dim', k1, k2, k3, CAST(count(*) AS BIGINT), count(DISTINCT row_text) = 1
FROM (SELECT {_CAL_KEY}, CAST(r AS VARCHAR) AS row_text FROM raw_date_dim r)
WHERE k1 IS NOT NULL GROUP BY k1, k2, k3 HAVING count(*) >= 2
"""

ORDER_TIME_RANGE_SQL = f"""
SELECT min(ts) AS min_ts, max(ts) AS max_ts
FROM (SELECT {iso_timestamp('creation_time_utc')} AS ts FROM raw_order_items)
"""

DISTINCT_ENTITIES_SQL = """
SELECT CAST(count(DISTINCT nullif(restaurant_id, '')) AS BIGINT) AS distinct_restaurant_ids,
       CAST(count(DISTINCT nullif(app_name, '')) AS BIGINT) AS distinct_app_names
FROM raw_order_items
"""

TOP_BRANDS_SQL = """
SELECT nullif(app_name, '') AS app_name, CAST(count(*) AS BIGINT) AS n
FROM raw_order_items GROUP BY 1
ORDER BY n DESC, app_name ASC NULLS LAST LIMIT 20
"""

TOP_BRAND_LOCATIONS_SQL = """
SELECT nullif(app_name, '') AS app_name, nullif(restaurant_id, '') AS restaurant_id,
       CAST(count(*) AS BIGINT) AS n
FROM raw_order_items GROUP BY 1, 2
ORDER BY n DESC, app_name ASC NULLS LAST, restaurant_id ASC NULLS LAST LIMIT 20
"""

LATEST_LINES_SQL = f"""
SELECT order_id, user_id AS customer_id, app_name, restaurant_id, item_category, item_name,
       item_price, item_quantity, {iso_timestamp('creation_time_utc')} AS order_ts
FROM raw_order_items
ORDER BY order_ts DESC NULLS LAST, order_id NULLS LAST, customer_id NULLS LAST,
         app_name NULLS LAST, restaurant_id NULLS LAST, item_category NULLS LAST,
         item_name NULLS LAST, item_price NULLS LAST, item_quantity NULLS LAST
LIMIT 25
"""

NON_NUMERIC_AUDIT_SQL = f"""
SELECT item_price, item_quantity FROM raw_order_items
WHERE ({plain_decimal('item_price', 18, 2)}) IS NULL OR ({plain_int('item_quantity')}) IS NULL
ORDER BY item_price ASC NULLS FIRST, item_quantity ASC NULLS FIRST
LIMIT 50
"""

STAGE_PROFILE_SQL = LAYER_CTES + """
SELECT 'clean_lines' AS stage, CAST(count(*) AS BIGINT) AS rows FROM clean
UNION ALL SELECT 'enriched_lines', CAST(count(*) AS BIGINT) FROM enriched
UNION ALL SELECT 'item_performance', CAST(count(*) AS BIGINT)
          FROM (SELECT DISTINCT menu_item_id, item_name, category FROM clean)
"""

FOREIGN_KEY_AUDIT_SQL = LAYER_CTES + """
SELECT 'options_to_lines' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE o.order_id IS NULL OR o.line_id IS NULL) AS BIGINT) AS null_key_rows,
       CAST(count(*) FILTER (WHERE o.order_id IS NOT NULL AND o.line_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM clean c WHERE c.order_id = o.order_id AND c.line_id = o.line_id)) AS BIGINT) AS orphan_rows
FROM silver_options o
UNION ALL
SELECT 'lines_to_calendar', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE l.order_date IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE l.order_date IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM silver_calendar s WHERE s.cal_date = l.order_date)) AS BIGINT)
FROM clean l
"""

CURRENCY_AUDIT_SQL = LAYER_CTES + """
SELECT s.currency, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE menu_item_id IS NOT NULL AND item_name IS NOT NULL
            AND category IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL) AS BIGINT) AS clean_lines,
       CAST(coalesce(sum(CASE WHEN menu_item_id IS NOT NULL AND item_name IS NOT NULL
            AND category IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
            THEN price * qty END), 0) AS DECIMAL(31,2)) AS revenue
FROM silver_lines s GROUP BY s.currency
"""

VOID_AND_CORRECTION_AUDIT_SQL = LAYER_CTES + f""",
sent AS (
    SELECT {trimmed('restaurant_id')} AS location_id, {trimmed('order_id')} AS order_id, {trimmed('lineitem_id')} AS line_id,
           CAST(date_trunc('month', CAST({iso_timestamp('creation_time_utc')} AS DATE)) AS DATE) AS month,
           TRY_CAST({trimmed('item_quantity')} AS DOUBLE) AS sent_quantity
    FROM raw_order_items
),
lines AS (
    SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month,
           menu_item_id IS NOT NULL AND item_name IS NOT NULL AND category IS NOT NULL
           AND price IS NOT NULL AND qty IS NOT NULL AND qty <= 0 AS is_void
    FROM silver_lines
),
base AS (
    SELECT location_id, month, CAST(count(*) AS BIGINT) AS lines,
           CAST(count(*) FILTER (WHERE is_void) AS BIGINT) AS void_lines,
           CAST(coalesce(sum(price * qty) FILTER (WHERE is_void), 0) AS DECIMAL(31,2)) AS void_revenue
    FROM lines GROUP BY location_id, month
),
corrected AS (
    SELECT location_id, month, count(*) FILTER (WHERE quantities > 1) AS corrected_keys
    FROM (SELECT location_id, month, order_id, line_id, count(DISTINCT sent_quantity) AS quantities
          FROM sent WHERE order_id IS NOT NULL AND line_id IS NOT NULL
          GROUP BY location_id, month, order_id, line_id)
    GROUP BY location_id, month
)
SELECT b.location_id, b.month, b.lines, b.void_lines, b.void_revenue,
       CAST(coalesce(c.corrected_keys, 0) AS BIGINT) AS corrected_keys
FROM base b LEFT JOIN corrected c
  ON b.location_id IS NOT DISTINCT FROM c.location_id AND b.month IS NOT DISTINCT FROM c.month
"""
