"""Reference SQL (DuckDB dialect) for what the jobs and streams report."""

from __future__ import annotations

from tillflow.operators.dashboards_sql import MART_CTES
from tillflow.operators.gold_sql import LAYER_CTES

SNAPSHOT_TO_BRONZE_SQL = """
SELECT 'raw_order_items' AS tbl, CAST(count(*) AS BIGINT) AS rows FROM raw_order_items
UNION ALL SELECT 'raw_order_item_options', CAST(count(*) AS BIGINT) FROM raw_order_item_options
UNION ALL SELECT 'raw_date_dim', CAST(count(*) AS BIGINT) FROM raw_date_dim
"""

_STORE_COUNTS = """
SELECT 'order_items' AS tbl, CAST(count(*) AS BIGINT) AS rows FROM raw_order_items
UNION ALL SELECT 'order_item_options', CAST(count(*) AS BIGINT) FROM raw_order_item_options
UNION ALL SELECT 'date_dim', CAST(count(*) AS BIGINT) FROM raw_date_dim
"""

BUILD_SILVER_SQL = _STORE_COUNTS

INGEST_LANDING_FILES_SQL = _STORE_COUNTS

_GOLD_COUNTS = """
SELECT 'fact_orders' AS tbl, CAST(count(*) AS BIGINT) AS rows FROM enriched
UNION ALL SELECT 'sales_summary', CAST(count(*) AS BIGINT) FROM sales_summary
UNION ALL SELECT 'item_performance', CAST(count(*) AS BIGINT) FROM item_performance
UNION ALL SELECT 'customer_metrics', CAST(count(*) AS BIGINT) FROM customer_metrics
UNION ALL SELECT 'weekly_trends', CAST(count(*) AS BIGINT) FROM weekly_trends
UNION ALL SELECT 'holiday_vs_nonholiday', CAST(count(*) AS BIGINT)
          FROM (SELECT DISTINCT is_holiday FROM enriched)
"""

BUILD_GOLD_SQL = MART_CTES + _GOLD_COUNTS

FULL_REFRESH_SQL = MART_CTES + _STORE_COUNTS + " UNION ALL " + _GOLD_COUNTS


def _curated(tbl: str, source: str, keys: list[str]) -> str:
    full = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    key_list = ", ".join(keys)
    return f"""
SELECT '{tbl}' AS tbl, CAST((SELECT count(*) FROM {source}) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS loaded_rows,
       CAST((SELECT count(*) FROM {source} WHERE NOT ({full})) AS BIGINT) AS null_key_rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS repeated_key_rows
FROM (SELECT {key_list}, count(*) AS n FROM {source} WHERE {full} GROUP BY {key_list})
"""


CURATED_LOAD_SQL = (
    LAYER_CTES
    + _curated("order_items", "silver_lines", ["order_id", "line_id"])
    + " UNION ALL "
    + _curated("order_item_options", "silver_options", ["order_id", "line_id", "option_name"])
    + " UNION ALL "
    + _curated("date_dim", "silver_calendar", ["cal_date"])
)

SILVER_DATE_REFRESH_SQL = LAYER_CTES + """
SELECT line_id, order_id, customer_id, brand, price, qty, order_ts, order_date FROM silver_lines
"""

STREAMING_LINE_INGEST_SQL = LAYER_CTES + "SELECT * FROM silver_lines"

STREAMING_DAILY_BRAND_SALES_SQL = LAYER_CTES + """
SELECT order_date, brand, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(line_revenue) AS DECIMAL(31,2)) AS revenue
FROM clean WHERE order_date IS NOT NULL GROUP BY order_date, brand
"""

GOLD_REVENUE_RECONCILIATION_SQL = MART_CTES + """,
expected AS (
    SELECT (SELECT CAST(coalesce(sum(line_revenue), 0) AS DECIMAL(31,2)) FROM enriched) AS enriched_revenue,
           (SELECT CAST(coalesce(sum(line_revenue), 0) AS DECIMAL(31,2)) FROM clean) AS clean_revenue
),
totals AS (
    SELECT 'fact_orders' AS tbl, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
           CAST(coalesce(sum(line_revenue), 0) AS DECIMAL(31,2)) AS total_revenue FROM enriched
    UNION ALL SELECT 'sales_summary', CAST(coalesce(sum(total_quantity), 0) AS BIGINT),
           CAST(coalesce(sum(total_sales), 0) AS DECIMAL(31,2)) FROM sales_summary
    UNION ALL SELECT 'customer_metrics', CAST(NULL AS BIGINT),
           CAST(coalesce(sum(lifetime_value), 0) AS DECIMAL(31,2)) FROM customer_metrics
    UNION ALL SELECT 'weekly_trends', CAST(coalesce(sum(weekly_quantity), 0) AS BIGINT),
           CAST(coalesce(sum(weekly_sales), 0) AS DECIMAL(31,2)) FROM weekly_trends
    UNION ALL SELECT 'holiday_vs_nonholiday', CAST(coalesce(sum(quantity), 0) AS BIGINT),
           CAST(coalesce(sum(line_revenue), 0) AS DECIMAL(31,2)) FROM enriched
    UNION ALL SELECT 'item_performance', CAST(coalesce(sum(total_quantity_sold), 0) AS BIGINT),
           CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(31,2)) FROM item_performance
)
SELECT t.tbl, t.total_quantity, t.total_revenue,
       CASE WHEN t.tbl = 'item_performance' THEN e.clean_revenue ELSE e.enriched_revenue END AS expected_revenue,
       t.total_revenue = CASE WHEN t.tbl = 'item_performance' THEN e.clean_revenue ELSE e.enriched_revenue END
           AS matches
FROM totals t, expected e
"""
