"""Reference SQL (DuckDB dialect) for the dashboard figures and chart data."""

from __future__ import annotations

from tillflow.operators.gold_sql import LAYER_CTES, money_div_cents

MART_CTES = LAYER_CTES + f""",
sales_summary AS (
    SELECT brand, order_date, item_name, CAST(sum(quantity) AS BIGINT) AS total_quantity,
           CAST(sum(line_revenue) AS DECIMAL(31,2)) AS total_sales
    FROM enriched GROUP BY brand, order_date, item_name
),
item_performance AS (
    SELECT menu_item_id AS item_id, item_name, category,
           CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
           CAST(sum(line_revenue) AS DECIMAL(31,2)) AS total_revenue
    FROM clean GROUP BY menu_item_id, item_name, category
),
customer_totals AS (
    SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
           CAST(sum(line_revenue) AS DECIMAL(31,2)) AS lifetime_value
    FROM enriched GROUP BY customer_id
),
customer_metrics AS (
    SELECT customer_id, total_orders, lifetime_value,
           coalesce({money_div_cents('lifetime_value', 'total_orders')}, CAST(0 AS DECIMAL(31,2))) AS avg_order_value
    FROM customer_totals
),
weekly_trends AS (
    SELECT brand, week_of_year, CAST(sum(quantity) AS BIGINT) AS weekly_quantity,
           CAST(sum(line_revenue) AS DECIMAL(31,2)) AS weekly_sales
    FROM enriched GROUP BY brand, week_of_year
),
with_status AS (
    SELECT *, CASE WHEN (row_number() OVER (ORDER BY customer_id ASC NULLS LAST) - 1) % 2 = 0
                   THEN 'Member' ELSE 'Non-Member' END AS loyalty_status
    FROM customer_metrics
),
brand_recency AS (
    SELECT brand, max(order_date) AS last_order_date,
           CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM sales_summary)) AS INTEGER)
               AS days_since_last_order
    FROM sales_summary WHERE brand IS NOT NULL GROUP BY brand
),
priced_items AS (
    SELECT *, CASE WHEN total_quantity_sold <> 0 THEN CAST(total_revenue AS DOUBLE) / total_quantity_sold
                   WHEN total_revenue > 0 THEN CAST('inf' AS DOUBLE)
                   WHEN total_revenue < 0 THEN CAST('-inf' AS DOUBLE) END AS avg_price
    FROM item_performance
),
flagged_items AS (
    SELECT *, CASE WHEN avg_price < (SELECT median(avg_price) FROM priced_items) THEN 'Yes' ELSE 'No' END
                  AS discount_applied
    FROM priced_items
),
brand_performance AS (
    SELECT brand, CAST(sum(total_quantity) AS BIGINT) AS total_quantity,
           CAST(sum(total_sales) AS DECIMAL(31,2)) AS total_sales
    FROM sales_summary WHERE brand IS NOT NULL GROUP BY brand
)
"""


def _mean(col: str) -> str:
    return f"CAST(sum({col}) AS DOUBLE) / count({col})"


SAFE_SALES_SUMMARY_SQL = MART_CTES + """
SELECT brand, order_date, item_name, coalesce(total_quantity, 0) AS total_quantity,
       coalesce(total_sales, CAST(0 AS DECIMAL(31,2))) AS total_sales
FROM sales_summary
"""

BRAND_RECENCY_SQL = MART_CTES + "SELECT * FROM brand_recency"

BELOW_MEDIAN_PRICE_FLAG_SQL = MART_CTES + "SELECT * FROM flagged_items"

BRAND_PERFORMANCE_SQL = MART_CTES + "SELECT * FROM brand_performance"

LOYALTY_STATUS_FALLBACK_SQL = MART_CTES + "SELECT * FROM with_status"

CUSTOMER_SEGMENTATION_POINTS_SQL = MART_CTES + """
SELECT customer_id, total_orders, lifetime_value, loyalty_status FROM with_status
"""

WEEKLY_BRAND_SERIES_SQL = MART_CTES + """
SELECT brand, week_of_year, weekly_sales, weekly_quantity FROM weekly_trends
ORDER BY brand ASC NULLS LAST, week_of_year ASC NULLS LAST
"""

KPI_OVERVIEW_SQL = MART_CTES + f"""
SELECT
    (SELECT CAST(coalesce(sum(total_sales), 0) AS DECIMAL(31,2)) FROM sales_summary) AS total_sales,
    (SELECT CAST(coalesce(sum(total_quantity), 0) AS BIGINT) FROM sales_summary) AS total_orders,
    (SELECT count(customer_id) FROM customer_metrics) AS customers,
    (SELECT {_mean('lifetime_value')} FROM customer_metrics) AS avg_lifetime_value,
    (SELECT {_mean('total_orders')} FROM customer_metrics) AS avg_orders,
    (SELECT count(item_id) FROM item_performance) AS items,
    (SELECT {_mean('total_revenue')} FROM item_performance) AS avg_item_revenue
"""

KPI_CUSTOMERS_SQL = MART_CTES + f"""
SELECT count(customer_id) AS customers, {_mean('total_orders')} AS avg_orders,
       {_mean('lifetime_value')} AS avg_lifetime_value
FROM customer_metrics
"""

KPI_CHURN_SQL = MART_CTES + f"""
SELECT count(*) AS brands, max(days_since_last_order) AS max_days,
       {_mean('days_since_last_order')} AS avg_days
FROM brand_recency
"""

KPI_TRENDS_SQL = MART_CTES + f"""
SELECT CAST(coalesce(sum(weekly_sales), 0) AS DECIMAL(31,2)) AS total_sales,
       {_mean('weekly_sales')} AS avg_weekly_sales, {_mean('weekly_quantity')} AS avg_weekly_quantity
FROM weekly_trends
"""

KPI_LOCATIONS_SQL = MART_CTES + """
SELECT CAST(coalesce(sum(total_sales), 0) AS DECIMAL(31,2)) AS total_sales,
       CAST(coalesce(sum(total_quantity), 0) AS BIGINT) AS total_quantity, count(*) AS brands
FROM brand_performance
"""

KPI_PRICING_SQL = MART_CTES + f"""
SELECT count(item_id) AS items, {_mean('total_revenue')} AS avg_item_revenue,
       CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(31,2)) AS total_revenue
FROM item_performance
"""


def _histogram(source: str, value: str, bins: int, by: str | None) -> str:
    key = f"{by}, " if by else ""
    return MART_CTES + f""",
hist_data AS (SELECT {key}CAST({value} AS DOUBLE) AS x FROM {source} WHERE {value} IS NOT NULL),
hist_bounds AS (SELECT min(x) AS lo, max(x) AS hi FROM hist_data),
hist_binned AS (
    SELECT {key}lo, hi, CAST(CASE WHEN hi = lo THEN 0
                               ELSE least(floor((x - lo) * {bins} / (hi - lo)), {bins - 1}) END AS INTEGER) AS bin
    FROM hist_data, hist_bounds
)
SELECT {key}bin, lo + bin * (hi - lo) / {bins} AS bin_lo, lo + (bin + 1) * (hi - lo) / {bins} AS bin_hi,
       count(*) AS n
FROM hist_binned GROUP BY {key}bin, lo, hi
"""


ORDER_VALUE_HISTOGRAM_SQL = _histogram("with_status", "avg_order_value", 30, "loyalty_status")
ORDER_FREQUENCY_HISTOGRAM_SQL = _histogram("with_status", "total_orders", 30, "loyalty_status")
RECENCY_HISTOGRAM_SQL = _histogram("brand_recency", "days_since_last_order", 20, None)
DISCOUNT_QUANTITY_HISTOGRAM_SQL = _histogram("flagged_items", "total_quantity_sold", 30, "discount_applied")


def _box(source: str, value: str, by: str) -> str:
    return MART_CTES + f""",
box_data AS (SELECT {by}, CAST({value} AS DOUBLE) AS x FROM {source} WHERE {value} IS NOT NULL),
box_q AS (
    SELECT {by}, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM box_data GROUP BY {by}
)
SELECT d.{by}, count(*) AS n, min(x) AS min, any_value(q1) AS q1, any_value(median) AS median,
       any_value(q3) AS q3, max(x) AS max,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM box_data d JOIN box_q q ON d.{by} IS NOT DISTINCT FROM q.{by}
GROUP BY d.{by}
"""


LOYALTY_VALUE_BOX_SQL = _box("with_status", "lifetime_value", "loyalty_status")
DISCOUNT_REVENUE_BOX_SQL = _box("flagged_items", "total_revenue", "discount_applied")
RECENCY_BOX_SQL = _box("brand_recency", "days_since_last_order", "brand")
