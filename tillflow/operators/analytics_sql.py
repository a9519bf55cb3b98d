"""Reference SQL (DuckDB dialect) for customer, store and option analytics."""

from __future__ import annotations

from tillflow.operators.dashboards_sql import MART_CTES

_DATED = "(SELECT * FROM clean WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)"

DIM_CUSTOMER_SQL = MART_CTES + """
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       arg_max(loyalty_id, (order_ts, loyalty_id)) FILTER (WHERE loyalty_id IS NOT NULL AND order_ts IS NOT NULL)
           AS latest_card,
       CASE WHEN coalesce(bool_or(is_reward), false) THEN 'Member' ELSE 'Non-Member' END AS loyalty_status
FROM silver_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_DAILY_LTV_SQL = MART_CTES + f"""
SELECT customer_id, order_date, orders, revenue,
       CAST(sum(revenue) OVER (PARTITION BY customer_id ORDER BY order_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(31,2)) AS cumulative_ltv
FROM (
    SELECT customer_id, order_date, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
           CAST(sum(line_revenue) AS DECIMAL(31,2)) AS revenue
    FROM {_DATED} GROUP BY customer_id, order_date
)
"""

CLV_TREND_SQL = MART_CTES + f""",
monthly AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
           CAST(sum(line_revenue) AS DECIMAL(31,2)) AS revenue
    FROM {_DATED} GROUP BY 1
),
acquired AS (
    SELECT CAST(date_trunc('month', first_date) AS DATE) AS month, count(*) AS new_customers
    FROM (SELECT customer_id, min(order_date) AS first_date FROM {_DATED} GROUP BY customer_id) GROUP BY 1
),
running AS (
    SELECT m.month, m.revenue,
           CAST(sum(m.revenue) OVER (ORDER BY m.month) AS DECIMAL(31,2)) AS cumulative_revenue,
           CAST(sum(coalesce(a.new_customers, 0)) OVER (ORDER BY m.month) AS BIGINT) AS customers_acquired
    FROM monthly m LEFT JOIN acquired a ON m.month = a.month
)
SELECT month, revenue, cumulative_revenue, customers_acquired,
       CAST(cumulative_revenue AS DOUBLE) / customers_acquired AS clv
FROM running
"""


def _disc_cuts(measure: str) -> str:
    """The discrete quintile cut points of a measure over rfm_measures, as a
    sorted list: the k-th smallest value with k = ceil(p * n)."""
    ks = ", ".join(f"(({i} * n + 4) // 5)" for i in (1, 2, 3, 4))
    return f"""(SELECT list({measure} ORDER BY {measure}) FROM (
        SELECT {measure}, row_number() OVER (ORDER BY {measure}) AS rk, count(*) OVER () AS n FROM rfm_measures
    ) WHERE rk IN ({ks}))"""


def _exceeded(measure: str) -> str:
    cuts = _disc_cuts(measure)
    return " + ".join(f"CASE WHEN {measure} > ({cuts})[{i}] THEN 1 ELSE 0 END" for i in (1, 2, 3, 4))


RFM_SEGMENTS_SQL = MART_CTES + f""",
rfm_measures AS (
    SELECT customer_id,
           CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM {_DATED})) AS INTEGER) AS recency_days,
           CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
           CAST(sum(line_revenue) AS DECIMAL(31,2)) AS monetary
    FROM {_DATED} GROUP BY customer_id
),
scored AS (
    SELECT customer_id, recency_days, frequency, monetary,
           CAST(5 - ({_exceeded('recency_days')}) AS INTEGER) AS r_score,
           CAST(1 + ({_exceeded('frequency')}) AS INTEGER) AS f_score,
           CAST(1 + ({_exceeded('monetary')}) AS INTEGER) AS m_score
    FROM rfm_measures
)
SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'champion'
               WHEN r_score <= 2 AND f_score >= 3 THEN 'at_risk'
               WHEN r_score <= 2 THEN 'lapsed'
               WHEN r_score >= 4 AND f_score <= 2 THEN 'promising'
               ELSE 'regular' END AS segment
FROM scored
"""

CUSTOMER_CHURN_RISK_SQL = MART_CTES + f""",
per AS (
    SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           CAST(count(DISTINCT order_date) AS BIGINT) AS order_days
    FROM {_DATED} GROUP BY customer_id
),
measured AS (
    SELECT customer_id, last_order_date,
           CAST(date_diff('day', last_order_date, (SELECT max(order_date) FROM {_DATED})) AS INTEGER) AS days_since_last,
           order_days,
           CASE WHEN order_days > 1
                THEN CAST(date_diff('day', first_order_date, last_order_date) AS DOUBLE) / (order_days - 1) END
               AS mean_gap_days
    FROM per
)
SELECT *, CASE WHEN days_since_last <= 45 THEN 'active' WHEN days_since_last <= 90 THEN 'at_risk'
               ELSE 'churned' END AS status
FROM measured
"""

COHORT_RETENTION_SQL = MART_CTES + f""",
activity AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM {_DATED}
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM activity GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active_customers, CAST(any_value(s.cohort_size) AS BIGINT) AS cohort_size,
       count(*) / any_value(s.cohort_size) AS retention
FROM activity a JOIN cohorts c USING (customer_id) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, a.month
"""

LOYALTY_IMPACT_SQL = MART_CTES + """,
dim AS (
    SELECT customer_id,
           CASE WHEN coalesce(bool_or(is_reward), false) THEN 'Member' ELSE 'Non-Member' END AS loyalty_status
    FROM silver_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT coalesce(d.loyalty_status, 'Non-Member') AS loyalty_status, count(*) AS customers,
       CAST(sum(total_orders) AS BIGINT) AS orders,
       CAST(sum(lifetime_value) AS DECIMAL(31,2)) AS revenue,
       CASE WHEN sum(total_orders) <> 0 THEN CAST(sum(lifetime_value) AS DOUBLE) / sum(total_orders) END
           AS avg_order_value,
       CAST(sum(lifetime_value) AS DOUBLE) / count(lifetime_value) AS avg_lifetime_value,
       count(*) FILTER (WHERE total_orders >= 2) / count(*) AS repeat_rate
FROM customer_metrics m LEFT JOIN dim d USING (customer_id)
WHERE m.customer_id IS NOT NULL
GROUP BY 1
"""

WEEKLY_SALES_BY_BRAND_SQL = MART_CTES + """
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, brand,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(line_revenue) AS DECIMAL(31,2)) AS revenue
FROM clean WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_SALES_BY_LOCATION_SQL = MART_CTES + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, location_id,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(line_revenue) AS DECIMAL(31,2)) AS revenue
FROM clean WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

LOCATION_RANKING_SQL = MART_CTES + """
SELECT location_id, revenue, orders,
       CASE WHEN orders <> 0 THEN CAST(revenue AS DOUBLE) / orders END AS avg_order_value,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM (
    SELECT location_id, CAST(sum(line_revenue) AS DECIMAL(31,2)) AS revenue,
           CAST(count(DISTINCT order_id) AS BIGINT) AS orders
    FROM clean WHERE location_id IS NOT NULL GROUP BY location_id
)
"""

DIM_LOCATION_SQL = MART_CTES + """
SELECT location_id, min(order_date) AS first_date, max(order_date) AS last_date,
       CAST(count(DISTINCT brand) AS BIGINT) AS brands, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM clean WHERE location_id IS NOT NULL GROUP BY location_id
"""

DIM_DATE_SQL = MART_CTES + """,
days AS (
    SELECT CAST(d AS DATE) AS cal_date
    FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM clean),
         generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
),
holidays AS (
    SELECT cal_date, max(holiday_name) AS holiday_name FROM silver_calendar
    WHERE cal_date IS NOT NULL AND is_holiday GROUP BY cal_date
)
SELECT d.cal_date, CAST(year(d.cal_date) AS INTEGER) AS year, CAST(month(d.cal_date) AS INTEGER) AS month,
       CAST(weekofyear(d.cal_date) AS INTEGER) AS week_of_year, dayname(d.cal_date) AS weekday_name,
       dayofweek(d.cal_date) IN (0, 6) AS is_weekend, h.cal_date IS NOT NULL AS is_holiday, h.holiday_name
FROM days d LEFT JOIN holidays h ON d.cal_date = h.cal_date
"""

_NET_REVENUE = """,
order_items AS (
    SELECT order_id, CAST(sum(line_revenue) AS DECIMAL(31,2)) AS item_revenue
    FROM clean WHERE order_id IS NOT NULL GROUP BY order_id
),
order_options AS (
    SELECT order_id,
           CAST(coalesce(sum(option_price * option_qty) FILTER (WHERE option_price * option_qty > 0), 0)
                AS DECIMAL(31,2)) AS add_ons,
           CAST(coalesce(-sum(option_price * option_qty) FILTER (WHERE option_price * option_qty < 0), 0)
                AS DECIMAL(31,2)) AS discounts
    FROM silver_options
    WHERE order_id IS NOT NULL AND option_price IS NOT NULL AND option_qty IS NOT NULL
    GROUP BY order_id
),
net AS (
    SELECT i.order_id, i.item_revenue, coalesce(o.add_ons, CAST(0 AS DECIMAL(31,2))) AS add_ons,
           coalesce(o.discounts, CAST(0 AS DECIMAL(31,2))) AS discounts,
           CAST(i.item_revenue + coalesce(o.add_ons, 0) - coalesce(o.discounts, 0) AS DECIMAL(31,2)) AS net_revenue
    FROM order_items i LEFT JOIN order_options o USING (order_id)
)
"""

ORDER_NET_REVENUE_SQL = MART_CTES + _NET_REVENUE + "SELECT * FROM net"

DISCOUNT_EFFECTIVENESS_SQL = MART_CTES + _NET_REVENUE + """
SELECT discounts > 0 AS discounted, count(*) AS orders,
       CAST(sum(item_revenue + add_ons) AS DECIMAL(31,2)) AS gross,
       CAST(sum(discounts) AS DECIMAL(31,2)) AS discount,
       CAST(sum(net_revenue) AS DECIMAL(31,2)) AS net,
       CAST(sum(net_revenue) AS DOUBLE) / count(*) AS avg_order_value
FROM net GROUP BY 1
"""

OPTION_ATTACH_RATE_SQL = MART_CTES + """,
per_line AS (
    SELECT order_id, line_id, count(*) AS options,
           coalesce(sum(option_price * option_qty) FILTER (WHERE option_price IS NOT NULL AND option_qty IS NOT NULL), 0)
               AS option_value
    FROM silver_options GROUP BY order_id, line_id
)
SELECT c.item_name, count(*) AS lines, count(*) FILTER (WHERE p.options > 0) AS lines_with_options,
       count(*) FILTER (WHERE p.options > 0) / count(*) AS attach_rate,
       CAST(coalesce(sum(p.option_value), 0) AS DECIMAL(31,2)) AS option_value
FROM clean c LEFT JOIN per_line p ON c.order_id = p.order_id AND c.line_id = p.line_id
GROUP BY c.item_name
"""

MENU_PRICE_HISTORY_SQL = MART_CTES + """
SELECT brand, item_name, unit_price, min(order_date) AS first_date, max(order_date) AS last_date,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity
FROM clean WHERE order_date IS NOT NULL GROUP BY brand, item_name, unit_price
"""

HOURLY_SALES_PROFILE_SQL = MART_CTES + """
SELECT brand, dayname(order_ts) AS weekday_name, CAST(hour(order_ts) AS INTEGER) AS hour,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(qty) AS BIGINT) AS quantity,
       CAST(sum(price * qty) AS DECIMAL(31,2)) AS revenue
FROM silver_lines
WHERE order_ts IS NOT NULL AND menu_item_id IS NOT NULL AND item_name IS NOT NULL
  AND category IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
GROUP BY 1, 2, 3
"""

OPTION_POPULARITY_SQL = MART_CTES + """,
carried AS (
    SELECT o.* FROM silver_options o
    WHERE o.option_name IS NOT NULL
      AND EXISTS (SELECT 1 FROM clean c WHERE c.order_id = o.order_id AND c.line_id = o.line_id)
),
per_option AS (
    SELECT option_group, option_name, count(DISTINCT (order_id, line_id)) AS lines,
           CAST(coalesce(sum(option_price * option_qty), 0) AS DECIMAL(31,2)) AS option_value
    FROM carried GROUP BY option_group, option_name
),
per_group AS (
    SELECT option_group, count(DISTINCT (order_id, line_id)) AS group_lines FROM carried GROUP BY option_group
)
SELECT p.option_group, p.option_name, CAST(p.lines AS BIGINT) AS lines,
       p.lines / g.group_lines AS group_share, p.option_value
FROM per_option p JOIN per_group g ON p.option_group IS NOT DISTINCT FROM g.option_group
"""
