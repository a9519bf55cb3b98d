"""Reference SQL (DuckDB dialect) for the silver and gold layers.

Each constant is a complete query over the landed tables registered as views
under their own names (raw_order_items, raw_order_item_options,
raw_date_dim).  They state what the Spark operators compute in a second
engine, and the tests compare the two.  ``LAYER_CTES`` is the shared prefix:
silver typing, clean lines and the calendar join.
"""

from __future__ import annotations

# Characters trimmed from both ends of landed text: space, tab, newline,
# carriage return, form feed, vertical tab.
_WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"


def trimmed(col: str) -> str:
    """SQL for landed text trimmed of white space, empty as NULL."""
    return f"nullif(trim({col}, {_WS}), '')"


def plain_decimal(col: str, precision: int = 10, scale: int = 2) -> str:
    t = trimmed(col)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST({t} AS DECIMAL({precision},{scale})) END"
    )


def plain_int(col: str) -> str:
    t = trimmed(col)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def iso_timestamp(col: str) -> str:
    t = trimmed(col)
    iso = (
        "[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
        "(:[0-9]{2}(\\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?"
    )
    zoned = f"CASE WHEN regexp_matches({t}, '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$') THEN {t} ELSE {t} || 'Z' END"
    return (
        f"CASE WHEN regexp_full_match({t}, '{iso}') "
        f"THEN timezone('UTC', TRY_CAST({zoned} AS TIMESTAMPTZ)) END"
    )


def text_boolean(col: str) -> str:
    t = f"lower({trimmed(col)})"
    return f"CASE WHEN {t} = 'true' THEN true WHEN {t} = 'false' THEN false END"


def flag_true(col: str) -> str:
    return f"coalesce(lower({trimmed(col)}) = 'true', false)"


def iso_date(col: str) -> str:
    t = trimmed(col)
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END"


def money_div_cents(amount: str, count: str) -> str:
    """amount / count rounded half away from zero to cents, in whole cents."""
    c = f"CAST(({amount}) * 100 AS HUGEINT)"
    n = f"CAST(({count}) AS HUGEINT)"
    q = f"sign({c}) * ((2 * abs({c}) + {n}) // (2 * {n}))"
    return f"CASE WHEN ({count}) <> 0 THEN CAST(CAST({q} AS DECIMAL(31,0)) * 0.01 AS DECIMAL(31,2)) END"


LAYER_CTES = f"""
WITH silver_lines AS (
    SELECT
        {trimmed('app_name')} AS brand,
        {trimmed('restaurant_id')} AS location_id,
        {trimmed('creation_time_utc')} AS order_ts_raw,
        {trimmed('order_id')} AS order_id,
        {trimmed('user_id')} AS customer_id,
        {trimmed('printed_card_number')} AS loyalty_id,
        {text_boolean('is_loyalty')} AS is_reward,
        {trimmed('currency')} AS currency,
        {trimmed('lineitem_id')} AS line_id,
        {trimmed('lineitem_id')} AS menu_item_id,
        {trimmed('item_category')} AS category,
        {trimmed('item_name')} AS item_name,
        {plain_decimal('item_price')} AS price,
        {plain_int('item_quantity')} AS qty,
        {iso_timestamp('creation_time_utc')} AS order_ts,
        CAST({iso_timestamp('creation_time_utc')} AS DATE) AS order_date
    FROM raw_order_items
),
silver_options AS (
    SELECT
        {trimmed('order_id')} AS order_id,
        {trimmed('lineitem_id')} AS line_id,
        {trimmed('option_group_name')} AS option_group,
        {trimmed('option_name')} AS option_name,
        {plain_decimal('option_price')} AS option_price,
        {plain_int('option_quantity')} AS option_qty
    FROM raw_order_item_options
),
silver_calendar AS (
    SELECT
        {trimmed('date_str')} AS date_str,
        {iso_date('date_str')} AS cal_date,
        CAST(year AS INTEGER) AS year,
        CAST(month AS INTEGER) AS month,
        CAST(week_of_year AS INTEGER) AS week_of_year,
        {trimmed('weekday_name')} AS weekday_name,
        {flag_true('is_weekend')} AS is_weekend,
        {flag_true('is_holiday')} AS is_holiday,
        {trimmed('holiday_name')} AS holiday_name
    FROM raw_date_dim
),
clean AS (
    SELECT line_id, order_id, brand, location_id, customer_id, is_reward, menu_item_id,
           item_name, category, order_date,
           CAST(price AS DECIMAL(31,2)) AS unit_price,
           CAST(qty AS BIGINT) AS quantity,
           CAST(price * qty AS DECIMAL(31,2)) AS line_revenue
    FROM silver_lines
    WHERE menu_item_id IS NOT NULL AND item_name IS NOT NULL AND category IS NOT NULL
      AND price IS NOT NULL AND qty IS NOT NULL
),
enriched AS (
    SELECT l.*, c.year, c.month, c.week_of_year, c.weekday_name, c.is_weekend,
           c.is_holiday, c.holiday_name
    FROM clean l
    LEFT JOIN (SELECT * FROM silver_calendar WHERE cal_date IS NOT NULL) c
      ON l.order_date = c.cal_date
)
"""

SILVER_ORDER_ITEMS_SQL = LAYER_CTES + "SELECT * FROM silver_lines"

SILVER_ORDER_ITEM_OPTIONS_SQL = LAYER_CTES + "SELECT * FROM silver_options"

SILVER_DATE_DIM_SQL = LAYER_CTES + "SELECT * FROM silver_calendar"

CLEAN_LINES_SQL = LAYER_CTES + "SELECT * FROM clean"

FACT_ORDERS_SQL = LAYER_CTES + """
SELECT order_id, customer_id, brand AS store_name, menu_item_id AS item_id, item_name, category,
       unit_price, quantity, line_revenue AS total_sales, order_date, year, month, week_of_year,
       weekday_name, is_weekend, is_holiday, holiday_name
FROM enriched
"""

SALES_SUMMARY_SQL = LAYER_CTES + """
SELECT brand, order_date, item_name, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(line_revenue) AS DECIMAL(31,2)) AS total_sales
FROM enriched GROUP BY brand, order_date, item_name
"""

ITEM_PERFORMANCE_SQL = LAYER_CTES + """
SELECT menu_item_id AS item_id, item_name, category,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(line_revenue) AS DECIMAL(31,2)) AS total_revenue
FROM clean GROUP BY menu_item_id, item_name, category
"""


def _customer_metrics(key: str) -> str:
    avg = money_div_cents("lifetime_value", "total_orders")
    return LAYER_CTES + f"""
SELECT customer_id, total_orders, lifetime_value,
       coalesce({avg}, CAST(0 AS DECIMAL(31,2))) AS avg_order_value
FROM (
    SELECT {key} AS customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
           CAST(sum(line_revenue) AS DECIMAL(31,2)) AS lifetime_value
    FROM enriched GROUP BY {key}
) m
"""


CUSTOMER_METRICS_SQL = _customer_metrics("customer_id")

CUSTOMER_METRICS_LEGACY_SQL = _customer_metrics("location_id")

WEEKLY_TRENDS_SQL = LAYER_CTES + """
SELECT brand, week_of_year, CAST(sum(quantity) AS BIGINT) AS weekly_quantity,
       CAST(sum(line_revenue) AS DECIMAL(31,2)) AS weekly_sales
FROM enriched GROUP BY brand, week_of_year
"""

HOLIDAY_VS_NONHOLIDAY_SQL = LAYER_CTES + """
SELECT is_holiday, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(line_revenue) AS DECIMAL(31,2)) AS total_sales
FROM enriched GROUP BY is_holiday
"""
