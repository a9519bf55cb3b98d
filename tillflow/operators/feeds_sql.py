"""Reference SQL (DuckDB dialect) for the state of the line feed and for baskets."""

from __future__ import annotations

from tillflow.operators.gold_sql import LAYER_CTES, iso_timestamp, plain_decimal, plain_int, trimmed


def _reason(name: str, value: str, source: str) -> str:
    return f"CASE WHEN {value} IS NULL THEN '{name}:' || CASE WHEN {trimmed(source)} IS NULL THEN 'missing' ELSE 'unreadable' END END"


_ORDER_DATE = f"CAST({iso_timestamp('creation_time_utc')} AS DATE)"

LINE_QUARANTINE_SQL = f"""
SELECT * FROM (
    SELECT {trimmed('order_id')} AS order_id, {trimmed('lineitem_id')} AS line_id,
           {trimmed('app_name')} AS brand, {trimmed('restaurant_id')} AS location_id,
           {_ORDER_DATE} AS order_date,
           item_price AS raw_price, item_quantity AS raw_quantity,
           concat_ws(',',
               {_reason('line_id', trimmed('lineitem_id'), 'lineitem_id')},
               {_reason('item_name', trimmed('item_name'), 'item_name')},
               {_reason('category', trimmed('item_category'), 'item_category')},
               {_reason('price', plain_decimal('item_price'), 'item_price')},
               {_reason('qty', plain_int('item_quantity'), 'item_quantity')}) AS reasons
    FROM raw_order_items)
WHERE reasons <> ''
"""

LATE_ARRIVAL_AUDIT_SQL = f"""
WITH arrived AS (
    SELECT {trimmed('restaurant_id')} AS location_id, CAST(arrived_at AS DATE) AS arrival_date,
           {trimmed('order_id')} AS order_id, {trimmed('lineitem_id')} AS line_id,
           arrived_at, arrival_id, {iso_timestamp('creation_time_utc')} AS order_ts
    FROM raw_order_item_arrivals
),
ranked AS (
    SELECT *, coalesce(arrived_at > order_ts + INTERVAL 24 HOUR, false) AS late,
           order_id IS NOT NULL AND line_id IS NOT NULL AND row_number() OVER (
               PARTITION BY order_id, line_id ORDER BY arrived_at, arrival_id) > 1 AS resent
    FROM arrived
)
SELECT location_id, arrival_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE order_ts IS NULL) AS BIGINT) AS untimed_lines,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_lines,
       CAST(count(*) FILTER (WHERE late AND resent) AS BIGINT) AS resent_late_lines,
       min(CAST(order_ts AS DATE)) FILTER (WHERE late) AS earliest_late_date
FROM ranked GROUP BY location_id, arrival_date
"""

STORE_FEED_GAPS_SQL = LAYER_CTES + """,
active AS (SELECT DISTINCT location_id, order_date FROM silver_lines
           WHERE location_id IS NOT NULL AND order_date IS NOT NULL),
latest AS (SELECT max(order_date) AS as_of FROM active),
expected AS (
    SELECT location_id, CAST(unnest(generate_series(CAST(min(order_date) AS TIMESTAMP),
           CAST((SELECT as_of FROM latest) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM active GROUP BY location_id
),
silent AS (
    SELECT e.location_id, e.day,
           e.day - CAST(row_number() OVER (PARTITION BY e.location_id ORDER BY e.day) AS INTEGER) AS run
    FROM expected e ANTI JOIN active a ON a.location_id = e.location_id AND a.order_date = e.day
)
SELECT location_id, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS days,
       max(day) = (SELECT as_of FROM latest) AS ongoing
FROM silent GROUP BY location_id, run
"""

ITEMS_BOUGHT_TOGETHER_SQL = LAYER_CTES + """,
held AS (SELECT DISTINCT order_id, item_name FROM clean WHERE order_id IS NOT NULL AND quantity > 0),
sold AS (SELECT item_name, count(*) AS orders FROM held GROUP BY item_name),
pairs AS (
    SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS together
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.item_name < b.item_name
    GROUP BY a.item_name, b.item_name
)
SELECT item_a, item_b, CAST(together AS BIGINT), CAST(a.orders AS BIGINT), CAST(b.orders AS BIGINT),
       together * (SELECT count(DISTINCT order_id) FROM held) / CAST(a.orders * b.orders AS DOUBLE)
FROM pairs JOIN sold a ON a.item_name = item_a JOIN sold b ON b.item_name = item_b
"""

_DOLLARS = f"CASE WHEN starts_with({trimmed('item_price')}, '$') THEN substr({trimmed('item_price')}, 2) END"

REPAIR_QUARANTINED_LINES_SQL = f"""
WITH typed AS (
    SELECT {trimmed('order_id')} AS order_id, {trimmed('lineitem_id')} AS line_id, {trimmed('app_name')} AS brand,
           {trimmed('item_name')} AS item_name, {trimmed('item_category')} AS category,
           {iso_timestamp('creation_time_utc')} AS order_ts,
           {plain_decimal('item_price')} AS price, {plain_int('item_quantity')} AS qty,
           {trimmed('item_quantity')} AS sent_quantity, {_DOLLARS} AS dollars
    FROM raw_order_items
),
checked AS (
    SELECT *, line_id IS NOT NULL AND item_name IS NOT NULL AND category IS NOT NULL
              AND price IS NOT NULL AND qty IS NOT NULL AS complete
    FROM typed
),
prices AS (
    SELECT brand, item_name, order_ts, max(price) AS price FROM checked WHERE complete AND price > 0 GROUP BY ALL
),
categories AS (
    SELECT item_name, category FROM checked WHERE complete GROUP BY item_name, category
    QUALIFY row_number() OVER (PARTITION BY item_name ORDER BY count(*) DESC, category) = 1
),
filled AS (
    SELECT c.order_id, c.line_id, c.item_name, coalesce(c.category, k.category) AS category,
           coalesce(c.price, {plain_decimal('c.dollars')}, p.price) AS price,
           coalesce(c.qty, CASE WHEN regexp_full_match(c.sent_quantity, '[+-]?[0-9]+\\.0+')
                                THEN TRY_CAST(split_part(c.sent_quantity, '.', 1) AS INTEGER) END) AS qty
    FROM (SELECT * FROM checked WHERE NOT complete) c
    ASOF LEFT JOIN prices p ON c.brand = p.brand AND c.item_name = p.item_name AND c.order_ts >= p.order_ts
    LEFT JOIN categories k ON c.item_name = k.item_name
),
judged AS (
    SELECT *, line_id IS NOT NULL AND item_name IS NOT NULL AND category IS NOT NULL
              AND price IS NOT NULL AND qty IS NOT NULL AS repaired
    FROM filled
)
SELECT order_id, line_id, item_name, category, CAST(price AS DECIMAL(31,2)) AS unit_price, CAST(qty AS BIGINT) AS quantity,
       CASE WHEN repaired THEN CAST(CAST(price AS DECIMAL(20,2)) * qty AS DECIMAL(31,2)) END AS line_revenue, repaired
FROM judged
"""
