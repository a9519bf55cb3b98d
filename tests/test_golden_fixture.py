"""A twelve-line hand-made export that packs the awkward cases: time-zone
offsets, padded booleans, exact repeats, zero quantities, bad times, NULL
brands and ids, unreadable prices and a misformatted calendar row.  All ids
and values are made up for the test."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillflow.operators import clean as clean_ops
from tillflow.operators import conform, dashboards, marts
from tillflow.sources.raw import RAW_CALENDAR_SCHEMA, RAW_LINE_SCHEMA, RAW_OPTION_SCHEMA

LINES = [
    ("North", "R1", "2023-01-02T10:00:00Z", "O1", "U1", "C1", "true", "USD", "L1", "Main", "Bowl", "10.00", "1"),
    ("North", "R1", "2023-01-02T10:00:00Z", "O1", "U1", "C1", "true", "USD", "L2", "Drink", "Tea", "2.50", "2"),
    ("North", "R2", "2023-07-03T23:30:00-05:00", "O2", "U1", "C1", " TRUE ", "USD", "L3", "Main", "Bowl", "5.01", "1"),
    ("South", "R3", "2023-07-04T12:00:00Z", "O3", "U2", None, "false", "USD", "L4", "Main", "Wrap", "8.00", "3"),
    ("South", "R3", "2023-07-04T12:00:00Z", "O3", "U2", None, "false", "USD", "L4", "Main", "Wrap", "8.00", "3"),
    ("North", "R1", "2024-01-02T09:00:00Z", "O4", None, None, "1", "USD", "L5", "Drink", "Tea", "2.50", "1"),
    ("South", "R3", "2023-03-05T09:00:00Z", "O5", "U3", None, "false", "USD", "L6", "Main", "Wrap", "8.00", "0"),
    ("South", "R3", "not-a-time", "O6", "U3", None, "false", "USD", "L7", "Drink", "Tea", "2.50", "2"),
    (None, "R2", "2024-01-05T09:00:00Z", None, "U4", None, "false", "USD", "L8", "Main", "Bowl", "10.00", "1"),
    ("North", "R1", "2023-01-02T11:00:00Z", "O7", "U2", None, "false", "USD", "L9", "Main", "Bowl", "abc", "1"),
    ("North", "R1", "2023-01-02T11:00:00Z", "O7", "U2", None, "false", "USD", "L10", None, "Bowl", "10.00", "1"),
    ("North", "R1", "2023-01-02T11:00:00Z", "O7", "U2", None, "false", "USD", "L11", "Main", "Bowl", "10.00", "2.0"),
]

OPTIONS = [
    ("O1", "L1", "Extras", "Avocado", "1.50", "2"),
    ("O1", "L1", "Promo", "Coupon", "-2.00", "1"),
    ("O3", "L4", "Extras", "Sauce", "0.00", "1"),
    ("O9", "L99", "Extras", "Cheese", "1.00", "1"),
]

CALENDAR = [
    ("2023-01-02", 2023, 1, 1, "Monday", "false", "false", None),
    ("2023-07-04", 2023, 7, 27, "Tuesday", "FALSE", " True ", "Independence Day"),
    ("2024-01-02", 2024, 1, 1, "Tuesday", "0", "1", None),
    ("05-03-2023", 2023, 3, 9, "Sunday", "true", None, None),
]


@pytest.fixture(scope="module")
def layers(spark):
    raw = spark.createDataFrame(LINES, RAW_LINE_SCHEMA)
    silver = conform.silver_order_items(raw)
    calendar = conform.silver_date_dim(spark.createDataFrame(CALENDAR, RAW_CALENDAR_SCHEMA))
    clean = clean_ops.clean_lines(silver)
    enriched = clean_ops.enrich_with_calendar(clean, calendar)
    options = conform.silver_order_item_options(spark.createDataFrame(OPTIONS, RAW_OPTION_SCHEMA))
    return {"silver": silver, "calendar": calendar, "clean": clean, "enriched": enriched, "options": options}


def _null_last(row):
    return tuple((x is None, x if x is not None else 0) for x in row)


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=_null_last)


def test_clean_lines_drop_incomplete(layers):
    enriched = layers["enriched"]
    totals = enriched.agg(F.count(F.lit(1)), F.sum("quantity"), F.sum("line_revenue")).first()
    assert tuple(totals) == (9, 14, Decimal("85.51"))


def test_customer_metrics(layers):
    got = {r[0]: tuple(r[1:]) for r in marts.customer_metrics(layers["enriched"]).collect()}
    assert got == {
        "U1": (2, Decimal("20.01"), Decimal("10.01")),
        "U2": (1, Decimal("48.00"), Decimal("48.00")),
        "U3": (2, Decimal("5.00"), Decimal("2.50")),
        "U4": (0, Decimal("10.00"), Decimal("0.00")),
        None: (1, Decimal("2.50"), Decimal("2.50")),
    }


def test_store_keyed_customer_metrics(layers):
    got = _rows(marts.customer_metrics(layers["enriched"], "location_id"), "customer_id", "total_orders", "lifetime_value")
    assert got == [("R1", 2, Decimal("17.50")), ("R2", 1, Decimal("15.01")), ("R3", 3, Decimal("53.00"))]


def test_weekly_trends_fold_years(layers):
    got = _rows(marts.weekly_trends(layers["enriched"]), "brand", "week_of_year", "weekly_quantity", "weekly_sales")
    assert sorted(got, key=_null_last) == sorted(
        [
            ("North", 1, 4, Decimal("17.50")),
            ("North", 27, 1, Decimal("5.01")),
            ("South", 27, 6, Decimal("48.00")),
            ("South", None, 2, Decimal("5.00")),
            (None, None, 1, Decimal("10.00")),
        ],
        key=_null_last,
    )


def test_holiday_split(layers):
    got = {r[0]: (r[1], r[2]) for r in marts.holiday_vs_nonholiday(layers["enriched"]).collect()}
    assert got == {True: (7, Decimal("53.01")), False: (4, Decimal("17.50")), None: (3, Decimal("15.00"))}


def test_brand_recency_and_median_flag(layers):
    summary = marts.sales_summary(layers["enriched"])
    recency = {r[0]: r[2] for r in dashboards.brand_recency(summary).collect()}
    assert recency == {"North": 3, "South": 185}
    flagged = dashboards.below_median_price_flag(marts.item_performance(layers["clean"]))
    yes = sorted(r[0] for r in flagged.where(F.col("discount_applied") == "Yes").select("item_id").collect())
    assert yes == ["L2", "L5", "L7"]
