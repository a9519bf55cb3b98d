"""Silver to gold, first half: complete lines, exact line money, calendar join."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import MONEY, money

# Columns the gold job needs from silver lines.
REQUIRED_LINE_COLUMNS = (
    "brand",
    "customer_id",
    "order_id",
    "menu_item_id",
    "item_name",
    "category",
    "price",
    "qty",
    "order_date",
)

# A line is complete when all of these are present.
COMPLETE_LINE_COLUMNS = ("menu_item_id", "item_name", "category", "price", "qty")

CALENDAR_ATTRIBUTES = (
    "year",
    "month",
    "week_of_year",
    "weekday_name",
    "is_weekend",
    "is_holiday",
    "holiday_name",
)


class MissingColumnsError(ValueError):
    """A table lacks columns a job needs."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Fail, naming every missing column, unless ``df`` has all of ``columns``."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def clean_lines(silver: DataFrame) -> DataFrame:
    """Complete silver lines priced exactly.

    Keeps lines whose item id, name, category, price and quantity are all
    present; NULL orders, customers, brands and dates, repeated rows, zero and
    negative quantities all stay.  ``line_revenue`` is price times quantity in
    cents (decimal times integer is exact, so no rounding happens).
    """
    require_columns(silver, REQUIRED_LINE_COLUMNS, "silver order lines")
    complete = F.lit(True)
    for c in COMPLETE_LINE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return silver.where(complete).select(
        "line_id",
        "order_id",
        "brand",
        "location_id",
        "customer_id",
        "is_reward",
        "menu_item_id",
        "item_name",
        "category",
        "order_date",
        F.col("price").cast(MONEY).alias("unit_price"),
        F.col("qty").cast("bigint").alias("quantity"),
        money(F.col("price") * F.col("qty")).alias("line_revenue"),
    )


def calendar_attributes(calendar: DataFrame) -> DataFrame:
    """The joinable part of the silver calendar: rows with a readable date."""
    return calendar.where(F.col("cal_date").isNotNull()).select("cal_date", *CALENDAR_ATTRIBUTES)


def enrich_with_calendar(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left-join every clean line to each calendar row of its date.

    Lines without a match keep NULL attributes (flags included); a day listed
    twice yields two rows.  The calendar is one row per day, so its size is
    bounded by the date range and not by the order volume: the planner
    broadcasts it when its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join
    otherwise, and adaptive execution re-checks the size at run time.  The
    line side is never shuffled while the calendar stays small.
    """
    cal = calendar_attributes(calendar)
    return lines.join(cal, lines["order_date"] == cal["cal_date"], "left").drop("cal_date")


def fact_orders(enriched: DataFrame) -> DataFrame:
    """The gold line fact: one row per enriched line."""
    return enriched.select(
        "order_id",
        "customer_id",
        F.col("brand").alias("store_name"),
        F.col("menu_item_id").alias("item_id"),
        "item_name",
        "category",
        "unit_price",
        "quantity",
        F.col("line_revenue").alias("total_sales"),
        "order_date",
        *CALENDAR_ATTRIBUTES,
    )
