"""Sales by period and store, the store dimension and a gap-free calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import money_sum
from tillflow.operators.clean import COMPLETE_LINE_COLUMNS
from tillflow.operators.quantiles import rank_spans
from tillflow.session import cut_lineage


def week_start(d: Column) -> Column:
    """The Monday on or before a date (pure date arithmetic, no time zone)."""
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def period_start(d: Column, grain: str) -> Column:
    """First day of the day, week (Monday) or month holding date ``d``."""
    if grain == "day":
        return d
    if grain == "week":
        return week_start(d)
    if grain == "month":
        return F.trunc(d, "month")
    raise ValueError(f"unknown grain {grain!r}; expected day, week or month")


# Name of the period column each grain produces.
PERIOD_COLUMNS = {"day": "order_date", "week": "week_start", "month": "month"}


def sales_by_period(clean: DataFrame, grain: str, by: Sequence[str] = ()) -> DataFrame:
    """Orders (distinct non-NULL ids), quantity and exact revenue per period
    start and ``by`` columns (NULL a group), over lines with a date.  Keyed on
    the period's first day, so the same week or month of two years stays apart."""
    period = period_start(F.col("order_date"), grain).alias(PERIOD_COLUMNS[grain])
    return (
        clean.where(F.col("order_date").isNotNull())
        .groupBy(period, *by)
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("quantity"),
            money_sum("line_revenue").alias("revenue"),
        )
    )


def weekly_sales_by_brand(clean: DataFrame) -> DataFrame:
    """Orders, quantity and revenue per (Monday-started week, brand); unlike
    the week-number mart, years stay apart."""
    return sales_by_period(clean, "week", ["brand"])


def monthly_sales_by_location(clean: DataFrame) -> DataFrame:
    """Orders, quantity and revenue per (month, store)."""
    return sales_by_period(clean, "month", ["location_id"])


def descending_rank(df: DataFrame, value: str) -> DataFrame:
    """``df`` with ``rank`` = 1 + rows with a strictly greater ``value``
    (ties share a rank, gaps follow); NULL values get NULL.

    Computed from exact rank spans rather than a window over the whole
    table, so no single task has to sort every row.
    """
    spans = rank_spans(df.select(value), value).select(
        F.col(value).alias("_v"), (F.col("n") - F.col("start") - F.col("count") + 1).alias("rank")
    )
    return df.join(spans, df[value] == spans["_v"], "left").drop("_v")


def location_ranking(clean: DataFrame) -> DataFrame:
    """Revenue, orders, order value and revenue rank per store."""
    per = (
        clean.where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(money_sum("line_revenue").alias("revenue"), F.count_distinct("order_id").alias("orders"))
    )
    per = per.withColumn(
        "avg_order_value",
        F.when(F.col("orders") != 0, F.col("revenue").cast("double") / F.col("orders")),
    )
    ranked = descending_rank(cut_lineage(per), "revenue")
    return ranked.select(
        "location_id", "revenue", "orders", "avg_order_value", F.col("rank").cast("int").alias("revenue_rank")
    )


def dim_location(clean: DataFrame) -> DataFrame:
    """First and last trading date, brand count and customer count per store."""
    return (
        clean.where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            F.count_distinct("brand").alias("brands"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def dim_date(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every day from the first to the last order date, with its attributes.

    The day range is generated from the two bounding dates, so its size is
    the span of the data in days.  Holidays come from the landed calendar:
    a day is a holiday when any calendar row of that date says so, named by
    the greatest holiday name among those rows.
    """
    bounds = clean.where(F.col("order_date").isNotNull()).agg(
        F.min("order_date").alias("lo"), F.max("order_date").alias("hi")
    )
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("cal_date"))
    holidays = (
        calendar.where(F.col("cal_date").isNotNull() & F.col("is_holiday"))
        .groupBy(F.col("cal_date").alias("holiday_date"))
        .agg(F.max("holiday_name").alias("holiday_name"))
    )
    joined = days.join(holidays, days["cal_date"] == holidays["holiday_date"], "left")
    d = F.col("cal_date")
    return joined.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("week_of_year"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.col("holiday_date").isNotNull().alias("is_holiday"),
        "holiday_name",
    )


def menu_price_history(clean: DataFrame) -> DataFrame:
    """Every unit price each brand sold each item at, with the first and last
    order date at that price, lines and quantity: a price change shows as a
    new row whose first date follows the old price's last date.  A price that
    returns later stays one row.  Sorted by brand, item and first date."""
    return (
        clean.where(F.col("order_date").isNotNull())
        .groupBy("brand", "item_name", "unit_price")
        .agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("quantity"),
        )
        .orderBy("brand", "item_name", "first_date", "unit_price")
    )


def hourly_sales_profile(silver_lines: DataFrame) -> DataFrame:
    """Orders, quantity and exact revenue by brand, UTC weekday and hour of the
    order time, over complete lines with a readable time: when each brand is
    busy, for staffing and preparation."""
    timed = silver_lines.where(F.col("order_ts").isNotNull())
    complete = F.lit(True)
    for c in COMPLETE_LINE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    wall = F.col("order_ts").cast("timestamp_ntz")
    utc = F.convert_timezone(None, F.lit("UTC"), wall)
    return (
        timed.where(complete)
        .groupBy(
            "brand",
            F.date_format(utc, "EEEE").alias("weekday_name"),
            F.hour(utc).alias("hour"),
        )
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum(F.col("qty").cast("bigint")).alias("quantity"),
            money_sum(F.col("price") * F.col("qty")).alias("revenue"),
        )
    )
