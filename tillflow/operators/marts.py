"""Gold marts over the enriched lines.

Every mart is one ``groupBy().agg()``: Spark aggregates partially inside each
map task, so only one partial row per key and task crosses the shuffle and a
hot key (the flagship store, the NULL guest customer) never lands whole on
one reducer.  Distinct order counts use Spark's two-level distinct
aggregation, which first shuffles on (key, order_id) and is therefore also
safe for a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import divide_to_cents, money_sum
from tillflow.functions.money import MONEY


def sales_summary(enriched: DataFrame) -> DataFrame:
    """Quantity and revenue by brand, order date and item name (NULL keys group)."""
    return enriched.groupBy("brand", "order_date", "item_name").agg(
        F.sum("quantity").alias("total_quantity"),
        money_sum("line_revenue").alias("total_sales"),
    )


def item_performance(lines: DataFrame) -> DataFrame:
    """Quantity and revenue per item id, name and category.

    Takes clean lines from before the calendar join, so a repeated calendar
    day does not count twice here.
    """
    return lines.groupBy(
        F.col("menu_item_id").alias("item_id"), "item_name", "category"
    ).agg(
        F.sum("quantity").alias("total_quantity_sold"),
        money_sum("line_revenue").alias("total_revenue"),
    )


def customer_metrics(enriched: DataFrame, customer_column: str = "customer_id") -> DataFrame:
    """Distinct orders, lifetime value and average order value per customer.

    The average is rounded half away from zero to cents and is 0.00 for a
    customer with no order ids.  ``customer_column`` picks the grouping
    column: ``location_id`` reproduces the store-keyed layout some source
    systems label as customers.
    """
    grouped = enriched.groupBy(F.col(customer_column).alias("customer_id")).agg(
        F.count_distinct("order_id").alias("total_orders"),
        money_sum("line_revenue").alias("lifetime_value"),
    )
    average = divide_to_cents(F.col("lifetime_value"), F.col("total_orders"))
    return grouped.select(
        "customer_id",
        "total_orders",
        "lifetime_value",
        F.coalesce(average, F.lit(0).cast(MONEY)).alias("avg_order_value"),
    )


def weekly_trends(enriched: DataFrame) -> DataFrame:
    """Quantity and revenue by brand and the calendar's week number.

    The year is not a key, so the same week number of two years folds into
    one row; lines without a calendar row form the NULL week.
    """
    return enriched.groupBy("brand", "week_of_year").agg(
        F.sum("quantity").alias("weekly_quantity"),
        money_sum("line_revenue").alias("weekly_sales"),
    )


def holiday_vs_nonholiday(enriched: DataFrame) -> DataFrame:
    """Quantity and revenue on holidays, other days, and days missing from
    the calendar (NULL)."""
    return enriched.groupBy("is_holiday").agg(
        F.sum("quantity").alias("total_quantity"),
        money_sum("line_revenue").alias("total_sales"),
    )
