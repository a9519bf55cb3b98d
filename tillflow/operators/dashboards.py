"""What the dashboard pages compute from the gold marts.

Each page loads a mart, derives a few columns and shows figures and charts.
These functions are those derivations as Spark plans.  Scalar facts such as
"the latest date in the data" or "the median price" are one-row aggregates,
computed once and embedded as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, LongType

from tillflow.functions import MONEY
from tillflow.functions.scalars import fact
from tillflow.operators.quantiles import exact_percentiles, positions
from tillflow.operators.summaries import (
    box_stats,
    histogram,
    kpi_row,
    mean,
    one_row,
    total,
)
from tillflow.session import cut_lineage, stage


def _money_zero():
    return F.lit(0).cast(MONEY)


def safe_measures(
    mart: DataFrame,
    measures: dict[str, DataType],
    date_columns: Sequence[str] = ("order_date",),
) -> DataFrame:
    """A mart as a dashboard loads it: measures that are NULL or not numeric
    become 0, dates that are not valid become NULL; absent columns are
    skipped and all other columns pass through."""
    cols = []
    for c in mart.columns:
        if c in measures:
            parsed = F.col(c).try_cast(measures[c])
            cols.append(F.coalesce(parsed, F.lit(0).cast(measures[c])).alias(c))
        elif c in date_columns:
            cols.append(F.col(c).cast("string").try_cast(DateType()).alias(c))
        else:
            cols.append(F.col(c))
    return mart.select(*cols)


def safe_sales_summary(sales_summary: DataFrame) -> DataFrame:
    return safe_measures(
        sales_summary, {"total_quantity": LongType(), "total_sales": DecimalType(31, 2)}
    )


def brand_recency(sales: DataFrame) -> DataFrame:
    """Each brand's last order date and days from it to the latest date in
    the data (NULL-brand rows count toward that latest date).  ``sales`` is the
    sales mart or the lines it is made of."""
    last = cut_lineage(sales.groupBy("brand").agg(F.max("order_date").alias("last_order_date")))
    as_of = fact(last.agg(F.max("last_order_date")))
    return last.where(F.col("brand").isNotNull()).select(
        "brand",
        "last_order_date",
        F.datediff(as_of, F.col("last_order_date")).alias("days_since_last_order"),
    )


def brand_performance(sales_summary: DataFrame) -> DataFrame:
    """Quantity and sales per non-NULL brand."""
    return (
        sales_summary.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(
            F.sum("total_quantity").alias("total_quantity"),
            F.sum("total_sales").cast(MONEY).alias("total_sales"),
        )
    )


def below_median_price_flag(item_performance: DataFrame) -> DataFrame:
    """Flag items whose average selling price is strictly below the median.

    ``avg_price`` is revenue over quantity as a double; a zero quantity gives
    +infinity or -infinity with the sign of the revenue, and NULL when the
    revenue is zero too.  The median is exact (see ``exact_percentiles``),
    computed once and embedded in the plan as a literal.  The item table is
    written once, as it has about one row for each order line; the median and
    the result read only the columns they need from it.
    """
    revenue = F.col("total_revenue").cast("double")
    qty = F.col("total_quantity_sold")
    avg_price = (
        F.when(qty != 0, revenue / qty.cast("double"))
        .when(revenue > 0, F.lit(float("inf")))
        .when(revenue < 0, F.lit(float("-inf")))
    )
    priced = stage(item_performance.withColumn("avg_price", avg_price), "priced-items")
    median = fact(exact_percentiles(priced, "avg_price", [0.5]).select("avg_price"))
    flag = F.when(F.col("avg_price") < median, F.lit("Yes")).otherwise(F.lit("No"))
    return priced.withColumn("discount_applied", flag)


def loyalty_status_fallback(customer_metrics: DataFrame) -> DataFrame:
    """Label customers Member / Non-Member by the parity of their row number
    in customer id order (NULL last), as the pages do when no real status
    exists.  The label is a placeholder, not membership."""
    numbered = positions(customer_metrics, "customer_id")
    label = F.when(F.col("position") % 2 == 0, F.lit("Member")).otherwise(F.lit("Non-Member"))
    return numbered.select(*customer_metrics.columns, label.alias("loyalty_status"))


def customer_segmentation_points(with_status: DataFrame) -> DataFrame:
    return with_status.select("customer_id", "total_orders", "lifetime_value", "loyalty_status")


def weekly_brand_series(weekly_trends: DataFrame) -> DataFrame:
    """Weekly sales and quantity per brand, ordered by brand then week."""
    return weekly_trends.select("brand", "week_of_year", "weekly_sales", "weekly_quantity").orderBy(
        F.col("brand").asc_nulls_last(), F.col("week_of_year").asc_nulls_last()
    )


# Page figures.


def kpi_overview(sales_summary: DataFrame, customer_metrics: DataFrame, item_performance: DataFrame) -> DataFrame:
    sales = sales_summary.agg(
        total("total_sales", _money_zero()).cast(MONEY).alias("total_sales"),
        total("total_quantity").alias("total_orders"),
    )
    customers = customer_metrics.agg(
        F.count("customer_id").alias("customers"),
        mean("lifetime_value").alias("avg_lifetime_value"),
        mean("total_orders").alias("avg_orders"),
    )
    items = item_performance.agg(
        F.count("item_id").alias("items"),
        mean("total_revenue").alias("avg_item_revenue"),
    )
    return one_row(sales, customers, items)


def kpi_customers(customer_metrics: DataFrame) -> DataFrame:
    return kpi_row(
        customer_metrics,
        [
            ("customers", "customer_id", "count"),
            ("avg_orders", "total_orders", "mean"),
            ("avg_lifetime_value", "lifetime_value", "mean"),
        ],
    )


def kpi_churn(recency: DataFrame) -> DataFrame:
    return recency.agg(
        F.count(F.lit(1)).alias("brands"),
        F.max("days_since_last_order").alias("max_days"),
        mean("days_since_last_order").alias("avg_days"),
    )


def kpi_trends(weekly_trends: DataFrame) -> DataFrame:
    return weekly_trends.agg(
        total("weekly_sales", _money_zero()).cast(MONEY).alias("total_sales"),
        mean("weekly_sales").alias("avg_weekly_sales"),
        mean("weekly_quantity").alias("avg_weekly_quantity"),
    )


def kpi_locations(brand_perf: DataFrame) -> DataFrame:
    return brand_perf.agg(
        total("total_sales", _money_zero()).cast(MONEY).alias("total_sales"),
        total("total_quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("brands"),
    )


def kpi_pricing(item_performance: DataFrame) -> DataFrame:
    return item_performance.agg(
        F.count("item_id").alias("items"),
        mean("total_revenue").alias("avg_item_revenue"),
        total("total_revenue", _money_zero()).cast(MONEY).alias("total_revenue"),
    )


# Chart data.


def order_value_histogram(with_status: DataFrame) -> DataFrame:
    return histogram(with_status, "avg_order_value", 30, ["loyalty_status"])


def order_frequency_histogram(with_status: DataFrame) -> DataFrame:
    return histogram(with_status, "total_orders", 30, ["loyalty_status"])


def recency_histogram(recency: DataFrame) -> DataFrame:
    return histogram(recency, "days_since_last_order", 20)


def discount_quantity_histogram(flagged: DataFrame) -> DataFrame:
    return histogram(flagged, "total_quantity_sold", 30, ["discount_applied"])


def loyalty_value_box(with_status: DataFrame) -> DataFrame:
    return box_stats(with_status, "lifetime_value", ["loyalty_status"])


def discount_revenue_box(flagged: DataFrame) -> DataFrame:
    return box_stats(flagged, "total_revenue", ["discount_applied"])


def recency_box(recency: DataFrame) -> DataFrame:
    return box_stats(recency, "days_since_last_order", ["brand"])
