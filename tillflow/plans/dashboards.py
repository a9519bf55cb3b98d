"""Dashboard figures and chart data over one root folder of raw tables,
each a function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import dashboards as dash
from tillflow.operators import marts
from tillflow.operators import clean as clean_ops
from tillflow.plans.stages import OrderTables
from tillflow.session import stage


def _sales_summary(t: OrderTables) -> DataFrame:
    return marts.sales_summary(t.enriched)


def _customer_metrics(t: OrderTables) -> DataFrame:
    return marts.customer_metrics(t.enriched)


def _item_performance(t: OrderTables) -> DataFrame:
    return marts.item_performance(t.clean)


# Charts read the labelled customers, brand recency and flagged items in several passes
# (bounds, then bins; quartiles, then whiskers).  Each of the three is a light plan over a
# table that its operator has written once: one row per customer, brand or item.


def _with_status(t: OrderTables) -> DataFrame:
    return dash.loyalty_status_fallback(_customer_metrics(t))


def _recency(t: OrderTables) -> DataFrame:
    return dash.brand_recency(t.enriched)


def _flagged(t: OrderTables) -> DataFrame:
    return dash.below_median_price_flag(_item_performance(t))


def safe_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """The sales mart as a dashboard loads it: unreadable measures 0, bad dates NULL."""
    return dash.safe_sales_summary(_sales_summary(OrderTables(spark, root)))


def brand_recency(spark: SparkSession, root: str) -> DataFrame:
    """Each brand's last order date and days since, up to the latest date in the data."""
    return _recency(OrderTables(spark, root))


def below_median_price_flag(spark: SparkSession, root: str) -> DataFrame:
    """Items flagged Yes when their average selling price is below the median item's."""
    return _flagged(OrderTables(spark, root))


def brand_performance(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and sales per non-NULL brand."""
    return dash.brand_performance(_sales_summary(OrderTables(spark, root)))


def loyalty_status_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Customers labelled Member or Non-Member by row position, as the pages do without a status."""
    return _with_status(OrderTables(spark, root))


def customer_segmentation_points(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lifetime value and loyalty label per customer, for the scatter chart."""
    return dash.customer_segmentation_points(_with_status(OrderTables(spark, root)))


def weekly_brand_series(spark: SparkSession, root: str) -> DataFrame:
    """Weekly sales and quantity per brand, ordered by brand and week."""
    return dash.weekly_brand_series(marts.weekly_trends(OrderTables(spark, root).enriched))


def kpi_overview(spark: SparkSession, root: str) -> DataFrame:
    """Home page figures."""
    t = OrderTables(spark, root)
    needed = ["order_id", "customer_id", "menu_item_id", "item_name", "category", "order_date", "quantity", "line_revenue"]
    clean = stage(t.clean.select(*needed), "overview-lines")
    enriched = clean_ops.enrich_with_calendar(clean, t.silver_calendar)
    # Totals over the sales mart are totals over its lines.
    sales = enriched.select(F.col("quantity").alias("total_quantity"), F.col("line_revenue").alias("total_sales"))
    return dash.kpi_overview(sales, marts.customer_metrics(enriched), marts.item_performance(clean))


def kpi_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer and loyalty page figures."""
    return dash.kpi_customers(_customer_metrics(OrderTables(spark, root)))


def kpi_churn(spark: SparkSession, root: str) -> DataFrame:
    """Churn page figures."""
    return dash.kpi_churn(_recency(OrderTables(spark, root)))


def kpi_trends(spark: SparkSession, root: str) -> DataFrame:
    """Trends page figures."""
    return dash.kpi_trends(marts.weekly_trends(OrderTables(spark, root).enriched))


def kpi_locations(spark: SparkSession, root: str) -> DataFrame:
    """Location page figures, without NULL-brand sales."""
    return dash.kpi_locations(dash.brand_performance(_sales_summary(OrderTables(spark, root))))


def kpi_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Pricing page figures."""
    return dash.kpi_pricing(_item_performance(OrderTables(spark, root)))


def order_value_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Average order value in 30 bins by loyalty label."""
    return dash.order_value_histogram(_with_status(OrderTables(spark, root)))


def order_frequency_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Orders per customer in 30 bins by loyalty label."""
    return dash.order_frequency_histogram(_with_status(OrderTables(spark, root)))


def recency_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Days since each brand's last order in 20 bins."""
    return dash.recency_histogram(_recency(OrderTables(spark, root)))


def discount_quantity_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Quantity sold per item in 30 bins by discount flag."""
    return dash.discount_quantity_histogram(_flagged(OrderTables(spark, root)))


def loyalty_value_box(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of lifetime value per loyalty label."""
    return dash.loyalty_value_box(_with_status(OrderTables(spark, root)))


def discount_revenue_box(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of item revenue per discount flag."""
    return dash.discount_revenue_box(_flagged(OrderTables(spark, root)))


def recency_box(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of days since last order per brand."""
    return dash.recency_box(_recency(OrderTables(spark, root)))
