"""Queries over the silver and gold layers, each a function of (spark, root).

``root`` is the folder holding the three raw tables.  Each function builds
one lazy plan from the raw tables and returns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import clean as clean_ops
from tillflow.operators import marts
from tillflow.plans.stages import OrderTables


def silver_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Landed order lines typed into silver lines; nothing dropped."""
    return OrderTables(spark, root).silver_lines


def silver_order_item_options(spark: SparkSession, root: str) -> DataFrame:
    """Landed line options typed into silver options; repeats and orphans kept."""
    return OrderTables(spark, root).silver_options


def silver_date_dim(spark: SparkSession, root: str) -> DataFrame:
    """The landed calendar with boolean flags and a strictly parsed date."""
    return OrderTables(spark, root).silver_calendar


def clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """Complete silver lines with exact unit price, quantity and line revenue."""
    return OrderTables(spark, root).clean


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """The gold line fact: clean lines with their calendar attributes."""
    return clean_ops.fact_orders(OrderTables(spark, root).enriched)


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and revenue by brand, order date and item name."""
    return marts.sales_summary(OrderTables(spark, root).enriched)


def item_performance(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and revenue per item id, name and category, before the calendar join."""
    return marts.item_performance(OrderTables(spark, root).clean)


def customer_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders, lifetime value and average order value per customer."""
    return marts.customer_metrics(OrderTables(spark, root).enriched)


def customer_metrics_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The customer mart keyed by the store column, as positional source
    schemas label it."""
    return marts.customer_metrics(OrderTables(spark, root).enriched, customer_column="location_id")


def weekly_trends(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and revenue by brand and calendar week number, years folded."""
    return marts.weekly_trends(OrderTables(spark, root).enriched)


def holiday_vs_nonholiday(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and revenue on holidays, other days and days missing from the calendar."""
    return marts.holiday_vs_nonholiday(OrderTables(spark, root).enriched)
