"""Customer, store, option and sketch analytics over one root folder of raw
tables, each a function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import (
    baskets, churn_model, customers, dedup, joining_effect, marts, options, price_response as prices, sales, sales_cube as cube, sales_forecast, sketches, store_days, value_forecast
)
from tillflow.plans.stages import OrderTables
from tillflow.session import stage


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: first and last order date, latest card, real membership."""
    return customers.dim_customer(OrderTables(spark, root).silver_lines)


def customer_daily_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and running lifetime value per customer and active day."""
    return customers.customer_daily_ltv(OrderTables(spark, root).clean)


def clv_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cumulative revenue per customer acquired so far."""
    return customers.clv_trend(OrderTables(spark, root).clean)


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and money scores 1 to 5 and a segment per customer."""
    return customers.rfm_segments(OrderTables(spark, root).clean)


def customer_churn_risk(spark: SparkSession, root: str) -> DataFrame:
    """Days since last order, mean gap between order days and churn status per customer."""
    return customers.customer_churn_risk(OrderTables(spark, root).clean)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each monthly acquisition cohort active in each later month."""
    return customers.cohort_retention(OrderTables(spark, root).clean)


def loyalty_impact(spark: SparkSession, root: str) -> DataFrame:
    """Members against non-members."""
    t = OrderTables(spark, root)
    return customers.loyalty_impact(marts.customer_metrics(t.enriched), customers.dim_customer(t.silver_lines))


def churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each customer places no order in the next 90 days."""
    return churn_model.churn_prediction(OrderTables(spark, root).clean)


def weekly_sales_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Orders, quantity and revenue per Monday-started week and brand."""
    return sales.weekly_sales_by_brand(OrderTables(spark, root).clean)


def monthly_sales_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Orders, quantity and revenue per month and store."""
    return sales.monthly_sales_by_location(OrderTables(spark, root).clean)


def location_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders, order value and revenue rank per store."""
    return sales.location_ranking(OrderTables(spark, root).clean)


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    """Store dimension: trading dates, brand and customer counts."""
    return sales.dim_location(OrderTables(spark, root).clean)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """A gap-free calendar over the order dates, holidays from the landed calendar."""
    t = OrderTables(spark, root)
    return sales.dim_date(t.clean, t.silver_calendar)


def order_net_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Item revenue, add-ons, discounts and net revenue per order."""
    t = OrderTables(spark, root)
    return options.order_net_revenue(t.clean, t.silver_options)


def discount_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Discounted against full-price orders."""
    t = OrderTables(spark, root)
    return options.discount_effectiveness(options.order_net_revenue(t.clean, t.silver_options))


def option_attach_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of lines sold with options and the option money per item name."""
    t = OrderTables(spark, root)
    return options.option_attach_rate(t.clean, t.silver_options)


def deduplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """One silver line per order and line id: the newest."""
    return dedup.deduplicate_lines(OrderTables(spark, root).silver_lines)


def approx_distinct_entities(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimates of distinct customers, orders and stores."""
    return sketches.approx_distinct_entities(OrderTables(spark, root).raw_lines)


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch unit-price quantiles per category."""
    return sketches.approx_price_quantiles(OrderTables(spark, root).clean)


def approx_customer_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch deciles of customer lifetime value."""
    return sketches.approx_customer_value_quantiles(marts.customer_metrics(OrderTables(spark, root).enriched))


def menu_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each price each brand sold each item at, with its first and last date."""
    return sales.menu_price_history(OrderTables(spark, root).clean)


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """Orders, quantity and revenue by brand, UTC weekday and hour."""
    return sales.hourly_sales_profile(OrderTables(spark, root).silver_lines)


def option_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Lines carrying each option, its share within its group and its money."""
    t = OrderTables(spark, root)
    return options.option_popularity(t.clean, t.silver_options)


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """How often two menu items are ordered together, and how that compares with chance."""
    return baskets.items_bought_together(OrderTables(spark, root).clean)


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales with all subtotals by month, brand and store."""
    return cube.sales_cube(OrderTables(spark, root).clean)


def store_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected daily revenue of each store over the last four weeks, made from earlier lines."""
    return sales_forecast.store_sales_forecast(OrderTables(spark, root).clean)


def customer_value_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Revenue expected from each customer over the last 90 days, made from earlier lines."""
    return value_forecast.customer_value_forecast(OrderTables(spark, root).clean)


def price_response(spark: SparkSession, root: str) -> DataFrame:
    """How strongly quantities react to prices, by menu category."""
    return prices.price_response(OrderTables(spark, root).clean)


def store_day_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Orders of each store and day against the number expected, and whether chance explains the difference."""
    return store_days.store_day_anomalies(OrderTables(spark, root).silver_lines)


def loyalty_joining_effect(spark: SparkSession, root: str) -> DataFrame:
    """New members and what they spent before and after joining, each with a like customer who had not joined.

    The mean difference and how alike both groups were are written beside it, as ``joining-report``.
    """
    pairs = stage(joining_effect.loyalty_joining_effect(OrderTables(spark, root).clean), "joining-pairs")
    stage(joining_effect.joining_report(pairs), "joining-report")
    return pairs
