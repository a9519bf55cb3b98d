"""Audit queries over one root folder of raw tables, each a function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import audit, feeds, marts
from tillflow.operators import clean as clean_ops
from tillflow.plans.stages import OrderTables
from tillflow.session import stage
from tillflow.sources.raw import RAW_CALENDAR, RAW_LINES, RAW_OPTIONS


def _curated_inputs(t: OrderTables) -> dict[str, DataFrame]:
    return {
        "order_items": t.raw_lines,
        "order_item_options": t.raw_options,
        "date_dim": t.raw_calendar,
    }


def raw_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each landed table."""
    t = OrderTables(spark, root)
    return audit.row_counts({RAW_LINES: t.raw_lines, RAW_OPTIONS: t.raw_options, RAW_CALENDAR: t.raw_calendar})


def curated_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct full primary keys each keyed table can hold."""
    return audit.curated_row_counts(_curated_inputs(OrderTables(spark, root)))


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every primary key value held by more than one landed row, and whether those rows are identical."""
    return audit.key_violations(_curated_inputs(OrderTables(spark, root)))


def order_time_range(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest parsed order time."""
    return audit.order_time_range(OrderTables(spark, root).silver_lines)


def distinct_entities(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct store ids and brand names as stored."""
    return audit.distinct_entities(OrderTables(spark, root).raw_lines)


def top_brands(spark: SparkSession, root: str) -> DataFrame:
    """The 20 brand names with the most landed lines."""
    return audit.top_brands(OrderTables(spark, root).raw_lines)


def top_brand_locations(spark: SparkSession, root: str) -> DataFrame:
    """The 20 brand and store pairs with the most landed lines."""
    return audit.top_brand_locations(OrderTables(spark, root).raw_lines)


def latest_lines(spark: SparkSession, root: str) -> DataFrame:
    """The 25 newest landed lines, as a spot check."""
    return audit.latest_lines(OrderTables(spark, root).raw_lines)


def non_numeric_audit(spark: SparkSession, root: str) -> DataFrame:
    """Up to 50 price and quantity pairs that fail numeric conversion."""
    return audit.non_numeric_audit(OrderTables(spark, root).raw_lines)


def stage_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of clean lines, enriched lines and the item mart."""
    t = OrderTables(spark, root)
    return audit.stage_profile(t.clean, t.silver_calendar)


def foreign_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Children, NULL keys and orphans for options to lines and lines to calendar."""
    t = OrderTables(spark, root)
    return audit.foreign_key_audit(t.clean, t.silver_options, t.silver_calendar)


def currency_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lines, clean lines and clean revenue per currency code as written."""
    return audit.currency_audit(OrderTables(spark, root).silver_lines)


def gold_revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Totals of each gold table against the revenue of the lines it came from."""
    t = OrderTables(spark, root)
    clean = stage(t.clean.drop("line_id", "location_id", "is_reward"), "clean-lines")
    enriched = clean_ops.enrich_with_calendar(clean, t.silver_calendar)
    gold = {
        "fact_orders": clean_ops.fact_orders(enriched),
        "sales_summary": marts.sales_summary(enriched),
        "customer_metrics": marts.customer_metrics(enriched),
        "weekly_trends": marts.weekly_trends(enriched),
        "holiday_vs_nonholiday": marts.holiday_vs_nonholiday(enriched),
        "item_performance": marts.item_performance(clean),
    }
    return audit.gold_revenue_reconciliation(gold, enriched, clean)


def void_and_correction_audit(spark: SparkSession, root: str) -> DataFrame:
    """Void lines, the revenue they move and corrected order lines per store and month."""
    return audit.void_and_correction_audit(OrderTables(spark, root).raw_lines)


def late_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per store and arrival day: lines that came more than a day after their order time."""
    return feeds.late_arrivals(OrderTables(spark, root).arrivals)


def store_feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days on which a store sent no order lines."""
    return feeds.silent_days(OrderTables(spark, root).silver_lines)
