"""Every query with reference SQL gives the same rows as DuckDB running that
SQL over the same landed tables, on the sf0.01 tables and on the small copy
with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tillflow.operators import analytics_sql, audit_sql, dashboards_sql, feeds_sql, gold_sql, sales_sql
from tillflow.plans import analytics, audits, dashboards, gold, job_runs, jobs_sql, streams

GOLD = [
    "silver_order_items",
    "silver_order_item_options",
    "silver_date_dim",
    "clean_lines",
    "fact_orders",
    "sales_summary",
    "item_performance",
    "customer_metrics",
    "customer_metrics_legacy",
    "weekly_trends",
    "holiday_vs_nonholiday",
]
AUDITS = [
    "raw_row_counts",
    "curated_row_counts",
    "order_time_range",
    "distinct_entities",
    "top_brands",
    "top_brand_locations",
    "latest_lines",
    "non_numeric_audit",
    "stage_profile",
    "foreign_key_audit",
    "key_violations",
    "currency_audit",
    "void_and_correction_audit",
]
DASHBOARDS = [
    "safe_sales_summary",
    "brand_recency",
    "below_median_price_flag",
    "brand_performance",
    "loyalty_status_fallback",
    "customer_segmentation_points",
    "weekly_brand_series",
    "kpi_overview",
    "kpi_customers",
    "kpi_churn",
    "kpi_trends",
    "kpi_locations",
    "kpi_pricing",
    "order_value_histogram",
    "order_frequency_histogram",
    "recency_histogram",
    "discount_quantity_histogram",
    "loyalty_value_box",
    "discount_revenue_box",
    "recency_box",
]
ANALYTICS = [
    "dim_customer",
    "customer_daily_ltv",
    "clv_trend",
    "rfm_segments",
    "customer_churn_risk",
    "cohort_retention",
    "loyalty_impact",
    "weekly_sales_by_brand",
    "monthly_sales_by_location",
    "location_ranking",
    "dim_location",
    "dim_date",
    "order_net_revenue",
    "discount_effectiveness",
    "option_attach_rate",
    "menu_price_history",
    "hourly_sales_profile",
    "option_popularity",
]
JOBS = [
    "snapshot_to_bronze",
    "build_silver",
    "build_gold",
    "full_refresh",
    "curated_load",
    "ingest_landing_files",
    "silver_date_refresh",
]
STREAMS = ["streaming_line_ingest", "streaming_daily_brand_sales"]

FEEDS = [
    ("late_arrival_audit", audits.late_arrival_audit, feeds_sql.LATE_ARRIVAL_AUDIT_SQL),
    ("store_feed_gaps", audits.store_feed_gaps, feeds_sql.STORE_FEED_GAPS_SQL),
    ("items_bought_together", analytics.items_bought_together, feeds_sql.ITEMS_BOUGHT_TOGETHER_SQL),
    ("line_quarantine", job_runs.line_quarantine, feeds_sql.LINE_QUARANTINE_SQL),
    ("repair_quarantined_lines", job_runs.repair_quarantined_lines, feeds_sql.REPAIR_QUARANTINED_LINES_SQL),
    ("incremental_daily_refresh", job_runs.incremental_daily_refresh, sales_sql.INCREMENTAL_DAILY_REFRESH_SQL),
    ("customer_status_history", job_runs.customer_status_history, sales_sql.CUSTOMER_STATUS_HISTORY_SQL),
    ("sales_cube", analytics.sales_cube, sales_sql.SALES_CUBE_SQL),
    ("streaming_order_revenue", streams.streaming_order_revenue, analytics_sql.ORDER_NET_REVENUE_SQL),
]

CASES = (
    FEEDS
    + [(n, getattr(gold, n), getattr(gold_sql, n.upper() + "_SQL")) for n in GOLD]
    + [(n, getattr(audits, n), getattr(audit_sql, n.upper() + "_SQL")) for n in AUDITS]
    + [("gold_revenue_reconciliation", audits.gold_revenue_reconciliation, jobs_sql.GOLD_REVENUE_RECONCILIATION_SQL)]
    + [(n, getattr(dashboards, n), getattr(dashboards_sql, n.upper() + "_SQL")) for n in DASHBOARDS]
    + [(n, getattr(analytics, n), getattr(analytics_sql, n.upper() + "_SQL")) for n in ANALYTICS]
    + [(n, getattr(job_runs, n), getattr(jobs_sql, n.upper() + "_SQL")) for n in JOBS]
    + [(n, getattr(streams, n), getattr(jobs_sql, n.upper() + "_SQL")) for n in STREAMS]
)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, roots, duck, data, name, query, sql):
    actual = query(spark, roots[data]).collect()
    expected = duck[data].execute(sql).fetchall()
    assert_same_rows(actual, expected, f"{name} on {data}")


@pytest.mark.parametrize("name", ["weekly_brand_series", "latest_lines", "non_numeric_audit", "top_brands"])
def test_ordered_queries_keep_their_order(spark, roots, duck, name):
    module, sql_module = {
        "weekly_brand_series": (dashboards, dashboards_sql),
        "latest_lines": (audits, audit_sql),
        "non_numeric_audit": (audits, audit_sql),
        "top_brands": (audits, audit_sql),
    }[name]
    actual = [tuple(r) for r in getattr(module, name)(spark, roots["sf0.01"]).collect()]
    expected = duck["sf0.01"].execute(getattr(sql_module, name.upper() + "_SQL")).fetchall()
    assert [r[:2] for r in actual] == [r[:2] for r in expected]
