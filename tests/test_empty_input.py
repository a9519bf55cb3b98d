"""Queries over landed tables that have their columns but no rows: sums are
zero where the figures say so, and nothing fails on an empty group."""

from __future__ import annotations

import pytest

from tillflow.plans import analytics, audits, dashboards, gold
from tillflow.sources.raw import RAW_SCHEMAS


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize(
    "query",
    [
        gold.customer_metrics,
        gold.holiday_vs_nonholiday,
        audits.stage_profile,
        audits.key_violations,
        audits.gold_revenue_reconciliation,
        dashboards.brand_recency,
        dashboards.below_median_price_flag,
        dashboards.loyalty_status_fallback,
        dashboards.order_value_histogram,
        dashboards.loyalty_value_box,
        dashboards.kpi_churn,
        analytics.rfm_segments,
        analytics.clv_trend,
        analytics.dim_date,
        analytics.location_ranking,
        analytics.cohort_retention,
        analytics.approx_customer_value_quantiles,
    ],
    ids=lambda q: q.__name__,
)
def test_runs_on_empty_tables(spark, empty_root, query):
    query(spark, empty_root).collect()


def test_empty_sums_are_zero(spark, empty_root):
    kpi = dashboards.kpi_overview(spark, empty_root).first()
    assert kpi["total_sales"] == 0 and kpi["total_orders"] == 0 and kpi["customers"] == 0
    assert kpi["avg_lifetime_value"] is None
    pricing = dashboards.kpi_pricing(spark, empty_root).first()
    assert pricing["total_revenue"] == 0 and pricing["items"] == 0
    stages = {r["stage"]: r["rows"] for r in audits.stage_profile(spark, empty_root).collect()}
    assert stages == {"clean_lines": 0, "enriched_lines": 0, "item_performance": 0}
