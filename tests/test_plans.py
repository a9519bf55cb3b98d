"""Physical plans: pruned scans with pushed filters, a broadcast calendar
join, no Python evaluation, and no single-partition sort or window over
line-level data."""

from __future__ import annotations

import pytest

from tillflow.plans import analytics, dashboards, gold


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_scan_is_pruned_and_calendar_broadcast(spark, roots):
    df = gold.weekly_trends(spark, roots["sf0.01"])
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    text = df._jdf.queryExecution().toString()
    read_schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schemas and all("printed_card_number" not in line for line in read_schemas)


def test_date_filter_reaches_the_silver_scan(spark, tmp_path, roots):
    from pyspark.sql import functions as F

    from tillflow.plans import jobs

    silver = str(tmp_path / "silver")
    jobs.build_silver(spark, roots["sf0.001"], silver)
    lines = jobs.read_silver_lines(spark, silver).where(F.col("order_date") == F.lit("2024-03-01").cast("date"))
    text = lines._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in text and "order_date" in text


@pytest.mark.parametrize(
    "query",
    [gold.customer_metrics, dashboards.below_median_price_flag, analytics.rfm_segments, analytics.location_ranking],
)
def test_no_python_and_no_whole_table_window(spark, roots, query):
    """Windows appear only inside the bucketed rank machinery: partitioned by
    bucket, or over the small per-bucket size table."""
    df = query(spark, roots["sf0.001"])
    df.collect()
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert all("_bucket" in line or "_size" in line for line in windows), windows
