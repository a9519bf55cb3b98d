"""Approximate answers against exact ones, and newest-row deduplication
against its defining properties."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillflow.operators import dedup, marts
from tillflow.operators import sketches
from tillflow.plans.stages import OrderTables


def test_approx_distinct_within_five_percent(spark, roots):
    t = OrderTables(spark, roots["sf0.01"])
    approx = sketches.approx_distinct_entities(t.raw_lines).first()
    exact = t.silver_lines.agg(
        F.count_distinct("customer_id"), F.count_distinct("order_id"), F.count_distinct("location_id")
    ).first()
    for a, e in zip(approx, exact):
        assert abs(a - e) <= 0.05 * e


def _rank_ok(sorted_values, value, p, n):
    below = sum(1 for v in sorted_values if v < value)
    at_or_below = sum(1 for v in sorted_values if v <= value)
    target = p * n
    return below - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_approx_price_quantiles_rank_bounds(spark, roots):
    t = OrderTables(spark, roots["sf0.01"])
    got = sketches.approx_price_quantiles(t.clean).collect()
    prices = {}
    for r in t.clean.select("category", "unit_price").collect():
        prices.setdefault(r[0], []).append(r[1])
    for r in got:
        values = sorted(prices[r["category"]])
        assert r["unit_price"] in values
        assert _rank_ok(values, r["unit_price"], r["p"], len(values))


def test_approx_value_deciles_rank_bounds(spark, roots):
    t = OrderTables(spark, roots["sf0.01"])
    metrics = marts.customer_metrics(t.enriched)
    got = sorted(sketches.approx_customer_value_quantiles(metrics).collect(), key=lambda r: r["p"])
    values = sorted(r[0] for r in metrics.where(F.col("customer_id").isNotNull()).select("lifetime_value").collect())
    previous = None
    for r in got:
        assert r["lifetime_value"] in values
        assert _rank_ok(values, r["lifetime_value"], r["p"], len(values))
        assert previous is None or previous <= r["lifetime_value"]
        previous = r["lifetime_value"]


def test_deduplicate_keeps_newest_whole_row(spark, roots):
    t = OrderTables(spark, roots["odd"])
    silver = t.silver_lines
    out = dedup.deduplicate_lines(silver)
    cols = list(dedup.DEDUP_COLUMNS)
    rows = out.collect()
    keys = [(r["order_id"], r["line_id"]) for r in rows]
    assert len(keys) == len(set(keys))
    source = silver.select(*cols).collect()
    by_key = {}
    for r in source:
        by_key.setdefault((r["order_id"], r["line_id"]), []).append(tuple(r))
    assert set(keys) == set(by_key)
    for r in rows:
        candidates = by_key[(r["order_id"], r["line_id"])]
        assert tuple(r) in candidates
        newest = max((c[2] for c in candidates if c[2] is not None), default=None)
        assert r["order_ts"] == newest


def test_deduplicate_hot_key(spark):
    """One made-up key holds most rows; the newest of them survives whole."""
    import datetime as dt

    rows = [("O1", "L1", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), f"C{i}", "B", None, i, None) for i in range(3000)]
    rows += [("O2", f"L{i}", None, "C", "B", None, 1, None) for i in range(50)]
    rows += [(None, "L1", None, "C", None, None, None, None), (None, "L1", dt.datetime(2024, 5, 1), "C", None, None, 2, None)]
    schema = (
        "order_id string, line_id string, order_ts timestamp, customer_id string, brand string, "
        "price decimal(10,2), qty int, order_date date"
    )
    out = {(r["order_id"], r["line_id"]): r for r in dedup.deduplicate_lines(spark.createDataFrame(rows, schema)).collect()}
    assert len(out) == 1 + 50 + 1
    assert out[("O1", "L1")]["qty"] == 2999 and out[("O1", "L1")]["customer_id"] == "C2999"
    assert out[(None, "L1")]["qty"] == 2
