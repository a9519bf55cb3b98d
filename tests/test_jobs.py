"""Job behaviour: reruns give the same tables, failures happen before any
write, appends add rows again, and a date refresh touches only its dates."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillflow.operators.clean import MissingColumnsError
from tillflow.plans import jobs
from tillflow.sources.raw import RAW_TABLES, read_raw


def _table(spark, path):
    return spark.read.parquet(path).collect()


def test_full_refresh_rerun_is_idempotent(spark, roots, tmp_path):
    silver, gold = str(tmp_path / "silver"), str(tmp_path / "gold")
    first = jobs.full_refresh(spark, roots["odd"], silver, gold).collect()
    before = {name: _table(spark, f"{gold}/{name}") for name in jobs.GOLD_TABLES}
    second = jobs.full_refresh(spark, roots["odd"], silver, gold).collect()
    assert first == second
    assert [r["tbl"] for r in first][:3] == ["order_items", "order_item_options", "date_dim"]
    for name in jobs.GOLD_TABLES:
        assert_same_rows(_table(spark, f"{gold}/{name}"), before[name], name)
    partitions = [p for p in os.listdir(f"{silver}/order_items") if p.startswith("order_date=")]
    assert "order_date=__HIVE_DEFAULT_PARTITION__" in partitions


def test_gold_is_left_alone_when_silver_fails_and_a_restart_mends_all(spark, roots, tmp_path, monkeypatch):
    silver, gold = str(tmp_path / "silver"), str(tmp_path / "gold")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.full_refresh(spark, str(tmp_path / "nothing landed"), silver, gold)
    assert not os.path.exists(gold)
    with monkeypatch.context() as stopped:
        stopped.setattr(jobs.marts, "customer_metrics", lambda fact: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.full_refresh(spark, roots["odd"], silver, gold)
    assert os.path.exists(f"{gold}/fact_orders") and not os.path.exists(f"{gold}/weekly_trends")
    rows = jobs.full_refresh(spark, roots["odd"], silver, gold).collect()
    whole = jobs.full_refresh(spark, roots["odd"], f"{silver}_new", f"{gold}_new").collect()
    assert rows == whole
    for name in jobs.GOLD_TABLES:
        assert_same_rows(_table(spark, f"{gold}/{name}"), _table(spark, f"{gold}_new/{name}"), name)


def test_gold_fails_naming_missing_columns_before_writing(spark, roots, tmp_path):
    silver, gold = str(tmp_path / "silver"), str(tmp_path / "gold")
    jobs.build_silver(spark, roots["sf0.001"], silver)
    lines = spark.read.parquet(f"{silver}/order_items").drop("category", "qty")
    lines.write.mode("overwrite").parquet(str(tmp_path / "broken" / "order_items"))
    for name in ("order_item_options", "date_dim"):
        spark.read.parquet(f"{silver}/{name}").write.parquet(str(tmp_path / "broken" / name))
    with pytest.raises(MissingColumnsError, match="category, qty"):
        jobs.build_gold(spark, str(tmp_path / "broken"), gold)
    assert not os.path.exists(gold)


def test_ingest_appends_again_and_checks_names(spark, roots, tmp_path):
    inputs = {name: read_raw(spark, roots["odd"], name) for name in RAW_TABLES}
    target = str(tmp_path / "store")
    once = {r["tbl"]: r["rows"] for r in jobs.ingest_landing_files(spark, inputs, target).collect()}
    jobs.ingest_landing_files(spark, inputs, target, only=["order_items"])
    items = spark.read.parquet(f"{target}/order_items")
    assert items.count() == 2 * once["order_items"]
    assert dict(items.dtypes)["item_price"] == "double" and dict(items.dtypes)["item_quantity"] == "int"
    with pytest.raises(ValueError, match="unknown table"):
        jobs.ingest_landing_files(spark, inputs, target, only=["orders"])
    with pytest.raises(FileNotFoundError):
        jobs.ingest_landing_files(spark, {"raw_order_items": inputs["raw_order_items"]}, target)


def test_date_refresh_touches_only_its_range(spark, roots, tmp_path):
    silver = str(tmp_path / "silver")
    jobs.build_silver(spark, roots["sf0.001"], silver)
    path = f"{silver}/order_items"
    outside = "order_date=2023-06-01"
    stamp = os.path.getmtime(os.path.join(path, outside))
    files_before = sorted(os.listdir(os.path.join(path, outside)))
    before = _table(spark, path)
    after = jobs.refresh_silver_dates(spark, roots["sf0.001"], path, "2024-03-01", "2024-03-31").collect()
    assert_same_rows(after, before, "refreshed table")
    assert sorted(os.listdir(os.path.join(path, outside))) == files_before
    assert os.path.getmtime(os.path.join(path, outside)) == stamp
    empty = jobs.refresh_silver_dates(spark, roots["sf0.001"], path, "2030-01-01", "2030-01-31").collect()
    assert_same_rows(empty, before, "empty range")


def test_date_refresh_empties_a_day_without_landed_lines(spark, roots, tmp_path):
    silver, landed = str(tmp_path / "silver"), str(tmp_path / "landed")
    jobs.build_silver(spark, roots["sf0.001"], silver)
    path = f"{silver}/order_items"
    day = F.to_date("order_date") == F.lit("2024-03-24").cast("date")
    before = spark.read.parquet(path)
    assert before.where(day).count() > 0
    rest = sorted(map(str, before.where(~day | F.col("order_date").isNull()).collect()))
    raw = read_raw(spark, roots["sf0.001"], "raw_order_items")
    raw.where(~F.coalesce(F.col("creation_time_utc").contains("2024-03-24"), F.lit(False))).write.parquet(f"{landed}/raw_order_items.parquet")
    for _ in range(2):
        after = jobs.refresh_silver_dates(spark, landed, path, "2024-03-01", "2024-03-31")
        assert sorted(map(str, after.collect())) == rest


def test_snapshot_round_trip(spark, roots, tmp_path):
    bronze = str(tmp_path / "bronze")
    jobs.snapshot_to_bronze(spark, roots["odd"], bronze)
    for name in RAW_TABLES:
        assert_same_rows(_table(spark, f"{bronze}/{name}"), read_raw(spark, roots["odd"], name).collect(), name)


def test_curated_tables_hold_one_row_per_key(spark, roots, tmp_path):
    curated = str(tmp_path / "curated")
    stats = {r["tbl"]: r for r in jobs.curated_load(spark, roots["odd"], curated).collect()}
    lines = spark.read.parquet(f"{curated}/order_items")
    assert lines.count() == lines.select("order_id", "line_id").distinct().count() == stats["order_items"]["loaded_rows"]
    for name, s in stats.items():
        violations = spark.read.parquet(f"{curated}/{name}_violations")
        assert violations.count() == s["rows"] - s["loaded_rows"]
    s = stats["order_items"]
    assert s["rows"] == read_raw(spark, roots["odd"], "raw_order_items").count()


def test_queries_over_written_silver_equal_queries_over_raw(spark, roots, tmp_path):
    from tillflow.operators import marts
    from tillflow.plans.stages import OrderTables

    silver = str(tmp_path / "silver")
    jobs.build_silver(spark, roots["odd"], silver)
    from_raw = marts.customer_metrics(OrderTables(spark, roots["odd"]).enriched).collect()
    from_silver = marts.customer_metrics(OrderTables.from_silver(spark, silver).enriched).collect()
    assert_same_rows(from_silver, from_raw, "customer metrics")


@pytest.mark.parametrize("grain", ["day", "week", "month"])
def test_period_sales_add_up_at_every_grain(spark, roots, grain):
    from decimal import Decimal

    from pyspark.sql import functions as F

    from tillflow.operators.sales import sales_by_period
    from tillflow.plans.stages import OrderTables

    clean = OrderTables(spark, roots["odd"]).clean
    dated = clean.where(F.col("order_date").isNotNull())
    want = dated.agg(F.sum("quantity"), F.sum("line_revenue")).first()
    got = sales_by_period(clean, grain, ["brand"]).agg(F.sum("quantity"), F.sum("revenue")).first()
    assert got[0] == want[0] and Decimal(got[1]) == Decimal(want[1])


def test_unknown_grain_is_rejected(spark, roots):
    from tillflow.operators.sales import sales_by_period
    from tillflow.plans.stages import OrderTables

    with pytest.raises(ValueError, match="grain"):
        sales_by_period(OrderTables(spark, roots["sf0.001"]).clean, "year")
