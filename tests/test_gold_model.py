"""The gold model is published whole or not at all."""

from types import SimpleNamespace

import pytest

from tests.compare import assert_same_rows
from tillflow.plans import analytics, gold, gold_model
from tillflow.plans.stages import OrderTables


def test_tables_are_those_of_their_queries(spark, roots, tmp_path):
    store = str(tmp_path)
    rows = {r.tbl: r.rows for r in gold_model.publish_gold_model(spark, roots["odd"], store).collect()}
    assert set(rows) == set(gold_model.TABLES)
    for name in rows:
        query = getattr(gold, name, None) or getattr(analytics, name)
        actual = gold_model.read_gold_table(spark, store, name).collect()
        assert len(actual) == rows[name]
        assert_same_rows(actual, query(spark, roots["odd"]).collect(), name)


def test_readers_keep_the_previous_set_when_a_run_fails(spark, roots, tmp_path, monkeypatch):
    store = str(tmp_path)
    frame = lambda n: lambda tables, written: spark.range(n)
    monkeypatch.setattr(gold_model, "REFERENCES", [(("fact", "id"), ("dimension", "id"))])
    monkeypatch.setattr(gold_model, "TABLES", {"dimension": frame(5), "fact": frame(4)})
    gold_model.publish_gold_model(spark, roots["sf0.001"], store)
    read = lambda: [gold_model.read_gold_table(spark, store, name).count() for name in ("dimension", "fact")]
    assert read() == [5, 4]
    monkeypatch.setattr(gold_model, "TABLES", {"dimension": frame(7), "fact": lambda tables, written: 1 / 0})
    with pytest.raises(ZeroDivisionError):
        gold_model.publish_gold_model(spark, roots["sf0.001"], store)
    assert read() == [5, 4]
    monkeypatch.setattr(gold_model, "TABLES", {"dimension": frame(7), "fact": frame(9)})
    with pytest.raises(gold_model.BrokenModelError, match="fact.id has values that dimension lacks, such as [78]"):
        gold_model.publish_gold_model(spark, roots["sf0.001"], store)
    assert read() == [5, 4]


def test_marts_are_built_from_sums_by_order(spark, roots, tmp_path):
    store = str(tmp_path)
    gold_model.publish_gold_model(spark, roots["sf0.001"], store)
    typed = OrderTables(spark, roots["sf0.001"])
    without_lines = SimpleNamespace(silver_options=typed.silver_options, silver_calendar=typed.silver_calendar)
    sums = gold_model.order_sums(typed.clean)
    written = lambda name: sums if name == gold_model.ORDER_SUMS else gold_model.read_gold_table(spark, store, name)
    for name in set(gold_model.TABLES) - {"fact_orders", "dim_customer"}:
        assert_same_rows(gold_model.TABLES[name](without_lines, written).collect(), written(name).collect(), name)


def test_only_the_option_columns_that_tables_need_are_typed(spark, roots, tmp_path):
    gold_model.publish_gold_model(spark, roots["sf0.001"], str(tmp_path))
    [copy] = tmp_path.glob("*/silver/order_item_options")
    assert set(spark.read.parquet(str(copy)).columns) == {"order_id", "option_price", "option_qty"}
