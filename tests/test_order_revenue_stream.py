"""Orders from two streams equal the batch query, whatever arrives first and however often the stream stops."""


from tests.compare import assert_same_rows
from tillflow.operators.options import order_net_revenue
from tillflow.plans.stages import OrderTables
from tillflow.streaming import order_revenue, running_totals


def test_files_in_any_order_with_stops(spark, roots, tmp_path, monkeypatch):
    monkeypatch.setattr(order_revenue, "totals_writer", lambda table, keys: running_totals.totals_writer(table, keys, gather_every=3))
    tables = OrderTables(spark, roots["odd"])
    lines, options = tables.raw_lines.randomSplit([0.5, 0.3, 0.2], 1), tables.raw_options.randomSplit([0.5, 0.5], 2)
    folders = [str(tmp_path / name) for name in ("lines", "options", "orders", "checkpoint")]
    arrivals = [(options[0], folders[1]), (lines[0], folders[0]), (lines[1], folders[0]), (options[1], folders[1]), (lines[2], folders[0])]
    for folder, part in ((folders[0], lines[0]), (folders[1], options[0])):
        part.limit(0).write.parquet(folder)
    for part, folder in arrivals:
        part.coalesce(2).write.mode("append").parquet(folder)
        found = order_revenue.run_order_revenue(spark, *folders, max_files_per_trigger=1)
    expected = order_net_revenue(tables.clean, tables.silver_options)
    assert_same_rows(found.collect(), expected.collect())
    assert "totals" in running_totals.published(spark, f"{folders[2]}/commits")[1]
    assert_same_rows(order_revenue.run_order_revenue(spark, *folders).collect(), expected.collect())
