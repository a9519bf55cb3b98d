"""The incremental refresh gives the same tables however arrivals are split into runs."""

from datetime import date, datetime

from tests.compare import rows_of
from tillflow.plans import daily_refresh
from tillflow.sources.catalog import publish, published

SCHEMA = "arrival_id long, arrived_at timestamp_ntz, " + ", ".join(f"{c} string" for c in daily_refresh.LINE_COLUMNS)


def line(number, day, order, line_id, ordered, quantity, brand="Pita", price="2.50"):
    return (number, datetime(2024, 10, day, 12), brand, "R1", ordered, order, "7", None, "true", "USD", line_id, "Mains", "Wrap", price, quantity)


# Made up for the test: a corrected quantity, a line that moves to another day and one that becomes incomplete.
LINES = [
    line(1, 1, "o1", "l1", "2024-10-01 10:00:00", "1"),
    line(2, 1, "o1", "l2", "2024-10-01 10:00:00", "2"),
    line(3, 1, None, "l3", "2024-10-01 11:00:00", "3"),
    line(4, 1, None, "l3", "2024-10-01 11:00:00", "3"),
    line(5, 2, "o1", "l1", "2024-10-01 10:00:00", "5"),
    line(6, 2, "o2", "l4", "2024-09-30 10:00:00", "1"),
    line(7, 3, "o2", "l4", "2024-10-03 10:00:00", "1"),
    line(8, 3, "o3", "l5", "not-a-time", "4", brand=None),
    line(9, 4, "o1", "l2", "2024-10-01 10:00:00", "x"),
]
AFTER = [(date(2024, 10, 1), "Pita", 3, 11, 27.5), (date(2024, 10, 3), "Pita", 1, 1, 2.5), (None, None, 1, 4, 10.0)]


def sales(df):
    return rows_of([(*r[:4], float(r[4])) for r in df.collect()])


def test_splits_repeats_and_order_of_runs_change_nothing(spark, tmp_path):
    arrivals = spark.createDataFrame(LINES, SCHEMA)
    day = lambda n: date(2024, 10, n)
    for name, runs in {"whole": [(1, 4)], "daily": [(1, 1), (2, 2), (2, 2), (3, 3), (4, 4), (9, 9)], "late": [(3, 4), (1, 2), (3, 3)]}.items():
        store = str(tmp_path / name)
        for first, last in runs:
            daily_refresh.merge_arrivals(spark, arrivals, store, day(first), day(last))
        assert sales(daily_refresh.read_sales(spark, store)) == rows_of(AFTER), name
        assert sorted(r.arrival_id for r in daily_refresh.read_lines(spark, store).collect()) == [3, 4, 5, 7, 8, 9]


def test_a_run_rewrites_only_the_dates_it_touches(spark, tmp_path):
    arrivals, store = spark.createDataFrame(LINES, SCHEMA), str(tmp_path)
    daily_refresh.merge_arrivals(spark, arrivals, store, date(2024, 10, 1), date(2024, 10, 2))
    _, before = published(spark, f"{store}/commits")
    daily_refresh.merge_arrivals(spark, arrivals, store, date(2024, 10, 3), date(2024, 10, 3))
    _, after = published(spark, f"{store}/commits")
    assert after["lines/2024-10-01"] == before["lines/2024-10-01"]
    assert "lines/2024-09-30" in before and "lines/2024-09-30" not in after and "sales/2024-10-03" in after


def test_a_run_that_stops_changes_nothing(spark, tmp_path, monkeypatch):
    arrivals, store = spark.createDataFrame(LINES, SCHEMA), str(tmp_path)
    daily_refresh.merge_arrivals(spark, arrivals, store, date(2024, 10, 1), date(2024, 10, 2))
    before = sales(daily_refresh.read_sales(spark, store))
    with monkeypatch.context() as broken:
        broken.setattr(daily_refresh, "daily_sales", lambda lines: 1 / 0)
        try:
            daily_refresh.merge_arrivals(spark, arrivals, store, date(2024, 10, 3), date(2024, 10, 4))
        except ZeroDivisionError:
            pass
    assert sales(daily_refresh.read_sales(spark, store)) == before
    daily_refresh.merge_arrivals(spark, arrivals, store, date(2024, 10, 3), date(2024, 10, 4))
    assert sales(daily_refresh.read_sales(spark, store)) == rows_of(AFTER)


def test_only_the_first_of_two_commits_counts(spark, tmp_path):
    folder = str(tmp_path / "commits")
    assert published(spark, folder) == (0, {})
    assert publish(spark, folder, 0, {"a": "1", "b": "1"})
    assert not publish(spark, folder, 0, {"a": "2"})
    assert publish(spark, folder, 1, {"b": None, "c": "3"})
    assert published(spark, folder) == (2, {"a": "1", "c": "3"})
