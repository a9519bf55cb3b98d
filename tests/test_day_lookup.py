"""Values found for order lines that are written by day.  All lines are made up for the test."""

from collections import Counter
from datetime import date

from tillflow.operators.day_lookup import with_found

D1, D2 = date(2024, 1, 1), date(2024, 1, 2)
LINES = [(D1, "a", None, 1), (D1, "a", None, 1), (D1, "a", "k", 2), (D1, None, "k", 3), (D2, "a", None, 4), (D2, "b", "k", 5), (None, "a", None, 6)] + [(D1, None, None, 7)] * 9
FOUND = {(D1, "a", None): "p", (D1, "a", "k"): "q", (D1, None, "k"): "r", (D2, "a", None): "s", (None, "a", None): "t"}


def test_each_line_gets_what_was_found_for_its_day_and_keys(spark):
    lines = spark.createDataFrame(LINES, "order_date date, customer string, card string, n int").repartition(3)
    rows = [(*key, value, value.upper()) for key, value in FOUND.items()]
    found = spark.createDataFrame(rows, "order_date date, customer string, card string, person string, name string")
    expected = Counter((*r, FOUND.get(r[:3]), FOUND.get(r[:3], "").upper() or None) for r in LINES)
    for most in (100, 2, 1):  # days of one part, and of several
        result = with_found(lines, found, ["customer", "card"], lines_per_part=most)
        assert result.columns == [*lines.columns, "person", "name"]
        assert Counter(map(tuple, result.collect())) == expected


def test_lines_are_moved_once_and_stay_together_by_day(spark):
    lines = spark.createDataFrame(LINES, "order_date date, customer string, card string, n int")
    found = spark.createDataFrame([(D1, "a", None, "p")], "order_date date, customer string, card string, person string")
    result = with_found(lines, found, ["customer", "card"])
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 1 and "SortMergeJoin" not in plan
    places = result.selectExpr("order_date", "spark_partition_id() AS place").distinct().collect()
    assert len(places) == len({r.order_date for r in places}) == 3
