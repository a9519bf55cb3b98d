"""Customer forecasts use only earlier lines, and come closer than the mean and than the last period."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tillflow.operators.value_forecast import customer_value_forecast
from tillflow.plans.stages import OrderTables

SCHEMA = "customer_id string, order_date date, line_revenue decimal(31,2)"


def test_closer_than_the_mean_and_the_period_before(spark, roots):
    clean = OrderTables(spark, roots["sf0.01"]).clean.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    last = clean.agg(F.max("order_date")).first()[0]
    cut = last - timedelta(90)
    spent = lambda low, high: {r[0]: float(r[1]) for r in clean.where((F.col("order_date") > low) & (F.col("order_date") <= high)).groupBy("customer_id").agg(F.sum("line_revenue")).collect()}
    actual, before, seen = spent(cut, last), spent(cut - timedelta(90), cut), spent(date(1970, 1, 1), cut)
    found = {r.customer_id: r.predicted_revenue for r in customer_value_forecast(clean).collect()}
    assert found.keys() == seen.keys()
    mean = sum(actual.get(c, 0) for c in found) / len(found)
    error = lambda expected: sum((expected(c) - actual.get(c, 0)) ** 2 for c in found)
    own, plain, repeated = error(found.get), error(lambda c: mean), error(lambda c: before.get(c, 0))
    print("squared error against the mean and the period before:", own / plain, own / repeated)
    assert own <= 0.9 * plain and own <= 0.9 * repeated


def test_later_lines_are_not_used(spark):
    first = date(2023, 1, 1)
    rows = [(str(c), first + timedelta(n), Decimal(c)) for c in range(1, 30) for n in range(c % 7, 600, 5 + c % 11)]
    table = lambda change: spark.createDataFrame([(c, d, v * change if d > first + timedelta(509) else v) for c, d, v in rows] + [("1", first + timedelta(599), Decimal(0))], SCHEMA)
    found = {r.customer_id: round(r.predicted_revenue, 6) for r in customer_value_forecast(table(1)).collect()}
    assert len(found) == 29 and found == {r.customer_id: round(r.predicted_revenue, 6) for r in customer_value_forecast(table(7)).collect()}


def test_short_and_empty_history(spark):
    table = spark.createDataFrame([("a", date(2024, 1, 1), Decimal(7)), ("b", date(2024, 3, 31), Decimal(5)), (None, date(2024, 1, 1), Decimal(5))], SCHEMA)
    assert [tuple(r) for r in customer_value_forecast(table).collect()] == [("a", 7.0)]
    assert customer_value_forecast(table.limit(0)).collect() == []
