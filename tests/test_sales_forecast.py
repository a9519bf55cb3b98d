"""Store forecasts use only earlier lines, and come closer than repeating the last week."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tillflow.operators.sales_forecast import store_sales_forecast
from tillflow.plans.stages import OrderTables


def errors(spark, clean):
    """Squared errors of the forecast, and of each day of the last known week repeated."""
    clean = clean.where("location_id IS NOT NULL AND order_date IS NOT NULL")
    sold = {(r[0], r[1]): float(r[2]) for r in clean.groupBy("location_id", "order_date").agg(F.sum("line_revenue")).collect()}
    last = max(day for _, day in sold)
    cut = last - timedelta(28)
    rows = store_sales_forecast(clean).collect()
    stores = {store for store, day in sold if day <= cut}
    assert sorted((r.location_id, r.forecast_date) for r in rows) == sorted((s, cut + timedelta(n)) for s in stores for n in range(1, 29))
    own = sum((r.predicted_revenue - sold.get((r.location_id, r.forecast_date), 0)) ** 2 for r in rows)
    week_before = lambda day: cut - timedelta(6 - (day - cut - timedelta(1)).days % 7)
    plain = sum((sold.get((r.location_id, week_before(r.forecast_date)), 0) - sold.get((r.location_id, r.forecast_date), 0)) ** 2 for r in rows)
    return own, plain


def test_closer_than_the_week_before(spark, roots):
    own, plain = errors(spark, OrderTables(spark, roots["sf0.01"]).clean)
    print("squared error against the plain forecast:", own / plain)
    assert own <= 0.85 * plain


def test_a_steady_week_is_continued_and_later_lines_are_not_used(spark):
    first = date(2024, 1, 1)
    steady = [("R1", first + timedelta(n), Decimal(10 * (n % 7))) for n in range(400)]
    young = [("R2", first + timedelta(n), Decimal(0)) for n in range(365, 372)]
    table = lambda rows: spark.createDataFrame(rows, "location_id string, order_date date, line_revenue decimal(31,2)")
    found = {(r.location_id, r.forecast_date): r.predicted_revenue for r in store_sales_forecast(table(steady + young)).collect()}
    assert len(found) == 56
    assert all(abs(found["R1", day] - float(value)) < 1e-6 and found["R2", day] == 0 for _, day, value in steady[372:])
    changed = [(s, d, v if d <= first + timedelta(371) else v * 9) for s, d, v in steady]
    assert {(r.location_id, r.forecast_date): r.predicted_revenue for r in store_sales_forecast(table(changed + young)).collect()} == found


def test_short_and_empty_history(spark):
    table = spark.createDataFrame([("R1", date(2024, 1, 1), Decimal(7)), ("R1", date(2024, 1, 30), Decimal(7)), (None, date(2024, 1, 1), Decimal(7))], "location_id string, order_date date, line_revenue decimal(31,2)")
    assert [r.predicted_revenue is None for r in store_sales_forecast(table).collect()] == [False] * 28
    assert store_sales_forecast(table.limit(0)).collect() == []
