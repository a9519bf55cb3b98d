"""Forecast the daily revenue of each store.

The revenue of all stores together is expected to follow the days of the week, at the level of
its last weeks and with its latest growth.  Each store gets the share that it had before.  Over how
many weeks growth and shares are measured is decided by a backtest: every choice forecasts
the latest days that are known, and the one with the smallest squared error is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.scalars import facts
from tillflow.session import cut_lineage

#: Weeks over which a store's share is measured, and weeks compared with as many before for growth (0: none).
SHARES = (8, 26, 52)
GROWTH = (0, 4, 8, 13)
CHOICES = [(share, growth) for share in SHARES for growth in GROWTH]
#: Used when there is no earlier time to test on.
DEFAULT = CHOICES.index((26, 0))
#: Weeks that give the level of revenue, and the days of the week.
LEVEL, WEEK = 8, 52


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Revenue by store and day with lines."""
    return clean.where("location_id IS NOT NULL AND order_date IS NOT NULL").groupBy("location_id", "order_date").agg(F.sum("line_revenue").cast("double").alias("revenue"))


def _weekday(day: Column) -> Column:
    return F.dayofweek(day) - 1


def forecasts(daily: DataFrame, cut: Column, days: int) -> DataFrame:
    """For each store open by ``cut`` and each of the next ``days``: what every choice expects, in an array.

    Only revenue up to ``cut`` is used.  Growth is limited to half or double from one span to the next.
    """
    known = daily.where(F.col("order_date") <= cut).withColumn("age", F.datediff(cut, "order_date"))
    revenue = lambda low, high: F.sum(F.when((F.col("age") >= 7 * low) & (F.col("age") < 7 * high), F.col("revenue")).otherwise(0.0))
    stores = cut_lineage(known.groupBy("location_id").agg(*[revenue(0, w).alias(f"share {w}") for w in SHARES]))
    by_weekday = [F.sum(F.when((F.col("age") < 7 * WEEK) & (_weekday(F.col("order_date")) == d), F.col("revenue")).otherwise(0.0)) for d in range(7)]
    total = facts(
        known.agg(
            (F.max("age") + 1).alias("days"), revenue(0, LEVEL).alias("level"), F.array(*by_weekday).alias("week"), *[revenue(0, w).alias(f"share {w}") for w in SHARES],
            *[revenue(0, w).alias(f"now {w}") for w in GROWTH], *[revenue(w, 2 * w).alias(f"before {w}") for w in GROWTH],
        )
    )
    rows = stores.select("*", F.explode(F.sequence(F.date_add(cut, 1), F.date_add(cut, days))).alias("forecast_date"))
    measured = F.least(total["days"], F.lit(7 * LEVEL))
    # The level is that of the middle of its weeks, so growth counts from there.
    ahead = F.datediff("forecast_date", cut) + (measured - 1) / 2
    week = F.aggregate(total["week"], F.lit(0.0), lambda a, b: a + b)
    on_day = F.try_divide(total["level"], measured) * F.try_divide(7 * F.get(total["week"], _weekday(F.col("forecast_date"))), week)
    expected = []
    for share, growth in CHOICES:
        ratio = F.least(F.greatest(F.try_divide(total[f"now {growth}"], total[f"before {growth}"]), F.lit(0.5)), F.lit(2.0))
        grown = F.when((total["days"] >= 14 * growth) & (total[f"before {growth}"] > 0), F.pow(ratio, ahead / (7 * growth))).otherwise(1.0) if growth else F.lit(1.0)
        expected.append(F.coalesce(on_day * grown * F.try_divide(F.col(f"share {share}"), total[f"share {share}"]), F.lit(0.0)))
    return rows.select("location_id", "forecast_date", F.array(*expected).alias("expected"))


def best_choice(daily: DataFrame, cut: Column, days: int) -> int:
    """The choice whose forecasts of the ``days`` before and on ``cut`` came closest."""
    tested = forecasts(daily, F.date_sub(cut, days), days).join(daily.withColumnRenamed("order_date", "forecast_date"), ["location_id", "forecast_date"], "left")
    actual = F.coalesce("revenue", F.lit(0.0))
    errors = tested.agg(*[F.sum((F.col("expected")[i] - actual) ** 2) for i in range(len(CHOICES))]).first()
    return DEFAULT if errors[0] is None else min(range(len(errors)), key=lambda i: errors[i])


def store_sales_forecast(clean: DataFrame, days: int = 28) -> DataFrame:
    """Expected revenue of each store on each of the last ``days`` in the data, made from earlier lines only,
    so that it can be compared with what happened.  For the time ahead, see :func:`forecasts`."""
    daily = cut_lineage(daily_revenue(clean))
    cut = facts(daily.agg(F.date_sub(F.max("order_date"), days).alias("cut")))["cut"]
    chosen = F.col("expected")[best_choice(daily, cut, days)]
    return forecasts(daily, cut, days).select("location_id", "forecast_date", chosen.alias("predicted_revenue"))
