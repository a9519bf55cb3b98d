"""Predict what each customer will spend in the next weeks.

Spending is explained by that of the customer's last month, quarter, half year and year, by how
lately they ordered and on how many days.  The weights are a least-squares fit to the latest period
whose outcome is known, one horizon earlier.  The fit needs only sums of products, which one
pass over the customers gathers, so no customer's figures leave the cluster.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.scalars import facts
from tillflow.operators.customers import dated_customer_lines
from tillflow.session import cut_lineage

#: Days over which past spending is summed.
SPANS = (30, 90, 180, 365)


def _measures(daily: DataFrame, cut: Column, horizon: int) -> DataFrame:
    """Per customer seen by ``cut``: ``known``, an array of measures up to then, and ``spent`` in the ``horizon`` after it."""
    age = F.datediff(cut, "order_date")
    within = lambda low, high, value: F.sum(F.when((age >= low) & (age < high), value).otherwise(0.0))
    figures = daily.groupBy("customer_id").agg(
        F.min(F.when(age >= 0, age)).alias("last"),
        *[within(0, days, F.col("revenue")).alias(f"spent_{days}") for days in SPANS],
        within(0, SPANS[1], F.lit(1.0)).alias("order_days"),
        within(-horizon, 0, F.col("revenue")).alias("spent"),
    )
    recent = F.exp(-F.col("last") / 30.0)
    lately = [F.col(f"spent_{days}") for days in SPANS]
    known = F.array(F.lit(1.0), recent, F.col("order_days"), *lately, recent * F.col("spent_90"), recent * F.col("spent_365"))
    return figures.where("last IS NOT NULL").select("customer_id", known.alias("known"), "spent")


def _weights(measures: DataFrame) -> list[float] | None:
    """Least-squares weights of the known measures; None without customers."""
    size = len(SPANS) + 5
    products = [F.sum(F.col("known")[i] * F.col("known")[j]) for i in range(size) for j in range(i + 1)]
    row = measures.agg(*products, *[F.sum(F.col("known")[i] * F.col("spent")) for i in range(size)]).first()
    if row[0] is None:
        return None
    square = np.zeros((size, size))
    square[np.tril_indices(size)] = row[: len(products)]
    square += np.tril(square, -1).T
    # Measures differ in size by orders of magnitude, so they are scaled; a slight pull to zero
    # keeps the weights steady where measures say the same.
    scale = np.sqrt(np.maximum(np.diag(square), 1e-12))
    fitted = np.linalg.solve(square / np.outer(scale, scale) + 1e-6 * np.eye(size), np.array(row[len(products) :]) / scale)
    return (fitted / scale).tolist()


def customer_value_forecast(clean: DataFrame, horizon: int = 90) -> DataFrame:
    """Revenue expected from each customer in the last ``horizon`` days of the data, made from earlier lines only.

    Nobody is expected to spend less than nothing.  Where the earlier lines don't reach back
    one more horizon, customers are expected to repeat their latest one.
    """
    lines = dated_customer_lines(clean)
    daily = cut_lineage(lines.groupBy("customer_id", "order_date").agg(F.sum("line_revenue").cast("double").alias("revenue")))
    cut = facts(daily.agg(F.date_sub(F.max("order_date"), horizon).alias("cut")))["cut"]
    earlier = daily.where(F.col("order_date") <= cut)
    weights = _weights(_measures(earlier, F.date_sub(cut, horizon), horizon))
    found = _measures(earlier, cut, horizon)
    if weights is None:
        weights = [float(i == 3 + SPANS.index(90)) for i in range(len(SPANS) + 5)]
    expected = sum((F.col("known")[i] * w for i, w in enumerate(weights)), F.lit(0.0))
    return found.select("customer_id", F.greatest(expected, F.lit(0.0)).alias("predicted_revenue"))
