"""Days on which a store took far fewer or more orders than usual.

What is usual comes from the same weekday of the eight weeks before, moved by as much as all other
stores moved.  So holidays and seasons, which move all stores alike, are not reported.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillflow.session import cut_lineage

WEEKS = 8
#: A day is unusual if chance alone gives so few or so many orders less often than this.
UNUSUAL = 0.0001

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def _beta_share(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Regularised incomplete beta function, by its continued fraction on the side where that converges fast."""
    swap = x > (a + 1) / (a + b + 2)
    x, a, b = np.where(swap, 1 - x, x), np.where(swap, b, a), np.where(swap, a, b)
    tiny = 1e-300
    solid = lambda v: np.where(np.abs(v) < tiny, tiny, v)
    c, d = np.ones_like(x), 1 / solid(1 - (a + b) * x / (a + 1))
    value, m = d.copy(), 0
    while True:
        m += 1
        before = value
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d, c = 1 / solid(1 + term * d), solid(1 + term / c)
            value = value * d * c
        if np.all(np.abs(value - before) <= 1e-15 * np.abs(value)) or m == 100_000:
            break
    share = np.exp(_log_gamma(a + b) - _log_gamma(a) - _log_gamma(b) + a * np.log(x) + b * np.log1p(-x)) * value / a
    return np.where(swap, 1 - share, share)


def smaller_tail(count: np.ndarray, trials: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """The smaller of the probabilities of at most and of at least ``count`` hits in ``trials``, each with ``chance`` between 0 and 1."""
    least, most = np.ones(len(count)), np.ones(len(count))
    some, missed = count > 0, count < trials
    least[some] = _beta_share(chance[some], count[some], (trials - count + 1)[some])
    most[missed] = _beta_share(1 - chance[missed], (trials - count)[missed], (count + 1)[missed])
    return np.minimum(least, most)


@F.pandas_udf(DoubleType())
def _chance(orders: pd.Series, usual: pd.Series, today: pd.Series, others: pd.Series) -> pd.Series:
    known = ((today > 0) & (others > 0)).to_numpy()
    out = np.full(len(orders), np.nan)
    k, h, a, b = (s.to_numpy(float)[known] for s in (orders, usual, today, others))
    if known.any():
        out[known] = smaller_tail(k, h + k, a / (a + b))
    return pd.Series(out).astype(object).where(known, None)


def store_day_anomalies(silver_lines: DataFrame) -> DataFrame:
    """One row for each store and day from eight weeks after the store's first order on.

    Columns: ``orders`` of the day, those ``expected``, the ``chance`` of so few or so many, and
    whether that is ``unusual``.  Where other stores took no order on the day or before it, nothing
    is expected.  Lines without a store, order or date are left out; repeated ones count once.
    """
    placed = silver_lines.where("location_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL")
    taken = cut_lineage(placed.select("location_id", "order_date", "order_id").distinct().groupBy("location_id", "order_date").agg(F.count(F.lit(1)).alias("orders")))
    last = taken.agg(F.max("order_date").alias("last"))
    open_days = F.explode(F.sequence("first", "last")).alias("order_date")
    days = taken.groupBy("location_id").agg(F.min("order_date").alias("first")).crossJoin(F.broadcast(last)).select("location_id", "first", open_days)
    all_days = days.join(taken, ["location_id", "order_date"], "left").withColumn("orders", F.coalesce("orders", F.lit(0).cast("long")))

    weekday = F.dayofweek("order_date")
    earlier = lambda *keys: Window.partitionBy(*keys, weekday).orderBy("order_date").rowsBetween(-WEEKS, -1)
    # Since the first order of any store there is a row for every day.
    totals = all_days.groupBy("order_date").agg(F.sum("orders").alias("total")).withColumn("total_before", F.sum("total").over(earlier()))
    usual = all_days.withColumn("usual", F.sum("orders").over(earlier("location_id"))).where(F.datediff("order_date", "first") >= 7 * WEEKS)
    compared = usual.join(totals, "order_date").withColumns({"today": F.col("total") - F.col("orders"), "others": F.col("total_before") - F.col("usual")})
    expected = F.when((F.col("today") > 0) & (F.col("others") > 0), F.col("usual") * F.col("today") / F.col("others"))
    found = compared.select("location_id", "order_date", "orders", expected.alias("expected"), _chance("orders", "usual", "today", "others").alias("chance"))
    return found.withColumn("unusual", F.coalesce(F.col("chance") < UNUSUAL, F.lit(False)))
