"""Approximate distinct counts and quantiles for very large line tables.

Both use mergeable sketches (HyperLogLog++ and Greenwald-Khanna), so each
task builds a small sketch and only sketches cross the shuffle; memory does
not grow with the number of rows or distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import clean_text

PRICE_PROBS = (0.1, 0.25, 0.5, 0.75, 0.9)
DECILES = tuple(round(i / 10, 1) for i in range(1, 10))


def approx_distinct_entities(raw_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers, orders and stores (trimmed, empty as
    NULL, case kept).  ``rsd`` is the sketch's relative standard deviation."""
    return raw_lines.agg(
        F.approx_count_distinct(clean_text("user_id"), rsd).alias("approx_customers"),
        F.approx_count_distinct(clean_text("order_id"), rsd).alias("approx_orders"),
        F.approx_count_distinct(clean_text("restaurant_id"), rsd).alias("approx_stores"),
    )


def _exploded(
    grouped: DataFrame, by: Sequence[str], value: str, probs: Sequence[float], accuracy: int
) -> DataFrame:
    sketch = F.percentile_approx(value, list(probs), accuracy).alias("q")
    out = grouped.agg(sketch) if not by else grouped.groupBy(*by).agg(sketch)
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("v"))
    return out.select(*by, F.explode(pairs).alias("pv")).select(
        *by, F.col("pv.p").alias("p"), F.col("pv.v").alias(value)
    )


def approx_price_quantiles(clean: DataFrame, probs=PRICE_PROBS, accuracy: int = 10000) -> DataFrame:
    """Approximate unit price quantiles per category; each is a price that
    occurs in the category, within 1/accuracy of the requested rank."""
    return _exploded(clean, ["category"], "unit_price", probs, accuracy)


def approx_customer_value_quantiles(
    customer_metrics: DataFrame, probs=DECILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate deciles of customer lifetime value over known customers."""
    known = customer_metrics.where(F.col("customer_id").isNotNull())
    return _exploded(known, [], "lifetime_value", probs, accuracy)
