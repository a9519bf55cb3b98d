"""Sales with all subtotals by month, brand and store."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import money_total
from tillflow.session import cut_lineage

LEVELS = ("month", "brand", "location_id")


def _without(level: Sequence[str]) -> int:
    """What ``grouping_id`` gives for a level: the highest bit stands for the first column, and is set if that is missing."""
    return sum(4 >> i for i, c in enumerate(LEVELS) if c not in level)


def _counts(orders: DataFrame, column: str, name: str) -> DataFrame:
    """By month, brand and store: how many ids are counted here at each level, in columns such as ``orders_3``.

    An id in several groups of a level's group is counted in the first of them only, so the counts
    of all of them add up to its distinct ids.  To find the first, the groups of each id are sorted
    three times, so that the groups alike in one column, or in two, stand together.
    """
    ids = orders.where(F.col(column).isNotNull()).select(*LEVELS, column).distinct()
    for i in range(3):
        order = LEVELS[i:] + LEVELS[:i]
        groups = Window.partitionBy(column).orderBy(*order)
        first = F.row_number().over(groups) == 1
        differs = [~F.lag(c).over(groups).eqNullSafe(F.col(c)) for c in order[:2]]
        found = {order[:1]: first | differs[0], order[:2]: first | differs[0] | differs[1]}
        if i == 0:
            found |= {(): first, LEVELS: F.lit(True)}
        ids = ids.withColumns({f"{name}_{_without(level)}": c for level, c in found.items()})
    return ids.groupBy(*LEVELS).agg(*[F.count_if(f"{name}_{k}").alias(f"{name}_{k}") for k in range(8)])


def sales_cube(clean: DataFrame) -> DataFrame:
    """Orders, customers, quantity and revenue at each of eight levels, from the grand total
    to single months of a brand in a store.

    ``level`` names the columns a row is for; the others are NULL.  A NULL brand or store is a
    group of its own.  Lines without a date don't count.

    A cube repeats each row once for each level, so the lines are reduced before to one row by
    month, brand and store, with sums and with counts that can be added up.
    """
    dated = clean.where("order_date IS NOT NULL").withColumn("month", F.trunc("order_date", "month"))
    orders = cut_lineage(
        dated.groupBy(*LEVELS, "order_id", "customer_id").agg(F.sum("quantity").alias("quantity"), money_total("line_revenue").alias("revenue"))
    )
    sums = orders.groupBy(*LEVELS).agg(F.sum("quantity").alias("quantity"), money_total("revenue").alias("revenue"))
    parts = [sums, _counts(orders, "order_id", "orders"), _counts(orders, "customer_id", "customers")]
    groups = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    counts = [f"{name}_{k}" for name in ("orders", "customers") for k in range(8)]
    cube = groups.cube(*LEVELS).agg(
        F.grouping_id().alias("without"), F.sum("quantity").alias("quantity"), money_total("revenue").alias("revenue"), *[F.sum(c).alias(c) for c in counts]
    )
    at_level = lambda name: F.coalesce(*[F.when(F.col("without") == k, F.col(f"{name}_{k}")) for k in range(8)], F.lit(0)).alias(name)
    kept = [F.when(F.col("without").bitwiseAND(F.lit(4 >> i)) == 0, c) for i, c in enumerate(LEVELS)]
    named = F.concat_ws(",", *kept)
    return cube.select(F.when(named == "", "total").otherwise(named).alias("level"), *LEVELS, at_level("orders"), at_level("customers"), "quantity", "revenue")
