"""What is ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.scalars import fact
from tillflow.session import stage


def items_bought_together(clean: DataFrame) -> DataFrame:
    """Each pair of item names that some order holds, and how that compares with chance.

    ``lift`` is above 1 for pairs ordered together more often than independent choices
    would be.  An order's names are gathered once; its pairs are counted in the task that
    has them, so one row for each pair and task is shuffled.
    """
    orders = stage(
        clean.where(F.col("order_id").isNotNull() & (F.col("quantity") > 0))
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("item_name")).alias("items"))
        .select("items"),
        "baskets",
    )
    n = fact(orders.agg(F.count(F.lit(1)).cast("double")))
    # Names are sorted, so those after a name make its pairs.
    pairs = (
        orders.select("items", F.posexplode("items").alias("at", "item_a"))
        .select("item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    sold = orders.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("orders"))
    first = sold.select(F.col("item").alias("item_a"), F.col("orders").alias("orders_a"))
    second = sold.select(F.col("item").alias("item_b"), F.col("orders").alias("orders_b"))
    return pairs.join(first, "item_a").join(second, "item_b").select(
        "item_a",
        "item_b",
        "orders_together",
        "orders_a",
        "orders_b",
        (F.col("orders_together") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )
