"""Line options: net order revenue, discount effectiveness and attach rates.

Options and lines are each reduced to one row per join key before they
meet, so the join never multiplies rows and both sides arrive already
hash-partitioned on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import money_total
from tillflow.operators.summaries import mean


def _priced():
    return F.col("option_price").isNotNull() & F.col("option_qty").isNotNull()


def _worth():
    return F.col("option_price") * F.col("option_qty")


def order_net_revenue(clean: DataFrame, silver_options: DataFrame) -> DataFrame:
    """Per order: item revenue, paid add-ons, discounts and net revenue.

    An option is worth its price times its own quantity; positive worths are
    add-ons and negative ones discounts.  Options are matched by order id
    alone; options of orders without clean lines are ignored.
    """
    items = (
        clean.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(money_total("line_revenue").alias("item_revenue"))
    )
    extras = (
        silver_options.where(F.col("order_id").isNotNull() & _priced())
        .groupBy("order_id")
        .agg(
            money_total(F.when(_worth() > 0, _worth())).alias("add_ons"),
            money_total(F.when(_worth() < 0, -_worth())).alias("discounts"),
        )
    )
    joined = items.join(extras, "order_id", "left")
    add_ons = F.coalesce(F.col("add_ons"), F.lit(0).cast("decimal(31,2)"))
    discounts = F.coalesce(F.col("discounts"), F.lit(0).cast("decimal(31,2)"))
    return joined.select(
        "order_id",
        "item_revenue",
        add_ons.alias("add_ons"),
        discounts.alias("discounts"),
        (F.col("item_revenue") + add_ons - discounts).cast("decimal(31,2)").alias("net_revenue"),
    )


def discount_effectiveness(net: DataFrame) -> DataFrame:
    """Discounted against full-price orders: count, gross, discount, net and
    mean order value."""
    return net.groupBy((F.col("discounts") > 0).alias("discounted")).agg(
        F.count(F.lit(1)).alias("orders"),
        money_total(F.col("item_revenue") + F.col("add_ons")).alias("gross"),
        money_total("discounts").alias("discount"),
        money_total("net_revenue").alias("net"),
        mean("net_revenue").alias("avg_order_value"),
    )


def option_attach_rate(clean: DataFrame, silver_options: DataFrame) -> DataFrame:
    """Per item name: lines, lines sold with options, attach rate and the
    option money those lines bring (every line row pairs with every option
    row of its (order, line) key)."""
    per_line = silver_options.groupBy("order_id", "line_id").agg(
        F.count(F.lit(1)).alias("options"),
        money_total(F.when(_priced(), _worth())).alias("option_value"),
    )
    joined = clean.select("order_id", "line_id", "item_name").join(per_line, ["order_id", "line_id"], "left")
    grouped = joined.groupBy("item_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("options") > 0).alias("lines_with_options"),
        money_total("option_value").alias("option_value"),
    )
    return grouped.select(
        "item_name",
        "lines",
        "lines_with_options",
        (F.col("lines_with_options") / F.col("lines")).alias("attach_rate"),
        "option_value",
    )


def option_popularity(clean: DataFrame, silver_options: DataFrame) -> DataFrame:
    """Per option group and option name, over options of clean lines: the
    order lines carrying it, its share of the lines carrying any option of
    its group, and the option money (discounts negative).

    Clean lines are reduced to their distinct (order, line) keys before the
    join, so a repeated line does not multiply its options.
    """
    keys = clean.select("order_id", "line_id").where(F.col("order_id").isNotNull()).distinct()
    carried = silver_options.where(F.col("option_name").isNotNull()).join(keys, ["order_id", "line_id"], "left_semi")
    per_option = carried.groupBy("option_group", "option_name").agg(
        F.count_distinct("order_id", "line_id").alias("lines"),
        money_total(F.when(_priced(), _worth())).alias("option_value"),
    )
    per_group = carried.groupBy(F.col("option_group").alias("_group")).agg(
        F.count_distinct("order_id", "line_id").alias("group_lines")
    )
    joined = per_option.join(per_group, F.col("option_group").eqNullSafe(F.col("_group")))
    return joined.select(
        "option_group",
        "option_name",
        "lines",
        (F.col("lines") / F.col("group_lines")).alias("group_share"),
        "option_value",
    )
