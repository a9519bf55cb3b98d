"""The customer dimension with history: when card and membership changed, and sales under each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import money, money_total, utc_date
from tillflow.operators.clean import COMPLETE_LINE_COLUMNS
from tillflow.operators.day_lookup import with_found


def customer_moments(silver_lines: DataFrame) -> DataFrame:
    """Card and membership of each customer at each time they ordered, with the number of the ``span``
    over which both stay the same, and the ``lines`` and ``revenue`` of complete lines.

    The card is the latest one scanned (of several at one moment the greatest), and a
    customer is a member from the first rewarded line on.  Lines without a customer or a
    readable time don't count.

    Lines are first summed for each customer and moment, which also takes out repeats; only
    these sums are put in order.
    """
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in COMPLETE_LINE_COLUMNS])
    moments = (
        silver_lines.where("customer_id IS NOT NULL AND order_ts IS NOT NULL")
        .groupBy("customer_id", "order_ts")
        .agg(
            F.max("loyalty_id").alias("scanned"),
            F.coalesce(F.bool_or("is_reward"), F.lit(False)).alias("rewarded"),
            F.count_if(complete).alias("lines"),
            money_total(F.when(complete, money(F.col("price") * F.col("qty")))).alias("revenue"),
        )
    )
    in_time = Window.partitionBy("customer_id").orderBy("order_ts")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    status = F.struct(F.last("scanned", ignorenulls=True).over(so_far).alias("card"), F.max("rewarded").over(so_far).alias("member"))
    changed = ~F.col("status").eqNullSafe(F.lag("status").over(in_time))
    return (
        moments.withColumn("status", status)
        .withColumn("changed", changed.cast("int"))
        .select(
            "customer_id",
            "order_ts",
            F.sum("changed").over(so_far).alias("span"),
            F.col("status.card").alias("loyalty_id"),
            F.when(F.col("status.member"), "Member").otherwise("Non-Member").alias("loyalty_status"),
            "lines",
            "revenue",
        )
    )


def customer_status_history(moments: DataFrame) -> DataFrame:
    """One row for each customer and longest span of :func:`customer_moments` over which card and membership
    stay the same.  ``valid_to`` is the start of the next span, NULL for the last."""
    spans = moments.groupBy("customer_id", "span", "loyalty_id", "loyalty_status").agg(
        F.min("order_ts").alias("valid_from"), F.sum("lines").alias("lines"), money_total("revenue").alias("revenue")
    )
    return spans.select(
        "customer_id",
        "valid_from",
        F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from")).alias("valid_to"),
        "loyalty_id",
        "loyalty_status",
        "lines",
        "revenue",
    )


def with_status_at_order(lines: DataFrame, moments: DataFrame) -> DataFrame:
    """``lines`` with ``valid_loyalty_id`` and ``valid_loyalty_status``: what held for the customer at the
    time of the order.  Both are NULL without a customer or a readable time.

    ``moments`` are the :func:`customer_moments` of these lines.  The result is gathered by order date.
    """
    status = moments.select(
        utc_date("order_ts").alias("order_date"),
        "customer_id",
        "order_ts",
        F.col("loyalty_id").alias("valid_loyalty_id"),
        F.col("loyalty_status").alias("valid_loyalty_status"),
    )
    return with_found(lines, status, ["customer_id", "order_ts"])
