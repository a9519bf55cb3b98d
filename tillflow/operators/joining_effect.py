"""What joining the loyalty programme changes.

Members spend more than others, but they did so before they joined.  So each new member is
compared with a customer who had not joined by then, had placed as many orders in the three
months before, and had spent most nearly as much.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import MONEY
from tillflow.session import cut_lineage

#: Months compared before and after the month of joining.
MONTHS = 3


def _around_months(lines: DataFrame) -> DataFrame:
    """Per customer and month with lines: the month of joining, revenue of the months ``before`` and ``after``, and distinct ``orders`` of those before.

    ``lines`` has one row for each customer, order and day.
    """
    # An order may have lines in several months, and still is one.  It is counted in the last of the
    # months compared; for a month that comes ``shift`` months later, this is so if no line is between.
    later = F.lead("order_date").over(Window.partitionBy("customer_id", "order_id").orderBy("order_date"))
    counted = lambda shift: F.col("later").isNull() | (F.col("later") >= F.add_months("month", shift))
    shifts = range(1, MONTHS + 1)
    monthly = lines.withColumns({"later": later, "month": F.trunc("order_date", "month")}).groupBy("customer_id", "month").agg(
        F.sum("line_revenue").alias("revenue"),
        F.min(F.when(F.col("is_reward"), F.col("order_date"))).alias("rewarded"),
        *[F.count_if(counted(shift)).alias(f"orders_{shift}") for shift in shifts],
    )
    customer = Window.partitionBy("customer_id")
    months = customer.orderBy(F.year("month") * 12 + F.month("month"))
    revenue = lambda first, last: F.coalesce(F.sum("revenue").over(months.rangeBetween(first, last)), F.lit(0)).cast(MONEY)
    orders = [F.coalesce(F.sum(f"orders_{shift}").over(months.rangeBetween(-shift, -shift)), F.lit(0)) for shift in shifts]
    return monthly.select(
        "customer_id", "month", F.trunc(F.min("rewarded").over(customer), "month").alias("join_month"),
        revenue(-MONTHS, -1).alias("before"), revenue(1, MONTHS).alias("after"), reduce(Column.__add__, orders).alias("orders"),
    )


def loyalty_joining_effect(clean: DataFrame) -> DataFrame:
    """One row for each new member with lines in the three months before joining and data for the three after.

    ``before`` and ``after`` are the member's revenue in those months, ``match_before`` and
    ``match_after`` that of the customer compared, ``match_id``.  All three are NULL if nobody
    is alike.  A customer joins with the first line marked as a member's.
    """
    # Several passes follow, so the lines are first summed by order and day.
    lines = cut_lineage(
        clean.where("customer_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("customer_id", "order_id", "order_date")
        .agg(F.bool_or("is_reward").alias("is_reward"), F.sum("line_revenue").cast(MONEY).alias("line_revenue"))
    )
    last = lines.agg(F.max("order_date").alias("last"))
    around = cut_lineage(_around_months(lines).where("orders > 0").crossJoin(F.broadcast(last)))
    complete = F.last_day(F.add_months("month", MONTHS)) <= F.col("last")
    member = F.coalesce(F.col("month") == F.col("join_month"), F.lit(False))
    free = F.col("join_month").isNull() | (F.col("join_month") > F.col("month"))

    # Each amount stands once in its group, with the first customer who spent it.  So a group has
    # no more rows than there are amounts, however many customers it has.
    alike = ["month", "orders"]
    own = F.struct("customer_id", "after", "before")
    amounts = around.where(complete).groupBy(*alike, "before").agg(F.min(F.when(free, own)).alias("match"))
    below = F.last("match", ignorenulls=True).over(Window.partitionBy(*alike).orderBy("before"))
    above = F.last("match", ignorenulls=True).over(Window.partitionBy(*alike).orderBy(F.desc("before")))
    off = lambda match: F.when(match.isNotNull(), F.struct(F.abs(match["before"] - F.col("before")).alias("off"), match["customer_id"].alias("id"), match.alias("match")))
    nearest = amounts.withColumns({"below": below, "above": above}).select(*alike, "before", F.least(off(F.col("below")), off(F.col("above")))["match"].alias("match"))
    return around.where(member & complete).join(nearest, [*alike, "before"]).select(
        "customer_id", "join_month", "before", "after",
        F.col("match.customer_id").alias("match_id"), F.col("match.before").alias("match_before"), F.col("match.after").alias("match_after"),
    )


def joining_report(pairs: DataFrame) -> DataFrame:
    """One row: members, those matched, the mean difference in later revenue, and how alike both were before.

    ``earlier_gap`` is the mean difference in earlier revenue, ``standard_gap`` the same in standard
    deviations of the members; under 0.1 the groups count as balanced.
    """
    matched = F.col("match_id").isNotNull()
    gap = F.avg(F.when(matched, F.col("before") - F.col("match_before")).cast("double"))
    return pairs.agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(matched).alias("matched"),
        F.avg(F.when(matched, F.col("after") - F.col("match_after")).cast("double")).alias("later_difference"),
        gap.alias("earlier_gap"),
        F.try_divide(gap, F.stddev(F.when(matched, F.col("before")).cast("double"))).alias("standard_gap"),
    )
