"""Customer analytics over clean lines: dimension, lifetime value, RFM,
churn risk, cohorts and loyalty.

Per-customer work is a ``groupBy(customer_id)`` with map-side partial
aggregation, so the guest (NULL) customer or a very large account never
lands whole on one reducer.  Windows run only over already aggregated
per-customer-day or per-month rows, whose size per partition is bounded by
the number of days or months in the data, not by the order volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillflow.functions import MONEY, money_sum, money_total
from tillflow.functions.scalars import fact, facts
from tillflow.operators.quantiles import discrete_percentiles
from tillflow.operators.summaries import mean
from tillflow.session import cut_lineage


def dated_customer_lines(clean: DataFrame) -> DataFrame:
    """Clean lines that have both a customer and an order date."""
    return clean.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def dim_customer(silver_lines: DataFrame) -> DataFrame:
    """First and last order date, latest loyalty card and real membership.

    The latest card is the card of the newest scanned line (ties broken by
    the greater card), found as the maximum of (order time, card) pairs, an
    aggregate Spark combines map-side.
    """
    scanned = F.when(
        F.col("loyalty_id").isNotNull() & F.col("order_ts").isNotNull(),
        F.struct("order_ts", "loyalty_id"),
    )
    member = F.coalesce(F.bool_or(F.col("is_reward")), F.lit(False))
    return (
        silver_lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.max(scanned)["loyalty_id"].alias("latest_card"),
            F.when(member, F.lit("Member")).otherwise(F.lit("Non-Member")).alias("loyalty_status"),
        )
    )


def customer_daily_ltv(clean: DataFrame) -> DataFrame:
    """Orders and revenue per customer and active day, with the running
    lifetime value up to and including the day."""
    daily = (
        dated_customer_lines(clean)
        .groupBy("customer_id", "order_date")
        .agg(F.count_distinct("order_id").alias("orders"), money_sum("line_revenue").alias("revenue"))
    )
    running = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("cumulative_ltv", F.sum("revenue").over(running).cast(MONEY))


def clv_trend(clean: DataFrame) -> DataFrame:
    """Per month: revenue, cumulative revenue, customers acquired so far and
    their ratio.  Both running sums are over the monthly table, whose size
    is the number of months in the data."""
    active = dated_customer_lines(clean).groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
    spent = active.agg(money_sum("line_revenue").alias("spent"))
    acquired = F.col("month") == F.min("month").over(Window.partitionBy("customer_id"))
    monthly = (
        spent.withColumn("acquired", acquired)
        .groupBy("month")
        .agg(money_sum("spent").alias("revenue"), F.count_if("acquired").alias("new_customers"))
    )
    months = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "month",
        "revenue",
        F.sum("revenue").over(months).cast(MONEY).alias("cumulative_revenue"),
        F.sum("new_customers").over(months).alias("customers_acquired"),
    ).withColumn(
        "clv",
        F.try_divide(F.col("cumulative_revenue").cast("double"), F.col("customers_acquired").cast("double")),
    )


def customer_rfm_measures(clean: DataFrame) -> DataFrame:
    """Recency (days to the latest date in the data), frequency (distinct
    orders) and monetary value (revenue) per customer.

    The per-customer table is checkpointed and the latest date is read from
    it, so the lines are aggregated once and not scanned again for the date.
    """
    per = cut_lineage(
        dated_customer_lines(clean)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_id").alias("frequency"),
            money_sum("line_revenue").alias("monetary"),
        )
    )
    as_of = fact(per.agg(F.max("last_order_date")))
    return per.select(
        "customer_id",
        F.datediff(as_of, F.col("last_order_date")).alias("recency_days"),
        "frequency",
        "monetary",
    )


RFM_CUTS = (0.2, 0.4, 0.6, 0.8)


RFM_MEASURES = ("recency_days", "frequency", "monetary")


def _cut_points(measures: DataFrame) -> dict[str, Column]:
    """The discrete quintile cut points of each measure, as sorted array
    literals (four values each).  The three measures are ranked in one pass:
    unpivoted into (measure, value) rows and grouped by measure.  Values are
    ranked as doubles, which keeps their order; each cut is cast back to
    its measure's type."""
    long = measures.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                    for m in RFM_MEASURES
                ]
            )
        ).alias("mv")
    ).select("mv.measure", "mv.value")
    cuts = discrete_percentiles(long, "value", RFM_CUTS, ["measure"])
    types = {f.name: f.dataType for f in measures.schema.fields}
    per_measure = cuts.groupBy().agg(
        *[
            F.array_sort(F.collect_list(F.when(F.col("measure") == m, F.col("value")))).cast(
                ArrayType(types[m])
            ).alias(m)
            for m in RFM_MEASURES
        ]
    )
    return facts(per_measure)


def _exceeded(value: Column, cuts: Column) -> Column:
    """How many of the cut points ``value`` strictly exceeds."""
    hits = [F.when(value > F.element_at(cuts, i + 1), 1).otherwise(0) for i in range(len(RFM_CUTS))]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return total


def rfm_segments(clean: DataFrame) -> DataFrame:
    """Score recency, frequency and money 1 to 5 against quintile cut points
    over all customers, and name a segment (first match wins)."""
    measures = customer_rfm_measures(clean)
    cuts = _cut_points(measures)
    r = 5 - _exceeded(F.col("recency_days"), cuts["recency_days"])
    f = 1 + _exceeded(F.col("frequency"), cuts["frequency"])
    m = 1 + _exceeded(F.col("monetary"), cuts["monetary"])
    scored = measures.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        r.cast("int").alias("r_score"),
        f.cast("int").alias("f_score"),
        m.cast("int").alias("m_score"),
    )
    rs, fs, ms = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (
        F.when((rs >= 4) & (fs >= 4) & (ms >= 4), F.lit("champion"))
        .when((rs <= 2) & (fs >= 3), F.lit("at_risk"))
        .when(rs <= 2, F.lit("lapsed"))
        .when((rs >= 4) & (fs <= 2), F.lit("promising"))
        .otherwise(F.lit("regular"))
    )
    return scored.withColumn("segment", segment)


def customer_churn_risk(clean: DataFrame, active_days: int = 45, at_risk_days: int = 90) -> DataFrame:
    """Days since the last order, mean gap between order days and a status:
    ``active`` up to ``active_days``, ``at_risk`` up to ``at_risk_days``,
    else ``churned``."""
    per = cut_lineage(
        dated_customer_lines(clean)
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_date").alias("order_days"),
        )
    )
    as_of = fact(per.agg(F.max("last_order_date")))
    days = F.datediff(as_of, F.col("last_order_date"))
    gap = F.when(
        F.col("order_days") > 1,
        F.datediff("last_order_date", "first_order_date") / (F.col("order_days") - 1).cast("double"),
    )
    status = (
        F.when(F.col("days_since_last") <= active_days, F.lit("active"))
        .when(F.col("days_since_last") <= at_risk_days, F.lit("at_risk"))
        .otherwise(F.lit("churned"))
    )
    return per.select(
        "customer_id",
        "last_order_date",
        days.alias("days_since_last"),
        "order_days",
        gap.alias("mean_gap_days"),
    ).withColumn("status", status)


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Share of each monthly acquisition cohort active in each later month.

    Each customer's active months are gathered into one small set (bounded
    by the months in the data, combined map-side), so the cohort month is
    the set's minimum and no join back to the lines is needed.
    """
    months = (
        dated_customer_lines(clean)
        .groupBy("customer_id")
        .agg(F.collect_set(F.trunc("order_date", "month")).alias("months"))
    )
    activity = months.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")
    )
    cohort_sizes = months.groupBy(F.array_min("months").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    active = activity.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    joined = active.join(cohort_sizes, "cohort_month")
    return joined.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def loyalty_impact(customer_metrics: DataFrame, customers: DataFrame) -> DataFrame:
    """Members against non-members, with membership from the customer
    dimension."""
    status = customers.select("customer_id", "loyalty_status")
    joined = customer_metrics.where(F.col("customer_id").isNotNull()).join(status, "customer_id", "left")
    grouped = joined.groupBy(
        F.coalesce(F.col("loyalty_status"), F.lit("Non-Member")).alias("loyalty_status")
    ).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_orders").alias("orders"),
        money_total("lifetime_value").alias("revenue"),
        mean("lifetime_value").alias("avg_lifetime_value"),
        F.count_if(F.col("total_orders") >= 2).alias("repeaters"),
    )
    return grouped.select(
        "loyalty_status",
        "customers",
        "orders",
        "revenue",
        F.when(F.col("orders") != 0, F.col("revenue").cast("double") / F.col("orders")).alias(
            "avg_order_value"
        ),
        "avg_lifetime_value",
        (F.col("repeaters") / F.col("customers")).alias("repeat_rate"),
    )
