"""The state of the line feed: lines set aside, late arrivals and silent days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import clean_text, utc_date
from tillflow.functions.scalars import fact
from tillflow.operators.clean import COMPLETE_LINE_COLUMNS
from tillflow.operators.conform import silver_order_items
from tillflow.session import cut_lineage

# Silver columns a complete line has, and the landed column each is read from.  The item id
# is left out, because it is the line id.
REQUIRED_FROM = {
    "line_id": "lineitem_id",
    "item_name": "item_name",
    "category": "item_category",
    "price": "item_price",
    "qty": "item_quantity",
}


def incomplete_lines(raw: DataFrame) -> DataFrame:
    """Every landed line that the gold tables leave out, with the reasons and its raw numbers.

    ``reasons`` names the columns without a value: ``missing`` when nothing was sent,
    ``unreadable`` when the text could not be read.  Repeated lines all stay.
    """
    lines = silver_order_items(raw, keep=[F.struct(*REQUIRED_FROM.values()).alias("sent")])
    complete = F.lit(True)
    for c in COMPLETE_LINE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    reasons = [
        F.when(
            F.col(c).isNull(),
            F.concat(F.lit(f"{c}:"), F.when(clean_text(f"sent.{source}").isNull(), "missing").otherwise("unreadable")),
        )
        for c, source in REQUIRED_FROM.items()
    ]
    return lines.where(~complete).select(
        "order_id",
        "line_id",
        "brand",
        "location_id",
        "order_date",
        F.col("sent.item_price").alias("raw_price"),
        F.col("sent.item_quantity").alias("raw_quantity"),
        F.concat_ws(",", *reasons).alias("reasons"),
    )


def late_arrivals(arrivals: DataFrame) -> DataFrame:
    """Per store and arrival day: lines that came more than a day after their order time.

    ``resent_late_lines`` are late lines whose order and line id had arrived before.  They are
    counted as all late lines with a full key, less the keys whose first arrival was late,
    so lines meet by key only after they are combined in each task.
    """
    arrived_at = F.col("arrived_at").cast("timestamp")
    lines = silver_order_items(arrivals, keep=["arrival_id", arrived_at.alias("arrived_at")]).select(
        "location_id",
        utc_date("arrived_at").alias("arrival_date"),
        "order_id",
        "line_id",
        "arrived_at",
        "arrival_id",
        "order_ts",
        "order_date",
        F.coalesce(F.col("arrived_at") > F.col("order_ts") + F.expr("INTERVAL 24 HOURS"), F.lit(False)).alias("late"),
    )
    keyed = F.col("order_id").isNotNull() & F.col("line_id").isNotNull()
    per_day = lines.groupBy("location_id", "arrival_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("order_ts").isNull()).alias("untimed_lines"),
        F.count_if("late").alias("late_lines"),
        F.count_if(F.col("late") & keyed).alias("keyed_late"),
        F.min(F.when(F.col("late"), F.col("order_date"))).alias("earliest_late_date"),
    )
    first = F.min(F.struct("arrived_at", "arrival_id", "location_id", "arrival_date", "late")).alias("first")
    first_late = (
        lines.where(keyed)
        .groupBy("order_id", "line_id")
        .agg(first)
        .where("first.late")
        .groupBy(F.col("first.location_id").alias("_store"), F.col("first.arrival_date").alias("_day"))
        .agg(F.count(F.lit(1)).alias("first_late"))
    )
    on = F.col("location_id").eqNullSafe(F.col("_store")) & (F.col("arrival_date") == F.col("_day"))
    return per_day.join(first_late, on, "left").select(
        "location_id",
        "arrival_date",
        "lines",
        "untimed_lines",
        "late_lines",
        (F.col("keyed_late") - F.coalesce("first_late", F.lit(0))).alias("resent_late_lines"),
        "earliest_late_date",
    )


def silent_days(silver_lines: DataFrame) -> DataFrame:
    """Runs of days on which a store sent no line, from its first day to the latest day of all.

    Lines count whether complete or not.  ``ongoing`` marks the runs that have not ended.
    """
    days = cut_lineage(
        silver_lines.where(F.col("location_id").isNotNull() & F.col("order_date").isNotNull())
        .select("location_id", "order_date")
        .distinct()
    )
    as_of = fact(days.agg(F.max("order_date")))
    following = F.lead("order_date").over(Window.partitionBy("location_id").orderBy("order_date"))
    return (
        days.withColumn("gap_start", F.date_add("order_date", 1))
        .withColumn("gap_end", F.coalesce(F.date_sub(following, 1), as_of))
        .where("gap_start <= gap_end")
        .select(
            "location_id",
            "gap_start",
            "gap_end",
            (F.datediff("gap_end", "gap_start") + 1).alias("days"),
            (F.col("gap_end") == as_of).alias("ongoing"),
        )
    )
