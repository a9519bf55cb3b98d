"""Mend order lines that the gold tables leave out, from the text itself and from complete lines.

    quantity   ``2.0`` is 2
    price      ``$12.50`` is 12.50; otherwise the item's last price of that brand
    category   the one that most complete lines of the item have

A value that could be read never changes, and what can't be filled stays NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import clean_text, plain_decimal, plain_int
from tillflow.operators.clean import COMPLETE_LINE_COLUMNS
from tillflow.operators.conform import SILVER_LINE_COLUMNS, silver_order_items
from tillflow.session import stage

#: True for lines that the gold tables take.
COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in COMPLETE_LINE_COLUMNS)

_ITEM = ("brand", "item_name")


def _latest_before(asked: DataFrame, known: DataFrame, keys: Sequence[str], at: str) -> DataFrame:
    """``asked`` with the ``price`` of the latest row of ``known`` (keys, at, price) that is not after it, or its own."""
    rows = asked.withColumn("asked", F.lit(True)).unionByName(known.withColumn("asked", F.lit(False)), allowMissingColumns=True)
    until = Window.partitionBy(*keys).orderBy(at, "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.last(F.when(~F.col("asked"), F.col("price")), ignorenulls=True).over(until)
    return rows.withColumn("latest", latest).where("asked").withColumn("price", F.coalesce("price", "latest")).select(*asked.columns)


def last_prices(asked: DataFrame, complete: DataFrame) -> DataFrame:
    """(brand, item_name, order_ts, price): what the item cost in the latest complete line not after ``order_ts``.

    Lines without a positive price tell nothing; of lines at the same time the highest price counts.
    The search looks at the day itself and then at the closing prices of earlier days, so a
    task sorts one day of an item, or one row for each of its days, and never all its lines.
    """
    prices = complete.where("price > 0 AND order_ts IS NOT NULL").groupBy(*_ITEM, "order_date", "order_ts").agg(F.max("price").alias("price"))
    moments = asked.where("brand IS NOT NULL AND item_name IS NOT NULL AND order_ts IS NOT NULL").select(*_ITEM, "order_date", "order_ts").distinct()
    same_day = _latest_before(moments.withColumn("price", F.lit(None).cast("decimal(10,2)")), prices, [*_ITEM, "order_date"], "order_ts")
    closing = prices.groupBy(*_ITEM, F.date_add("order_date", 1).alias("order_date")).agg(F.max_by("price", "order_ts").alias("price"))
    return _latest_before(same_day, closing, _ITEM, "order_date").select(*_ITEM, "order_ts", "price")


def usual_categories(complete: DataFrame) -> DataFrame:
    """(item_name, category): the most frequent category of each item; of equally frequent ones the first by name."""
    counts = complete.groupBy("item_name", "category").agg(F.count(F.lit(1)).alias("lines"))
    return counts.groupBy("item_name").agg(F.min(F.struct(-F.col("lines"), "category"))["category"].alias("category"))


def mend_lines(raw: DataFrame) -> DataFrame:
    """Every landed line that gold leaves out, as a silver line with the gaps filled where possible.

    ``repaired`` tells whether it is complete now; ``raw_price`` and ``raw_quantity`` are the text as
    it was sent.  Repeated lines all stay.
    """
    lines = silver_order_items(raw, keep=[F.col("item_price").alias("raw_price"), F.col("item_quantity").alias("raw_quantity")])
    complete = lines.where(COMPLETE)
    whole = F.regexp_extract(clean_text("raw_quantity"), r"^([+-]?[0-9]+)\.0+$", 1)
    dollars = F.regexp_extract(clean_text("raw_price"), r"(?s)^\$(.*)$", 1)
    broken = lines.where(f"NOT ({COMPLETE})").withColumns(
        {"qty": F.coalesce("qty", plain_int(whole)), "price": F.coalesce("price", plain_decimal(dollars))}
    )
    broken = stage(broken, "broken-lines")
    prices = last_prices(broken.where("price IS NULL"), complete).withColumnRenamed("price", "last_price")
    categories = usual_categories(complete).withColumnRenamed("category", "usual_category")
    filled = (
        broken.join(prices, [*_ITEM, "order_ts"], "left")
        .join(categories, "item_name", "left")
        .withColumns({"price": F.coalesce("price", "last_price"), "category": F.coalesce("category", "usual_category")})
    )
    return filled.select(*SILVER_LINE_COLUMNS, "raw_price", "raw_quantity", F.expr(COMPLETE).alias("repaired"))
