"""The gold model: facts, dimensions and dashboard marts, published as one consistent set.

All tables come from one typed copy of the landed tables.  They are written to new folders,
checked against each other, and only then take the place of the previous set, all at once.
If the job stops or a check fails, readers still find the whole previous set.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import money_sum
from tillflow.operators import clean, customers, marts, options, sales
from tillflow.plans.jobs import silver_frames
from tillflow.plans.stages import OrderTables
from tillflow.session import configure
from tillflow.sources.catalog import publish, published
from tillflow.sources.raw import RAW_TABLES, read_raw
from tillflow.sources.sinks import manifest, overwrite_parquet


class BrokenModelError(ValueError):
    """Rows of a fact or mart have no row in their dimension."""


#: Silver columns that no table of the model is made from, by silver table.
UNUSED_COLUMNS = {
    "order_items": ("order_ts_raw", "currency"),
    "order_item_options": ("line_id", "option_group", "option_name"),
    "date_dim": ("date_str",),
}

#: Clean lines summed by order, beside the silver tables of a run.
ORDER_SUMS = "silver/order_sums"


def order_sums(clean_lines: DataFrame) -> DataFrame:
    """Revenue of each order, apart by all that dimensions and marts group by."""
    return clean_lines.groupBy("order_id", "customer_id", "brand", "location_id", "order_date").agg(money_sum("line_revenue").alias("line_revenue"))


#: Each table from the typed layers and the tables written before it.  Most need no single lines.
TABLES: dict[str, Callable[[OrderTables, Callable[[str], DataFrame]], DataFrame]] = {
    "fact_orders": lambda t, written: clean.fact_orders(t.enriched),
    "dim_customer": lambda t, written: customers.dim_customer(t.silver_lines),
    "dim_date": lambda t, written: sales.dim_date(written(ORDER_SUMS), t.silver_calendar),
    "dim_location": lambda t, written: sales.dim_location(written(ORDER_SUMS)),
    "order_net_revenue": lambda t, written: options.order_net_revenue(written(ORDER_SUMS), t.silver_options),
    "customer_daily_ltv": lambda t, written: customers.customer_daily_ltv(written(ORDER_SUMS)),
    "customer_churn_risk": lambda t, written: customers.customer_churn_risk(written("customer_daily_ltv")),
    "loyalty_impact": lambda t, written: customers.loyalty_impact(
        marts.customer_metrics(clean.enrich_with_calendar(written(ORDER_SUMS), t.silver_calendar)), written("dim_customer")
    ),
    "discount_effectiveness": lambda t, written: options.discount_effectiveness(written("order_net_revenue")),
    "location_ranking": lambda t, written: sales.location_ranking(written(ORDER_SUMS)),
}

#: Values of (table, column) that must stand in (dimension, column).
REFERENCES = [
    (("fact_orders", "order_date"), ("dim_date", "cal_date")),
    (("fact_orders", "customer_id"), ("dim_customer", "customer_id")),
    (("customer_daily_ltv", "order_date"), ("dim_date", "cal_date")),
    (("customer_daily_ltv", "customer_id"), ("dim_customer", "customer_id")),
    (("location_ranking", "location_id"), ("dim_location", "location_id")),
]


def check_references(table: Callable[[str], DataFrame]) -> None:
    """Fail, naming the columns, if a table has values without a row in their dimension."""
    for (name, column), (dimension, key) in REFERENCES:
        used = table(name).select(F.col(column).alias("value")).where("value IS NOT NULL").distinct()
        missing = used.join(table(dimension).select(F.col(key).alias("value")), "value", "left_anti").limit(3).collect()
        if missing:
            raise BrokenModelError(f"{name}.{column} has values that {dimension} lacks, such as {', '.join(str(m.value) for m in missing)}")


def publish_gold_model(spark: SparkSession, raw_root: str, store: str) -> DataFrame:
    """Build, check and publish the ten gold tables; returns the rows written by table.

    If another run publishes first, this one fails and leaves that run's set in place.
    """
    configure(spark)
    version, _ = published(spark, f"{store}/commits")
    folder = f"{store}/{uuid.uuid4().hex}"
    for name, frame in silver_frames({name: read_raw(spark, raw_root, name) for name in RAW_TABLES}).items():
        overwrite_parquet(frame.drop(*UNUSED_COLUMNS[name]), f"{folder}/silver/{name}")
    tables = OrderTables.from_silver(spark, f"{folder}/silver")
    written = lambda name: spark.read.parquet(f"{folder}/{name}")
    overwrite_parquet(order_sums(tables.clean), f"{folder}/{ORDER_SUMS}")
    rows = [(name, overwrite_parquet(make(tables, written), f"{folder}/{name}")) for name, make in TABLES.items()]
    check_references(written)
    if not publish(spark, f"{store}/commits", version, {name: f"{folder}/{name}" for name in TABLES}):
        raise RuntimeError("another run has published a gold model meanwhile")
    return manifest(spark, rows)


def read_gold_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A table of the set that is published now."""
    return spark.read.parquet(published(spark, f"{store}/commits")[1][name])
