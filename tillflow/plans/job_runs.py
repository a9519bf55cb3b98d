"""The batch jobs run over one root folder of landed tables, each a function
of (spark, root).

Outputs go to a new folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``), one per run, and each function returns the job's
manifest or, for the refresh, the refreshed table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import MONEY, money
from tillflow.operators import spellings
from tillflow.plans import daily_refresh, gold_model, jobs, retention
from tillflow.plans.stages import OrderTables
from tillflow.session import fresh_folder, stage
from tillflow.sources.raw import RAW_LINES, RAW_TABLES, read_raw

# The month a daily refresh replaces when run over a whole root folder.
REFRESH_FROM = "2024-12-01"
REFRESH_TO = "2024-12-31"

# Days of arrivals merged by one run of the incremental refresh.
RUN_DAYS = 31

REFRESHED_COLUMNS = ("line_id", "order_id", "customer_id", "brand", "price", "qty", "order_ts", "order_date")


def snapshot_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Copy the landed tables to bronze folders; returns the manifest."""
    return jobs.snapshot_to_bronze(spark, root, fresh_folder(spark, "bronze"))


def build_silver(spark: SparkSession, root: str) -> DataFrame:
    """Write the silver tables; returns the manifest."""
    return jobs.build_silver(spark, root, fresh_folder(spark, "silver"))


def build_gold(spark: SparkSession, root: str) -> DataFrame:
    """Write silver, then the six gold tables from it; returns the gold manifest."""
    silver = fresh_folder(spark, "silver")
    jobs.build_silver(spark, root, silver)
    return jobs.build_gold(spark, silver, fresh_folder(spark, "gold"))


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Silver then gold; returns both manifests."""
    return jobs.full_refresh(spark, root, fresh_folder(spark, "silver"), fresh_folder(spark, "gold"))


def curated_load(spark: SparkSession, root: str) -> DataFrame:
    """Write keyed tables and violation tables; returns key statistics."""
    return jobs.curated_load(spark, root, fresh_folder(spark, "curated"))


def ingest_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Append the landing tables to raw store tables; returns rows appended."""
    inputs = {name: read_raw(spark, root, name) for name in RAW_TABLES}
    return jobs.ingest_landing_files(spark, inputs, fresh_folder(spark, "raw-store"))


def line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the order lines that gold leaves out, with the reasons; returns that table."""
    return jobs.quarantine_lines(spark, root, fresh_folder(spark, "quarantine"))


def silver_date_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Write silver, then replace one month's line partitions; returns the table."""
    silver = fresh_folder(spark, "silver")
    jobs.build_silver(spark, root, silver)
    refreshed = jobs.refresh_silver_dates(spark, root, f"{silver}/order_items", REFRESH_FROM, REFRESH_TO)
    return refreshed.select(*REFRESHED_COLUMNS)


def incremental_daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Merge all arrived lines, a month of arrivals in each run; returns the sales table."""
    arrivals, store = OrderTables(spark, root).arrivals, fresh_folder(spark, "daily-store")
    first, last = arrivals.agg(F.min(F.to_date("arrived_at")), F.max(F.to_date("arrived_at"))).first()
    while first is not None and first <= last:
        end = first + timedelta(days=RUN_DAYS - 1)
        daily_refresh.merge_arrivals(spark, arrivals, store, first, end)
        first = end + timedelta(days=1)
    return daily_refresh.read_sales(spark, store)


def publish_gold_model(spark: SparkSession, root: str) -> DataFrame:
    """Publish the gold model in a new store; returns the rows written by table."""
    return gold_model.publish_gold_model(spark, root, fresh_folder(spark, "gold-model"))


def customer_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the customer history, and the order lines with the status valid at their time; returns the history."""
    return jobs.write_status_history(spark, root, fresh_folder(spark, "status-history"))


def standardize_names(spark: SparkSession, root: str) -> DataFrame:
    """Write the replaced spellings, and the silver lines with one spelling for each brand, category and item; returns the lines."""
    lines = OrderTables(spark, root).silver_lines
    replaced = stage(spellings.replaced_spellings(lines), "replaced-spellings")
    return stage(spellings.standardize_names(lines, replaced), "standard-lines")


def link_customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """Write the silver lines with the person they belong to; returns the person of each customer id and card."""
    return jobs.link_customers(spark, root, fresh_folder(spark, "linked-customers"))


def repair_quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write the mended lines, and those that stay in quarantine; returns both with their new values."""
    revenue = F.when(F.col("repaired"), money(F.col("price") * F.col("qty")))
    return jobs.repair_lines(spark, root, fresh_folder(spark, "repaired-lines")).select(
        "order_id",
        "line_id",
        "item_name",
        "category",
        F.col("price").cast(MONEY).alias("unit_price"),
        F.col("qty").cast("bigint").alias("quantity"),
        revenue.alias("line_revenue"),
        "repaired",
    )


def anonymize_lapsed_customers(spark: SparkSession, root: str) -> DataFrame:
    """Take the ids of people who stopped ordering out of the stored lines and arrivals; returns the lines."""
    store = fresh_folder(spark, "anonymized")
    retention.anonymize_lapsed_customers(spark, root, store)
    return retention.read_table(spark, root, store, RAW_LINES)
