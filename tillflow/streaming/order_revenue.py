"""Live net revenue per order, from order lines and their options read as two streams.

Each row of either stream is turned into what it adds to its order, and one aggregation sums
both.  So neither stream waits for the other: what an option adds is kept until its order has
a line, however long that takes, and late rows still count.  The state has one row for each order
id ever seen, as any order may still change; keep it on disk (RocksDB) for large volumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import MONEY, money_total
from tillflow.operators.clean import clean_lines
from tillflow.operators.conform import silver_order_item_options, silver_order_items
from tillflow.sources.raw import RAW_LINE_SCHEMA, RAW_OPTION_SCHEMA
from tillflow.streaming.running_totals import current_totals, totals_writer
from tillflow.streaming.sources import run_to_end

KEYS = ("order_id",)


def _stream(spark: SparkSession, folder: str, schema, file_filter: str | None, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def order_totals(raw_lines: DataFrame, raw_options: DataFrame) -> DataFrame:
    """Clean lines, item revenue, add-ons and discounts by order, from landed lines and options."""
    none, nothing = F.lit(0).cast("long"), F.lit(0).cast(MONEY)
    lines = clean_lines(silver_order_items(raw_lines)).select(
        "order_id", F.lit(1).cast("long").alias("lines"), F.col("line_revenue").alias("item_revenue"), nothing.alias("add_ons"), nothing.alias("discounts")
    )
    worth = (F.col("option_price") * F.col("option_qty")).cast(MONEY)
    options = silver_order_item_options(raw_options).where("option_price IS NOT NULL AND option_qty IS NOT NULL").select(
        "order_id", none.alias("lines"), nothing.alias("item_revenue"), F.greatest(worth, nothing).alias("add_ons"), F.greatest(-worth, nothing).cast(MONEY).alias("discounts")
    )
    sums = [money_total(c).alias(c) for c in ("item_revenue", "add_ons", "discounts")]
    return lines.union(options).where("order_id IS NOT NULL").groupBy(*KEYS).agg(F.sum("lines").alias("lines"), *sums)


def start_order_revenue(
    spark: SparkSession,
    lines_dir: str,
    options_dir: str,
    table: str,
    checkpoint: str,
    lines_filter: str | None = None,
    options_filter: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start keeping ``table`` up to date.  Files arrive in two folders, or in one, told apart by name.

    A stopped query goes on from its ``checkpoint`` without counting a row twice.
    """
    totals = order_totals(
        _stream(spark, lines_dir, RAW_LINE_SCHEMA, lines_filter, max_files_per_trigger), _stream(spark, options_dir, RAW_OPTION_SCHEMA, options_filter, max_files_per_trigger)
    )
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(totals_writer(table, KEYS))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def order_revenue(spark: SparkSession, table: str) -> DataFrame:
    """What is known of each order that has a clean line: item revenue, add-ons, discounts and net revenue."""
    net = (F.col("item_revenue") + F.col("add_ons") - F.col("discounts")).cast(MONEY)
    return current_totals(spark, table, KEYS).where("lines > 0").select("order_id", "item_revenue", "add_ons", "discounts", net.alias("net_revenue"))


def run_order_revenue(spark: SparkSession, lines_dir: str, options_dir: str, table: str, checkpoint: str, **options) -> DataFrame:
    """Read all files that have arrived, then return the orders."""
    run_to_end(start_order_revenue(spark, lines_dir, options_dir, table, checkpoint, **options))
    return order_revenue(spark, table)
