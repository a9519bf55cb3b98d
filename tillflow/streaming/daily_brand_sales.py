"""Running daily sales per brand from order lines read as a stream.

The streaming aggregation keeps one running total per (order_date, brand)
in the state store, which lives in the query's checkpoint and survives
restarts.  There is no watermark: a line arriving days late still updates
its own day.  The state is one row per day and brand, so it grows with the
calendar, not with the order volume.

Each micro-batch emits only the totals it changed (update mode).  They are
written to ``<table>/batch_id=<n>``, replacing that folder if the batch is
replayed after a restart, so the writes are idempotent.  The current totals
are the latest version of each key across batches (:func:`current_totals`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import money_sum
from tillflow.operators.clean import clean_lines
from tillflow.operators.conform import silver_order_items
from tillflow.streaming.sources import raw_line_stream, run_to_end

KEY = ("order_date", "brand")


def daily_brand_totals(raw: DataFrame) -> DataFrame:
    """Lines, quantity and exact revenue per (order_date, brand) over clean,
    dated lines; NULL brand is a group."""
    clean = clean_lines(silver_order_items(raw)).where(F.col("order_date").isNotNull())
    return clean.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        money_sum("line_revenue").alias("revenue"),
    )


def _write_batch(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    return write


def start_daily_brand_sales(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    file_filter: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    raw = raw_line_stream(spark, source_dir, file_filter, max_files_per_trigger)
    writer = (
        daily_brand_totals(raw)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_batch(table_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest total of every (order_date, brand) written so far."""
    versions = spark.read.parquet(table_path)
    latest = F.max(F.struct("batch_id", "lines", "quantity", "revenue")).alias("v")
    return versions.groupBy(*KEY).agg(latest).select(
        *KEY, F.col("v.lines").alias("lines"), F.col("v.quantity").alias("quantity"), F.col("v.revenue").alias("revenue")
    )


def compact_totals(spark: SparkSession, table_path: str, out_path: str) -> DataFrame:
    """Write the current totals as one plain table at ``out_path`` (replacing
    it) and return it.  Readers of a long-running stream can use the
    compacted table instead of resolving every batch version; the versions
    themselves are left for the stream to keep appending to."""
    current_totals(spark, table_path).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def run_daily_brand_sales(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    file_filter: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every arrived file, then return the current totals."""
    run_to_end(
        start_daily_brand_sales(spark, source_dir, table_path, checkpoint, file_filter, max_files_per_trigger)
    )
    return current_totals(spark, table_path)
