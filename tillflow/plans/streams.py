"""The streaming jobs run over one root folder of landed tables, each a
function of (spark, root).

A landed table under ``root``, one file or a folder of part files, is read as
the stream's landing folder, processed to the end with an ``availableNow``
trigger, and the job's output table is returned.  Checkpoints and outputs
go to a new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.session import configure, fresh_folder
from tillflow.sources.raw import RAW_LINES, RAW_OPTIONS, table_path
from tillflow.streaming import daily_brand_sales, line_dedup, line_ingest, order_revenue


def _arrivals(root: str, name: str) -> str:
    """Where a stream finds the files of a landed table.

    A stream takes a plain path for a folder.  A pattern may also match a single file; this
    one matches nothing but the table.
    """
    return f"{table_path(root, name)[:-1]}[t]"


def streaming_line_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed lines into a date-partitioned silver table; returns it."""
    configure(spark)
    work = fresh_folder(spark, "stream-ingest")
    return line_ingest.ingest_available(spark, _arrivals(root, RAW_LINES), f"{work}/silver_lines", f"{work}/checkpoint")


def streaming_daily_brand_sales(spark: SparkSession, root: str) -> DataFrame:
    """Stream running daily totals per brand; returns the current totals."""
    configure(spark)
    work = fresh_folder(spark, "stream-daily")
    return daily_brand_sales.run_daily_brand_sales(spark, _arrivals(root, RAW_LINES), f"{work}/totals", f"{work}/checkpoint")


def streaming_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Stream only the first arriving copy of each order line; returns the rows passed."""
    configure(spark)
    work = fresh_folder(spark, "stream-dedup")
    return line_dedup.run_line_dedup(spark, _arrivals(root, RAW_LINES), f"{work}/lines", f"{work}/checkpoint")


def streaming_order_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Stream lines and options into net revenue per order; returns the orders."""
    configure(spark)
    work = fresh_folder(spark, "stream-orders")
    return order_revenue.run_order_revenue(spark, _arrivals(root, RAW_LINES), _arrivals(root, RAW_OPTIONS), f"{work}/orders", f"{work}/checkpoint")
