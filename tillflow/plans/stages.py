"""Lazily built layers of the order data, from the raw tables under a root.

``OrderTables(spark, root).enriched`` is a logical plan, not data: nothing
runs until a query or a sink acts on it, and each query gets one plan that
Catalyst optimizes whole (pruning raw columns it never reads, pushing
filters into the Parquet scan).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import clean as clean_ops
from tillflow.operators import conform
from tillflow.session import configure
from tillflow.sources.raw import RAW_ARRIVALS, RAW_CALENDAR, RAW_LINES, RAW_OPTIONS, read_raw, table_path


class OrderTables:
    """Raw, silver, clean and enriched order data of one root folder.

    By default the silver layer is typed from the landed text under ``root``.
    :meth:`from_silver` instead reads silver tables written by the silver job,
    so repeated queries skip the text parsing and a date filter prunes whole
    ``order_date`` folders.
    """

    def __init__(self, spark: SparkSession, root: str, silver_root: str | None = None):
        self.spark = configure(spark)
        self.root = root
        self.silver_root = silver_root.rstrip("/") if silver_root else None

    @classmethod
    def from_silver(cls, spark: SparkSession, silver_root: str) -> OrderTables:
        return cls(spark, silver_root, silver_root=silver_root)

    def _written(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.silver_root}/{name}")

    @cached_property
    def raw_lines(self) -> DataFrame:
        return read_raw(self.spark, self.root, RAW_LINES)

    @cached_property
    def raw_options(self) -> DataFrame:
        return read_raw(self.spark, self.root, RAW_OPTIONS)

    @cached_property
    def raw_calendar(self) -> DataFrame:
        return read_raw(self.spark, self.root, RAW_CALENDAR)

    @cached_property
    def arrivals(self) -> DataFrame:
        """Newer order lines with the time each arrived."""
        return self.spark.read.parquet(table_path(self.root, RAW_ARRIVALS))

    @cached_property
    def silver_lines(self) -> DataFrame:
        if self.silver_root:
            lines = self._written("order_items")
            return lines.withColumn("order_date", lines["order_date"].cast("date"))
        return conform.silver_order_items(self.raw_lines)

    @cached_property
    def silver_options(self) -> DataFrame:
        if self.silver_root:
            return self._written("order_item_options")
        return conform.silver_order_item_options(self.raw_options)

    @cached_property
    def silver_calendar(self) -> DataFrame:
        if self.silver_root:
            return self._written("date_dim")
        return conform.silver_date_dim(self.raw_calendar)

    @cached_property
    def clean(self) -> DataFrame:
        return clean_ops.clean_lines(self.silver_lines)

    @cached_property
    def enriched(self) -> DataFrame:
        return clean_ops.enrich_with_calendar(self.clean, self.silver_calendar)
