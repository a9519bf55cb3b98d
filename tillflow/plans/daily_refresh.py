"""Daily runs over newly arrived order lines.

A store folder holds two tables by order date: the typed lines, one for each order and line id,
and the sales totals.  A run merges the lines that arrived on some days and writes anew only
the order dates it touches, also those that a corrected line leaves.

Every stored line keeps its place in the order of arrival, and a merge lets the last arrival
of a key stay.  So it doesn't matter how days are split into runs, in which order the runs
come, or whether one is repeated.  A run that stops midway has changed nothing: its folders
are recorded at the end, in one commit.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tillflow.functions import money_sum
from tillflow.operators.clean import clean_lines
from tillflow.operators.conform import silver_order_items
from tillflow.session import configure, stage
from tillflow.sources.catalog import publish, published
from tillflow.sources.raw import LINE_COLUMNS
from tillflow.sources.sinks import overwrite_partitioned

ARRIVAL = ("arrived_at", "arrival_id")
SALES_SCHEMA = "brand string, lines bigint, quantity bigint, revenue decimal(31,2), run string, order_date date"
_NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def last_arrivals(lines: DataFrame) -> DataFrame:
    """The row that arrived last of each (order_id, line_id), whole; rows with a NULL in the key all stay.

    ``arrival_id`` is unique, so a row that is there twice stays once.
    """
    no_key = F.when(F.col("order_id").isNull() | F.col("line_id").isNull(), F.col("arrival_id"))
    latest = F.max_by(F.struct(*lines.columns), F.struct(*ARRIVAL)).alias("row")
    return lines.groupBy(F.col("order_id").alias("_order"), F.col("line_id").alias("_line"), no_key.alias("_arrival")).agg(latest).select("row.*")


def daily_sales(lines: DataFrame) -> DataFrame:
    """Lines, quantity and revenue of clean lines by order date and brand, NULL a group in each."""
    return clean_lines(lines).groupBy("order_date", "brand").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), money_sum("line_revenue").alias("revenue")
    )


def _line_schema(spark: SparkSession) -> StructType:
    """Stored lines: silver columns and arrival, then the folders they lie in."""
    landed = ", ".join(f"{c} string" for c in LINE_COLUMNS)
    empty = spark.createDataFrame([], f"{landed}, arrived_at timestamp_ntz, arrival_id bigint")
    typed = silver_order_items(empty, keep=ARRIVAL).schema
    return StructType([f for f in typed if f.name != "order_date"] + [StructField("run", StringType()), StructField("order_date", DateType())])


def _stored(spark: SparkSession, store: str, table: str, paths: list[str], schema: StructType | str) -> DataFrame:
    """The named date folders of a table; only they are read."""
    if not paths:
        return spark.createDataFrame([], schema).drop("run")
    return spark.read.schema(schema).option("basePath", f"{store}/{table}").parquet(*paths).drop("run")


def _paths(names: dict[str, str], table: str, dates: set[str] | None = None) -> list[str]:
    return [path for name, path in names.items() if name.startswith(f"{table}/") and (dates is None or name.split("/")[1] in dates)]


def _dates(lines: DataFrame) -> set[str]:
    """Folder names of the order dates in ``lines``; as many as the calendar has days."""
    return {_NO_DATE if d is None else d.isoformat() for (d,) in lines.select("order_date").distinct().collect()}


def _folders(written: DataFrame) -> set[str]:
    """The order dates that a written table has rows for, from the names of its files."""
    return {file.split("/order_date=")[1].split("/")[0] for file in written.inputFiles()}


def merge_arrivals(spark: SparkSession, arrivals: DataFrame, store: str, first: date, last: date) -> DataFrame:
    """Merge the lines that arrived from ``first`` to ``last`` (UTC days, both included), and return the sales table.

    ``arrivals`` are landed lines with ``arrived_at`` and ``arrival_id``.
    """
    configure(spark)
    schema = _line_schema(spark)
    arrived = F.to_date("arrived_at").between(F.lit(first), F.lit(last))
    new = stage(last_arrivals(silver_order_items(arrivals.where(arrived), keep=ARRIVAL)), "arrived_lines")
    if new.isEmpty():
        return read_sales(spark, store)
    keyed = new.where("order_id IS NOT NULL AND line_id IS NOT NULL").select("order_id", "line_id")
    low, high = keyed.agg(F.min("order_id"), F.max("order_id")).first()
    while True:
        version, names = published(spark, f"{store}/commits")
        # Where order ids grow with time, these bounds leave out the files of older orders.
        stored = _stored(spark, store, "lines", _paths(names, "lines"), schema).where(F.col("order_id").between(F.lit(low), F.lit(high)))
        dates = _dates(new) | _dates(stored.select("order_id", "line_id", "order_date").join(keyed, ["order_id", "line_id"], "left_semi"))
        touched = _stored(spark, store, "lines", _paths(names, "lines", dates), schema)
        run = f"run={uuid.uuid4().hex}"
        overwrite_partitioned(last_arrivals(touched.unionByName(new)), f"{store}/lines/{run}", ["order_date"])
        filled = _folders(spark.read.schema(schema).parquet(f"{store}/lines/{run}"))
        lines = _stored(spark, store, "lines", [f"{store}/lines/{run}/order_date={d}" for d in filled], schema)
        overwrite_partitioned(daily_sales(lines), f"{store}/sales/{run}", ["order_date"])
        sold = _folders(spark.read.schema(SALES_SCHEMA).parquet(f"{store}/sales/{run}"))
        paths = {f"{table}/{d}": f"{store}/{table}/{run}/order_date={d}" if d in there else None for table, there in (("lines", filled), ("sales", sold)) for d in dates}
        if publish(spark, f"{store}/commits", version, paths):
            return read_sales(spark, store)


def read_lines(spark: SparkSession, store: str) -> DataFrame:
    """The stored lines, one for each order and line id, with their arrival."""
    return _stored(spark, store, "lines", _paths(published(spark, f"{store}/commits")[1], "lines"), _line_schema(spark))


def read_sales(spark: SparkSession, store: str) -> DataFrame:
    """Sales by order date and brand after the last run."""
    sales = _stored(spark, store, "sales", _paths(published(spark, f"{store}/commits")[1], "sales"), SALES_SCHEMA)
    return sales.select("order_date", "brand", "lines", "quantity", "revenue")
