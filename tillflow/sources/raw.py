"""The three landed tables: order lines, line options and the calendar.

Each lives as Parquet under a root folder as ``<root>/<name>.parquet`` (a
file or a folder of part files).  Every order-table column is text exactly as
exported from the till; nothing here types or cleans it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

RAW_LINES = "raw_order_items"
RAW_OPTIONS = "raw_order_item_options"
RAW_CALENDAR = "raw_date_dim"
RAW_ARRIVALS = "raw_order_item_arrivals"
RAW_TABLES = (RAW_LINES, RAW_OPTIONS, RAW_CALENDAR)

# Column names of the landed order lines, in export order.
LINE_COLUMNS = (
    "app_name",
    "restaurant_id",
    "creation_time_utc",
    "order_id",
    "user_id",
    "printed_card_number",
    "is_loyalty",
    "currency",
    "lineitem_id",
    "item_category",
    "item_name",
    "item_price",
    "item_quantity",
)

# Column names of the landed line options, in export order.
OPTION_COLUMNS = (
    "order_id",
    "lineitem_id",
    "option_group_name",
    "option_name",
    "option_price",
    "option_quantity",
)

RAW_LINE_SCHEMA = StructType([StructField(c, StringType()) for c in LINE_COLUMNS])
RAW_OPTION_SCHEMA = StructType([StructField(c, StringType()) for c in OPTION_COLUMNS])
RAW_CALENDAR_SCHEMA = StructType(
    [
        StructField("date_str", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("week_of_year", IntegerType()),
        StructField("weekday_name", StringType()),
        StructField("is_weekend", StringType()),
        StructField("is_holiday", StringType()),
        StructField("holiday_name", StringType()),
    ]
)

RAW_SCHEMAS = {
    RAW_LINES: RAW_LINE_SCHEMA,
    RAW_OPTIONS: RAW_OPTION_SCHEMA,
    RAW_CALENDAR: RAW_CALENDAR_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table, read with its declared schema so column pruning and
    filter pushdown reach the Parquet scan."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))
