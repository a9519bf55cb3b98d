"""Bronze to silver: give landed text its names and types, dropping nothing.

Each function is one ``select`` over the raw table, so Catalyst prunes the
Parquet scan to the columns a later step actually uses and the whole
conform step runs as one code-generated projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import (
    clean_text,
    flag_true,
    iso_date,
    iso_timestamp,
    plain_decimal,
    plain_int,
    text_boolean,
    utc_date,
)

# Silver order-line columns, in order.
SILVER_LINE_COLUMNS = (
    "brand",
    "location_id",
    "order_ts_raw",
    "order_id",
    "customer_id",
    "loyalty_id",
    "is_reward",
    "currency",
    "line_id",
    "menu_item_id",
    "category",
    "item_name",
    "price",
    "qty",
    "order_ts",
    "order_date",
)


def silver_order_items(
    raw: DataFrame, product_key: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Typed silver order lines, one per raw line, repeats kept.

    Columns are mapped by meaning: the store is ``location_id`` and the
    customer is ``customer_id``.  ``menu_item_id`` is the line id, because the
    export carries no product key; pass ``product_key`` to name a raw column
    that does hold one.  ``keep`` names raw columns to carry through as they
    are (a stream's arrival position, for instance).
    """
    order_ts = iso_timestamp("creation_time_utc")
    menu_item = clean_text(product_key) if product_key else clean_text("lineitem_id")
    return raw.select(
        clean_text("app_name").alias("brand"),
        clean_text("restaurant_id").alias("location_id"),
        clean_text("creation_time_utc").alias("order_ts_raw"),
        clean_text("order_id").alias("order_id"),
        clean_text("user_id").alias("customer_id"),
        clean_text("printed_card_number").alias("loyalty_id"),
        text_boolean("is_loyalty").alias("is_reward"),
        clean_text("currency").alias("currency"),
        clean_text("lineitem_id").alias("line_id"),
        menu_item.alias("menu_item_id"),
        clean_text("item_category").alias("category"),
        clean_text("item_name").alias("item_name"),
        plain_decimal("item_price").alias("price"),
        plain_int("item_quantity").alias("qty"),
        order_ts.alias("order_ts"),
        utc_date(order_ts).alias("order_date"),
        *keep,
    )


def silver_order_item_options(raw: DataFrame) -> DataFrame:
    """Typed silver line options, one per raw option, repeats and orphans kept.
    Negative prices are discounts and stay negative."""
    return raw.select(
        clean_text("order_id").alias("order_id"),
        clean_text("lineitem_id").alias("line_id"),
        clean_text("option_group_name").alias("option_group"),
        clean_text("option_name").alias("option_name"),
        plain_decimal("option_price").alias("option_price"),
        plain_int("option_quantity").alias("option_qty"),
    )


def silver_date_dim(raw: DataFrame) -> DataFrame:
    """Typed silver calendar, one per raw row; repeated and misformatted days
    stay, the latter with a NULL ``cal_date``."""
    return raw.select(
        clean_text("date_str").alias("date_str"),
        iso_date("date_str").alias("cal_date"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("week_of_year").cast("int").alias("week_of_year"),
        clean_text("weekday_name").alias("weekday_name"),
        flag_true("is_weekend").alias("is_weekend"),
        flag_true("is_holiday").alias("is_holiday"),
        clean_text("holiday_name").alias("holiday_name"),
    )
