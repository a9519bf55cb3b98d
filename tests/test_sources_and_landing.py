"""Landing-file readers, column-name normalisation and lenient numeric typing,
on small files written by the test (all values made up)."""

from __future__ import annotations

import pytest

from tillflow.operators.landing import normalize_columns, normalize_name, type_by_name
from tillflow.operators.summaries import kpi_row


def test_normalize_names():
    assert normalize_name("  Item Price ($) ") == "item_price_"
    assert normalize_name("Order-ID") == "orderid"


def test_normalize_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Order ID` int, `order_id` int")
    with pytest.raises(ValueError, match="order_id"):
        normalize_columns(df)


def test_type_by_name_parses_numbers_leniently(spark):
    df = spark.createDataFrame(
        [("2.0", "12.50", "x"), ("two", "$3", "y"), (" 4 ", "abc", "z"), ("2.5", "", "w")],
        "item_quantity string, item_price string, item_name string",
    )
    rows = [tuple(r) for r in type_by_name(df).collect()]
    assert rows == [(2, 12.5, "x"), (None, None, "y"), (4, None, "z"), (2, None, "w")]


def test_kpi_row_skips_missing_columns_and_formats(spark):
    df = spark.createDataFrame([(1234.5, 1), (1000.0, None)], "sales double, orders int")
    spec = [("total", "sales", "sum"), ("n", "orders", "count"), ("gone", "absent", "sum")]
    assert kpi_row(df, spec).columns == ["total", "n"]
    assert tuple(kpi_row(df, spec, formatted=True).first()) == ("2,234", "1")
