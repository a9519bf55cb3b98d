"""Keys that occur once are told from the others before rows are brought together."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillflow.operators.audit import key_violations
from tillflow.operators.repeats import repeat_marks, with_may_repeat
from tillflow.operators.sales_cube import sales_cube
from tillflow.plans.stages import OrderTables
from tillflow.sources.raw import RAW_LINE_SCHEMA


def test_every_repeated_key_is_marked_and_few_others(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") < 300, F.col("id") % 100).otherwise(F.col("id")).cast("string").alias("a"), F.lit("x").alias("b"))
    marked = with_may_repeat(rows, ["a", "b"], repeat_marks(rows, ["a", "b"])).where("_may_repeat")
    assert marked.where("cast(a as int) < 100").count() == 300
    assert marked.where("cast(a as int) >= 100").count() < 20


def test_versions_of_a_repeated_key_are_compared_whole(spark):
    line = dict.fromkeys(RAW_LINE_SCHEMA.fieldNames(), "v")
    sent = [("1", "1", "5"), ("1", "1 ", "5"), ("2", "1", "5"), ("2", "1", "5"), ("3", "1", "5"), ("3", "1", None), ("4", "1", "5"), (None, "1", "5"), (None, "1", "5")]
    rows = [line | {"order_id": o, "lineitem_id": i, "item_price": p} for o, i, p in sent]
    found = key_violations({"order_items": spark.createDataFrame(rows, RAW_LINE_SCHEMA)})
    expected = [("order_items", "1", "1", None, 2, False), ("order_items", "2", "1", None, 2, True), ("order_items", "3", "1", None, 2, False)]
    assert_same_rows(found.collect(), expected, "key violations")


def test_cube_reads_the_lines_only_once(spark, roots):
    clean = OrderTables(spark, roots["sf0.001"]).clean
    assert clean.inputFiles() and not sales_cube(clean).inputFiles()
