"""Mended order lines, worked out by hand.  The lines are made up for the test."""

from decimal import Decimal

from tillflow.operators.clean import clean_lines
from tillflow.operators.conform import silver_order_items
from tillflow.plans import jobs
from tillflow.sources.raw import RAW_LINE_SCHEMA, RAW_LINES


def line(key, time, price, qty="1", name="Tea", category="Drinks", brand="North"):
    return (brand, "R1", time, "O1", None, None, "true", "USD", key, category, name, price, qty)


COMPLETE = [
    line("c1", "2024-01-01 10:00:00", "2.00"),
    line("c2", "2024-01-01 12:00:00", "3.00"),
    line("c3", "2024-01-01 12:00:00", "3.50"),
    line("c4", "2024-01-05 09:00:00", "4.00", category="Hot"),
    line("c5", "2024-01-05 10:00:00", "0.00", category="Hot"),
    line("c6", "2024-01-05 10:00:00", "9.00", category="Hot", brand="South"),
    line("c7", None, "8.00", category="Drinks"),
    line("c8", "2024-01-01 10:00:00", "5.00", name="Pie", category="b"),
    line("c9", "2024-01-01 10:00:00", "5.00", name="Pie", category="B"),
]
BROKEN = {
    line("day before", "2023-12-31 23:00:00", "?"): (None, 1, "Drinks"),
    line("same day", "2024-01-01 11:00:00", " "): ("2.00", 1, "Drinks"),
    line("same time", "2024-01-01 12:00:00", None): ("3.50", 1, "Drinks"),
    line("days later", "2024-01-04 08:00:00", "n/a", "2.0"): ("3.50", 2, "Drinks"),
    line("before opening", "2024-01-05 08:00:00", "n/a", "-2.00"): ("3.50", -2, "Drinks"),
    line("zero tells nothing", "2024-01-05 11:00:00", "n/a"): ("4.00", 1, "Drinks"),
    line("dollars", "2024-01-05 11:00:00", " $ 12.5 "): ("12.50", 1, "Drinks"),
    line("two dollars", None, "$$1"): (None, 1, "Drinks"),
    line("half", None, "1.00", "2.5"): ("1.00", None, "Drinks"),
    line("tie", None, "-1.00", name="Pie", category=" "): ("-1.00", 1, "B"),
    line("no brand", "2024-01-05 11:00:00", "", brand=None): (None, 1, "Drinks"),
    line("no name", "2024-01-05 11:00:00", "1", name="", category=None): ("1.00", 1, None),
    line(None, "2024-01-05 11:00:00", "1"): ("1.00", 1, "Drinks"),
}


def test_gaps_are_filled_and_gold_takes_the_lines(spark, tmp_path):
    root, out = str(tmp_path / "landed"), str(tmp_path / "out")
    rows = [*COMPLETE, *BROKEN, *BROKEN]
    spark.createDataFrame(rows, RAW_LINE_SCHEMA).write.parquet(f"{root}/{RAW_LINES}.parquet")
    mended = jobs.repair_lines(spark, root, out).collect()
    money = lambda text: text and Decimal(text)
    expected = [(k[8], money(price), qty, category) for k, (price, qty, category) in BROKEN.items()] * 2
    assert sorted(((r.line_id, r.price, r.qty, r.category) for r in mended), key=str) == sorted(expected, key=str)

    whole = {k[8] for k, v in BROKEN.items() if None not in v and k[8] and k[10]}
    assert {r.line_id for r in mended if r.repaired} == whole
    silver = silver_order_items(spark.createDataFrame(rows, RAW_LINE_SCHEMA))
    taken = clean_lines(silver.unionByName(spark.read.parquet(f"{out}/order_items")))
    assert taken.count() == len(COMPLETE) + 2 * len(whole)
    left = spark.read.parquet(f"{out}/quarantine")
    assert {r.line_id: r.raw_quantity for r in left.collect()}["half"] == "2.5" and left.count() == 2 * (len(BROKEN) - len(whole))


def test_empty_table(spark, tmp_path):
    root = str(tmp_path / "landed")
    spark.createDataFrame([], RAW_LINE_SCHEMA).write.parquet(f"{root}/{RAW_LINES}.parquet")
    assert jobs.repair_lines(spark, root, str(tmp_path / "out")).collect() == []
