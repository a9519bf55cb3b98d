"""Late arrivals, set-aside lines, silent days and baskets, with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

from tillflow.operators import baskets, clean, conform, feeds
from tillflow.sources.raw import RAW_LINE_SCHEMA


def _line(store="R1", time="2024-01-01 10:00:00", order="O1", line="L1", name="Tea", price="2.00", qty="1", category="Drinks"):
    return ("North", store, time, order, "U1", None, "true", "USD", line, category, name, price, qty)


def _raw(spark, *lines):
    return spark.createDataFrame(list(lines), RAW_LINE_SCHEMA)


def test_reasons_tell_missing_from_unreadable(spark):
    raw = _raw(
        spark,
        _line(),
        _line(line="L2", price="$2", qty=" "),
        _line(line=None, name="", category="\t"),
        _line(line="L2", price="$2", qty=" "),
    )
    rows = [(r["line_id"], r["raw_price"], r["raw_quantity"], r["reasons"]) for r in feeds.incomplete_lines(raw).collect()]
    assert sorted(rows, key=str) == [
        ("L2", "$2", " ", "price:unreadable,qty:missing"),
        ("L2", "$2", " ", "price:unreadable,qty:missing"),
        (None, "2.00", "1", "line_id:missing,item_name:missing,category:missing"),
    ]


def test_only_lines_over_a_day_old_are_late(spark):
    came = [
        (1, datetime(2024, 1, 2, 10), _line()),  # exactly a day: in time
        (2, datetime(2024, 1, 2, 11), _line()),  # late, sent before
        (3, datetime(2024, 1, 2, 12), _line(line="L2")),  # late, new
        (4, datetime(2024, 1, 2, 12), _line(line=None)),  # late, without a key
        (5, datetime(2024, 1, 2, 13), _line(line=None)),
        (6, datetime(2024, 1, 2, 13), _line(line="L3", time="soon")),
        (7, datetime(2024, 1, 3, 13), _line(store=None, line="L2")),  # late, sent before by a store
    ]
    names = ", ".join(f"{f.name} string" for f in RAW_LINE_SCHEMA)
    arrivals = spark.createDataFrame([(i, at, *line) for i, at, line in came], f"arrival_id long, arrived_at timestamp_ntz, {names}")
    assert sorted(map(tuple, feeds.late_arrivals(arrivals).collect()), key=str) == [
        ("R1", date(2024, 1, 2), 6, 1, 4, 1, date(2024, 1, 1)),
        (None, date(2024, 1, 3), 1, 0, 1, 1, date(2024, 1, 1)),
    ]


def test_silent_days_end_with_the_latest_day_of_all_stores(spark):
    days = [("R1", "2024-01-01"), ("R1", "2024-01-02"), ("R1", "2024-01-05"), ("R2", "2024-01-03"), ("R3", "2024-01-07"), (None, "2024-01-09")]
    silver = conform.silver_order_items(_raw(spark, *[_line(store=s, time=f"{d} 10:00:00") for s, d in days]))
    assert sorted(map(tuple, feeds.silent_days(silver).collect())) == [
        ("R1", date(2024, 1, 3), date(2024, 1, 4), 2, False),
        ("R1", date(2024, 1, 6), date(2024, 1, 7), 2, True),
        ("R2", date(2024, 1, 4), date(2024, 1, 7), 4, True),
    ]


def test_pairs_count_orders_not_lines(spark):
    sold = [("O1", "Tea"), ("O1", "Pie"), ("O1", "Tea"), ("O2", "Tea"), ("O3", "Pie"), ("O3", "tea"), ("O4", "Cake"), (None, "Cake"), (None, "Pie")]
    lines = [_line(order=o, name=n) for o, n in sold] + [_line(order="O2", name="Pie", qty="0")]
    pairs = baskets.items_bought_together(clean.clean_lines(conform.silver_order_items(_raw(spark, *lines))))
    assert sorted(map(tuple, pairs.collect())) == [("Pie", "Tea", 1, 2, 2, 1.0), ("Pie", "tea", 1, 2, 1, 2.0)]
