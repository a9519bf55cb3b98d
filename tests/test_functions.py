"""Parsing and money expressions on small hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tillflow.functions import (
    clean_text,
    divide_to_cents,
    flag_true,
    iso_date,
    iso_timestamp,
    lenient_number,
    plain_decimal,
    plain_int,
    text_boolean,
    utc_date,
)


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_clean_text_trims_either_end_of_any_text(spark):
    ends = ["", " ", "\t", "\v", "\x01", "!", "é", "\u00a0", "\U0001f355"]
    values = [a + middle + b for a in ends for b in ends for middle in ("", "x y")]
    assert _one_column(spark, values, clean_text) == [v.strip(" \t\n\r\f\v") or None for v in values]


def test_utc_date_of_times_around_midnight(spark):
    days = {"1969-12-31T23:59:59.9Z": "1969-12-31", "1970-01-01T00:00:00Z": "1970-01-01", "2024-03-01T00:30:00+01:00": "2024-02-29", "0001-01-01T00:00:00Z": "0001-01-01"}
    got = _one_column(spark, list(days), lambda c: utc_date(iso_timestamp(c)).cast("string"))
    assert got == list(days.values())


def test_clean_text_trims_and_blanks(spark):
    got = _one_column(spark, ["  a b ", "", "   ", None, "\tx\n", "Ab"], clean_text)
    assert got == ["a b", None, None, None, "x", "Ab"]


def test_plain_decimal_accepts_only_plain_numbers(spark):
    values = ["12.50", "12.5", "12", " 7.25 ", "-0.50", "$12.50", "abc", "N/A", "-", "", None, "1e3", "123456789.00"]
    got = _one_column(spark, values, plain_decimal)
    expected = [
        Decimal("12.50"), Decimal("12.50"), Decimal("12.00"), Decimal("7.25"), Decimal("-0.50"),
        None, None, None, None, None, None, None, None,
    ]
    assert got == expected


def test_plain_int_rejects_decimal_and_words(spark):
    values = ["3", " 40 ", "-1", "0", "2.0", "two", "x", "", None, "99999999999"]
    assert _one_column(spark, values, plain_int) == [3, 40, -1, 0, None, None, None, None, None, None]


def test_lenient_number_reads_what_a_number_parser_reads(spark):
    values = ["2.0", " 7 ", "abc", "", None, "NaN", "1e3"]
    assert _one_column(spark, values, lenient_number) == [2.0, 7.0, None, None, None, None, 1000.0]
    assert _one_column(spark, ["5f", "12.5d", "0x1p3", "-.5"], lenient_number) == [None, None, None, -0.5]


def test_text_boolean_and_flag(spark):
    values = ["true", "False", " TRUE ", "1", "0", "yes", None, ""]
    assert _one_column(spark, values, text_boolean) == [True, False, True, None, None, None, None, None]
    assert _one_column(spark, values, flag_true) == [True, False, True, False, False, False, False, False]


def test_iso_timestamp_forms(spark):
    values = [
        "2023-01-01 02:46:08",
        "2023-01-03T18:28:22Z",
        "2023-01-12 20:25:13.039",
        "2023-01-10T00:48:03-07:00",
        "2023-07-03T23:30:00-05:00",
        "01/12/2024 13:59",
        "not-a-time",
        "0000-00-00 00:00:00",
        "2023-02-30 10:00:00",
        "2023-01-01",
        "",
        None,
    ]
    got = _one_column(spark, values, iso_timestamp)
    assert got[:5] == [
        dt.datetime(2023, 1, 1, 2, 46, 8),
        dt.datetime(2023, 1, 3, 18, 28, 22),
        dt.datetime(2023, 1, 12, 20, 25, 13, 39000),
        dt.datetime(2023, 1, 10, 7, 48, 3),
        dt.datetime(2023, 7, 4, 4, 30),
    ]
    assert got[5:] == [None] * 7


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([("2023-07-03T23:30:00-05:00",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = df.select(utc_date(iso_timestamp("s"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.date(2023, 7, 4)


def test_iso_date_is_strict(spark):
    values = ["2023-01-02", "05-03-2023", " 2024-02-29 ", "2023-02-30", None]
    assert _one_column(spark, values, iso_date) == [dt.date(2023, 1, 2), None, dt.date(2024, 2, 29), None, None]


def test_divide_to_cents_matches_exact_half_up(spark):
    rng = random.Random(7)
    cases = [(Decimal("20.01"), 2), (Decimal("-20.01"), 2), (Decimal("0.00"), 0), (Decimal("10.00"), 3)]
    cases += [(Decimal(rng.randint(-10**9, 10**9)) / 100, rng.randint(1, 10**6)) for _ in range(300)]
    df = spark.createDataFrame(cases, "amount decimal(31,2), n bigint")
    got = [r[0] for r in df.select(divide_to_cents(F.col("amount"), F.col("n"))).collect()]
    for (amount, n), value in zip(cases, got):
        if n == 0:
            assert value is None
            continue
        exact = (abs(amount) / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert value == (exact if amount >= 0 else -exact), (amount, n)
