"""Unusual store days against direct counting and exact binomial sums."""

import random
from datetime import date, timedelta
from fractions import Fraction
from math import comb

import numpy as np
import pytest

from tillflow.operators.store_days import smaller_tail, store_day_anomalies

SCHEMA = "location_id string, order_id string, order_date date, line_id int"


def exact_tail(count, trials, chance):
    terms = [comb(trials, k) * chance**k * (1 - chance) ** (trials - k) for k in range(trials + 1)]
    return float(min(sum(terms[: count + 1]), sum(terms[count:])))


def test_tails_equal_exact_sums():
    cases = [(k, n, Fraction(a, a + b)) for n in (0, 1, 7, 90) for k in {0, 1, n // 2, n} if k <= n for a, b in ((1, 8), (3, 3), (500, 1))]
    k, n, p = (np.array([float(c[i]) for c in cases]) for i in range(3))
    assert smaller_tail(k, n, p) == pytest.approx([exact_tail(*c) for c in cases], rel=1e-10)


def test_planted_outage_and_rush_are_found_and_holidays_are_not(spark):
    rng, first = random.Random(5), date(2024, 1, 1)
    opened, taken = {"a": 0, "b": 0, "c": 0, "late": 30}, {}
    for store, start in opened.items():
        for day in range(start, 120):
            level = 3 if day == 100 else 30  # a holiday of all stores
            taken[store, day] = rng.randrange(level - 2, level + 3)
    taken["a", 90], taken["b", 95] = 0, 90
    rows = [(s, f"{s}-{d}-{i}", first + timedelta(d), line) for (s, d), n in taken.items() for i in range(n) for line in (1, 2)]
    rows += [(None, "x", first, 1), ("a", None, first, 1), ("a", "x", None, 1)]
    found = {(r.location_id, (r.order_date - first).days): r for r in store_day_anomalies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == {(s, d) for s, start in opened.items() for d in range(start + 56, 120)}
    for (store, day), row in found.items():
        before = range(day - 56, day, 7)
        own = sum(taken[store, d] for d in before)
        today = sum(taken.get((s, day), 0) for s in opened if s != store)
        others = sum(taken.get((s, d), 0) for s in opened if s != store for d in before)
        chance = exact_tail(taken[store, day], own + taken[store, day], Fraction(today, today + others))
        assert (row.orders, row.expected, row.chance) == (taken[store, day], pytest.approx(own * today / others), pytest.approx(chance, rel=1e-9))
    assert {k for k, r in found.items() if r.unusual} == {("a", 90), ("b", 95)}


def test_single_store_and_empty_table(spark):
    rows = [("a", str(d), date(2024, 1, 1) + timedelta(d), 1) for d in range(58)]
    found = store_day_anomalies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r)[2:] for r in found] == [(1, None, None, False)] * 2
    assert store_day_anomalies(spark.createDataFrame([], SCHEMA)).collect() == []
