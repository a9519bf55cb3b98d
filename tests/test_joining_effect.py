"""New members and their matches against a search over all customers."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tillflow.operators.joining_effect import _around_months, joining_report, loyalty_joining_effect
from tillflow.plans.stages import OrderTables

SCHEMA = "customer_id string, order_id string, order_date date, is_reward boolean, line_revenue decimal(31,2)"


def number(day):
    return day.year * 12 + day.month - 1


def search(rows):
    rows = [r for r in rows if None not in r[:3]]
    joined, last = {}, max(r[2] for r in rows)
    for customer, _, day, reward, _ in rows:
        if reward:
            joined[customer] = min(joined.get(customer, day), day)
    spent = lambda c, low, high: sum((r[4] for r in rows if r[0] == c and low <= number(r[2]) <= high), Decimal(0))
    orders = lambda c, low, high: len({r[1] for r in rows if r[0] == c and low <= number(r[2]) <= high})
    out = []
    for member, day in joined.items():
        month = number(day)
        count = orders(member, month - 3, month - 1)
        if not count or number(last + timedelta(1)) <= month + 3:
            continue
        before = spent(member, month - 3, month - 1)
        others = [
            (abs(spent(c, month - 3, month - 1) - before), c)
            for c in {r[0] for r in rows}
            if (c not in joined or number(joined[c]) > month) and orders(c, month, month) and orders(c, month - 3, month - 1) == count
        ]
        match = min(others)[1] if others else None
        figures = (match, spent(match, month - 3, month - 1), spent(match, month + 1, month + 3)) if match else (None,) * 3
        out.append((member, day.replace(day=1), before, spent(member, month + 1, month + 3), *figures))
    return sorted(out)


def test_equals_a_search_over_all_customers(spark):
    rng, rows = random.Random(4), []
    for customer in range(120):
        joins = rng.choice([None, rng.randrange(400)])
        for order in range(rng.randrange(2, 14)):
            day = rng.randrange(400)
            for _ in range(rng.randrange(1, 3)):  # some orders run into the next day, and month
                rows.append((f"c{customer}", f"{customer}-{order}", date(2023, 1, 1) + timedelta(day + rng.randrange(2)), joins is not None and day >= joins, Decimal(rng.randrange(-2, 9))))
    rows += [(None, "x", date(2023, 5, 1), True, Decimal(1)), ("c1", None, date(2023, 5, 1), True, Decimal(1)), ("c1", "y", None, True, Decimal(1))]
    rows += [("busy", f"busy-{n}", date(2023, 4, 1) + timedelta(2 * n), n > 46, Decimal(n)) for n in range(60)]  # nobody orders as often
    expected = search(rows)
    found = loyalty_joining_effect(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert len(expected) > 20 and any(r[4] is None for r in expected) and any(r[4] for r in expected)
    assert loyalty_joining_effect(spark.createDataFrame([], SCHEMA)).collect() == []


def test_an_order_with_lines_in_several_months_counts_once(spark):
    rng, rows = random.Random(6), []
    for customer in range(240):
        for order in range(rng.randrange(1, 5)):
            for month in rng.sample(range(1, 11), rng.randrange(1, 5)):
                rows.append((f"c{customer}", f"{customer}-{order}", date(2023, month, rng.randrange(1, 29)), rng.random() < 0.1, Decimal(rng.randrange(-2, 9))))
    rows += rows[:50]
    expected = search(rows)
    assert sorted(tuple(r) for r in loyalty_joining_effect(spark.createDataFrame(rows, SCHEMA)).collect()) == expected
    assert len(expected) > 10 and any(r[4] for r in expected)


def test_orders_are_not_repeated_for_each_month_around(spark):
    plan = _around_months(spark.createDataFrame([], SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "Generate" not in plan and "Expand" not in plan


def test_planted_effect_is_recovered_between_alike_groups(spark):
    """Customers made up for the test: heavy buyers join more often, and joining adds 5 to each later order."""
    rng, rows = random.Random(8), []
    for customer in range(600):
        level = rng.randrange(10, 60)
        joins = rng.random() < level / 100
        for month in range(1, 8):
            value = level + rng.randrange(3) + (5 if joins and month > 4 else 0)
            rows.append((f"c{customer}", f"{customer}-{month}", date(2023, month, 28), joins and month >= 4, Decimal(value)))
    rows.append(("end", "end", date(2023, 7, 31), False, Decimal(1)))
    report = joining_report(loyalty_joining_effect(spark.createDataFrame(rows, SCHEMA))).first()
    assert report.members == report.matched > 100
    assert abs(report.standard_gap) < 0.1
    assert report.later_difference == pytest.approx(15, abs=1)


def test_lines_are_read_only_once(spark, roots):
    clean = OrderTables(spark, roots["sf0.001"]).clean
    assert clean.inputFiles() and not loyalty_joining_effect(clean).inputFiles()
