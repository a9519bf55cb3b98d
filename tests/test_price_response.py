"""Price response against a direct least-squares fit with a column for each effect."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tillflow.operators.price_response import price_response

SCHEMA = "category string, location_id string, item_name string, order_date date, unit_price decimal(10,2), quantity int, line_revenue decimal(31,2)"


def direct(rows):
    """Coefficient, standard error and number of observations of one category."""
    weekly = {}
    for _, store, item, day, _, quantity, revenue in rows:
        key = (store, item.lower()), day - timedelta(day.weekday())
        units, money = weekly.get(key, (0, Decimal(0)))
        weekly[key] = units + quantity, money + revenue
    price = np.array([math.log(money / units) for units, money in weekly.values()])
    sold = np.array([math.log(units) for units, _ in weekly.values()])
    effects = [[key[k] == one for key in weekly] for k in (0, 1) for one in sorted({key[k] for key in weekly})]
    x = np.column_stack([price, np.array(effects, float).T])
    weights, _, rank, _ = np.linalg.lstsq(x, sold, rcond=1e-10)
    rest = x[:, 1:]
    left = price - rest @ np.linalg.lstsq(rest, price, rcond=1e-10)[0]
    residual = sold - x @ weights
    return len(weekly), weights[0], math.sqrt(residual @ residual / (len(weekly) - rank) / (left @ left))


def sales(category, seed, gap=False):
    """Lines made up for the test: items of three stores, whose prices move at different times."""
    rng, rows = random.Random(seed), []
    for store in "abc":
        for item in ("Tea", "cake", "Pie"):
            base, change = rng.randrange(300, 900), rng.randrange(5, 25)
            for week in range(30):
                if gap and week in (14, 15) or rng.random() < 0.2:
                    continue
                price = Decimal(base + (60 if week >= change else 0)) / 100
                for _ in range(2):
                    quantity = max(1, round(40 / float(price) * rng.uniform(0.5, 2)))
                    name = item.upper() if rng.random() < 0.5 else item
                    rows.append((category, store, name, date(2023, 1, 2) + timedelta(7 * week + rng.randrange(7)), price, quantity, price * quantity))
    return rows


def test_equals_a_direct_fit(spark):
    a, b = sales("Drinks", 1), sales("food", 2, gap=True)
    # Two stores that share no week with the others.
    b += [("FOOD", s, "Bun", date(2025, 1, 6) + timedelta(7 * w), p, q, p * q) for s, w, p, q in [("x", 0, Decimal(2), 5), ("x", 1, Decimal(3), 4), ("y", 0, Decimal(2), 7), ("y", 1, Decimal(2), 9)]]
    found = {r.category: r for r in price_response(spark.createDataFrame(a + b, SCHEMA)).collect()}
    assert found.keys() == {"drinks", "food"}
    for name, rows in (("drinks", a), ("food", b)):
        observations, elasticity, error = direct(rows)
        assert found[name].observations == observations
        assert (found[name].elasticity, found[name].std_error) == pytest.approx((elasticity, error), rel=1e-8)
    dearer = [(*r[:4], r[4] * 7, r[5], r[6] * 7) for r in a]
    again = price_response(spark.createDataFrame(dearer, SCHEMA)).first()
    assert (again.elasticity, again.std_error) == pytest.approx((found["drinks"].elasticity, found["drinks"].std_error), rel=1e-8)


def test_prices_that_tell_nothing(spark):
    day = lambda week: date(2024, 1, 1) + timedelta(7 * week)
    line = lambda category, store, week, price, quantity: (category, store, "tea", day(week), Decimal(price), quantity, Decimal(price) * quantity)
    rows = [line("still", s, w, "4.35", 1 + (w * 7 + ord(s)) % 5) for s in "ab" for w in range(9)]
    rows += [line("together", s, w, "3.10" if w < 4 else "3.60", 1 + (w * 7 + ord(s)) % 5) for s in "ab" for w in range(9)]
    rows += [line("exact", "a", 0, "2.00", 3), line("exact", "a", 1, "3.00", 2), line("exact", "b", 0, "2.00", 3), line("exact", "b", 1, "2.00", 4)]
    rows += [line("free", "a", 0, "0.00", 3), line("back", "a", 0, "2.00", -3), line("lost", None, 0, "2.00", 3)]
    found = {r.category: tuple(r)[1:] for r in price_response(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == {"still", "together", "exact"}
    assert found["still"] == found["together"] == (18, None, None)
    assert found["exact"][0] == 4 and found["exact"][1] == pytest.approx(math.log(2 / 4) / math.log(1.5)) and found["exact"][2] is None
    assert price_response(spark.createDataFrame([], SCHEMA)).collect() == []
