"""The cube against a count of all subtotals in plain Python."""

import random
from datetime import date
from decimal import Decimal
from itertools import combinations

from tillflow.operators.sales_cube import LEVELS, sales_cube

SCHEMA = "order_date date, brand string, location_id string, order_id string, customer_id string, quantity long, line_revenue decimal(31,2)"


def subtotals(rows):
    out = []
    dated = [((r[0].replace(day=1), r[1], r[2]), r[3:]) for r in rows if r[0]]
    for level in (c for n in range(4) for c in combinations(range(3), n)):
        groups = {}
        for key, line in dated:
            groups.setdefault(tuple(key[i] if i in level else None for i in range(3)), []).append(line)
        for key, lines in groups.items():
            ids = [len({x[i] for x in lines} - {None}) for i in (0, 1)]
            out.append((",".join(LEVELS[i] for i in level) or "total", *key, *ids, sum(x[2] for x in lines), sum(x[3] for x in lines)))
    return sorted(out, key=repr)


def test_equals_a_count_of_all_subtotals(spark):
    """Orders and customers stand in several months, brands and stores; any value may be missing, and rows come twice."""
    rng = random.Random(3)
    some = lambda name, n: rng.choice([None, *[f"{name}{i}" for i in range(n)]])
    rows = [
        (rng.choice([None, date(2024, rng.randrange(1, 5), rng.randrange(1, 28))]), some("b", 3), some("s", 4), some("o", 60), some("c", 15), rng.randrange(-1, 4), Decimal(rng.randrange(-5, 90)))
        for _ in range(400)
    ]
    rows += rows[:40] + [(date(2024, 7, 1), None, None, None, None, 1, Decimal(2))]
    found = sales_cube(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted((tuple(r) for r in found), key=repr) == subtotals(rows)
    assert sales_cube(spark.createDataFrame([], SCHEMA)).collect() == []


def test_only_sums_are_repeated_for_each_level(spark):
    """Rows of single orders or customers would take eight times the memory."""
    rows = [(date(2024, 1, 1), "b", "s", "o", "c", 1, Decimal(2))]
    plan = sales_cube(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    repeated = [line for line in plan.splitlines() if "Expand " in line]
    assert len(repeated) == 1 and "order_id" not in repeated[0] and "customer_id" not in repeated[0]
