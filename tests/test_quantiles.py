"""Distributed exact quantiles and ranks against brute force in Python, with
ties, a heavy group, a NULL group, infinities and forced bucketing."""

from __future__ import annotations

import math
import random

import pytest

from tillflow.operators.quantiles import discrete_percentiles, exact_percentiles, positions, rank_spans
from tillflow.operators.sales import descending_rank
from tillflow.operators.summaries import box_stats, histogram


def _values(seed=3, n=3000):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 else rng.choice(["a", "b", None])
        value = float(rng.choice([rng.randint(0, 40), rng.randint(0, 40), round(rng.uniform(-5, 500), 2)]))
        rows.append((group, value))
    rows += [("a", None), ("b", float("inf")), ("b", float("-inf")), ("solo", 7.0)]
    return rows


def _linear(sorted_values, p):
    n = len(sorted_values)
    pos = p * (n - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    frac = pos - lo
    a, b = sorted_values[lo], sorted_values[hi]
    if frac == 0 or a == b:
        return a
    if math.isinf(a) or math.isinf(b):
        return (1 - frac) * a + frac * b
    return a + (b - a) * frac


def _disc(sorted_values, p):
    n = len(sorted_values)
    return sorted_values[max(math.ceil(round(p * n, 9)) - 1, 0)]


@pytest.mark.parametrize("buckets", [1, 7, 256])
def test_exact_percentiles_match_brute_force(spark, buckets):
    rows = _values()
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {(r["g"], r["p"]): r["v"] for r in exact_percentiles(df, "v", probs, ["g"], buckets).collect()}
    groups = {g for g, _ in rows}
    for g in groups:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        for p in probs:
            want = _linear(vals, p)
            have = got[(g, p)]
            assert (math.isnan(want) and math.isnan(have)) or have == pytest.approx(want, rel=1e-12, abs=1e-12), (g, p)


@pytest.mark.parametrize("buckets", [1, 5, 256])
def test_discrete_percentiles_match_brute_force(spark, buckets):
    rows = [(g, v) for g, v in _values(11) if v is not None and not math.isinf(v)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.2, 0.4, 0.6, 0.8]
    got = {r["p"]: r["v"] for r in discrete_percentiles(df, "v", probs, (), buckets).collect()}
    vals = sorted(v for _, v in rows)
    assert got == {p: _disc(vals, p) for p in probs}


def test_rank_spans_cover_every_position_once(spark):
    rows = _values(5)
    df = spark.createDataFrame(rows, "g string, v double")
    spans = rank_spans(df, "v", ["g"], buckets=9).collect()
    by_group = {}
    for r in spans:
        by_group.setdefault(r["g"], []).append((r["start"], r["count"], r["n"]))
    for g, items in by_group.items():
        items.sort()
        n = items[0][2]
        assert items[0][0] == 0 and sum(c for _, c, _ in items) == n
        for (s1, c1, _), (s2, _, _) in zip(items, items[1:]):
            assert s1 + c1 == s2


def test_positions_number_text_keys_in_order(spark):
    rng = random.Random(2)
    ids = sorted({str(rng.randint(1, 10**7)) for _ in range(2500)}) + ["é-last", "Z"]
    rows = [(i,) for i in ids] + [(None,)]
    df = spark.createDataFrame(rows, "k string")
    got = {r["k"]: r["position"] for r in positions(df, "k", ranges=16).collect()}
    expected = sorted(k for k in ids)
    expected = sorted(expected, key=lambda s: s.encode("utf-8"))
    assert [got[k] for k in expected] == list(range(len(expected)))
    assert got[None] == len(expected)


def test_descending_rank_shares_ties(spark):
    values = [5.0, 3.0, 5.0, 1.0, 3.0, 9.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    got = {r["id"]: r["rank"] for r in descending_rank(df, "v").collect()}
    assert [got[i] for i in range(len(values))] == [2, 4, 2, 6, 4, 1]


def test_histogram_counts_add_up(spark):
    rows = [(g, v) for g, v in _values(9) if v is not None and not math.isinf(v)]
    df = spark.createDataFrame(rows, "g string, v double")
    hist = histogram(df, "v", 30, ["g"]).collect()
    assert sum(r["n"] for r in hist) == len(rows)
    assert all(0 <= r["bin"] <= 29 and r["bin_lo"] <= r["bin_hi"] for r in hist)
    constant = histogram(spark.createDataFrame([(1.0,), (1.0,)], "v double"), "v", 20).collect()
    assert [(r["bin"], r["n"]) for r in constant] == [(0, 2)]


def test_box_stats_whiskers(spark):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 100.0]
    box = box_stats(spark.createDataFrame([(v,) for v in values], "v double"), "v").first()
    q1, q3 = _linear(values, 0.25), _linear(values, 0.75)
    assert (box["q1"], box["median"], box["q3"]) == (q1, _linear(values, 0.5), q3)
    assert box["whisker_hi"] == 5.0 and box["whisker_lo"] == 1.0 and box["n_outliers"] == 1
