"""How strongly quantities react to prices, by menu category.

Each category gets a least-squares fit of the logarithm of weekly units on that of the price, with
one effect for each item of a store and one for each week, so neither a store's size nor a busy
season is taken for an effect of the price.

The item effects are taken out where an item's weeks are held together.  What the fit needs of the
weeks are sums for pairs of weeks, which tasks add up before anything is shuffled; so
the last step has at most the square of the number of weeks, however many lines there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.session import cut_lineage

#: Categories whose sums a task holds at once.
_HELD = 16
#: Names of sums that belong to no week, or to one week only.
_PRICE, _UNITS, _ITEMS, _OBSERVATIONS, _SPREAD = -1, -2, -3, -4, -5
#: Share of the price's variation that the effects must leave for an answer.
_LEAST_LEFT = 1e-9
_SUMS = "category string, i int, j int, value double"


def weekly_sales(clean: DataFrame) -> DataFrame:
    """(category, location_id, item, week, price, units): logarithms by category, store, item and week.

    ``week`` counts Mondays since the year 1.  Names are taken without regard to case.
    """
    sold = clean.where("location_id IS NOT NULL AND order_date IS NOT NULL AND unit_price > 0 AND quantity > 0")
    week = F.floor(F.datediff("order_date", F.lit("0001-01-01").cast("date")) / 7).cast("int")
    sums = sold.groupBy(F.lower("category").alias("category"), "location_id", F.lower("item_name").alias("item"), week.alias("week")).agg(
        F.sum("quantity").cast("double").alias("quantity"), (F.sum("line_revenue") * 100).cast("double").alias("cents")
    )
    # Both are whole numbers, so equal prices are equal to the last bit.
    return sums.select("category", "location_id", "item", "week", F.ln(F.col("cents") / F.col("quantity")).alias("price"), F.ln("quantity").alias("units"))


def _sums(batches: Iterator[pa.RecordBatch], first: int, count: int) -> Iterator[pa.RecordBatch]:
    """Reads (category, weeks, prices, units), a row for each item of a store, and adds up by pairs of weeks.

    ``count`` weeks from ``first`` on may occur.
    """

    def table(category: str, by_weeks: np.ndarray, single: dict[tuple[int, int], float]) -> pa.RecordBatch:
        i, j = np.nonzero(by_weeks)
        names = np.append(np.arange(first, first + count), [_PRICE, _UNITS])
        rows = [np.append(names[i], [k for k, _ in single]), np.append(names[j], [k for _, k in single]), np.append(by_weeks[i, j], list(single.values()))]
        columns = [pa.array([category] * len(rows[0]), pa.string()), *(pa.array(r, kind) for r, kind in zip(rows, (pa.int32(), pa.int32(), pa.float64())))]
        return pa.RecordBatch.from_arrays(columns, names=["category", "i", "j", "value"])

    held: dict[str, tuple[np.ndarray, dict[tuple[int, int], float]]] = {}
    for batch in batches:
        for category, weeks, *logs in zip(*(column.to_pylist() for column in batch.columns)):
            if category not in held:
                if len(held) == _HELD:
                    yield from (table(name, *sums) for name, sums in held.items())
                    held = {}
                held[category] = np.zeros((count, count + 2)), dict.fromkeys([(_PRICE, _PRICE), (_PRICE, _UNITS), (_UNITS, _UNITS), (_ITEMS, _ITEMS)], 0.0)
            by_weeks, single = held[category]
            # Taking the first value off beforehand makes a price that never moved exactly zero.
            price, units = (values - values.mean() for values in (np.array(own) - own[0] for own in logs))
            for key, value in zip(single, (price @ price, price @ units, units @ units, 1.0)):
                single[key] += float(value)
            if len(weeks) > 1:
                at = np.array(weeks) - first
                by_weeks[np.ix_(at, at)] -= 1 / len(at)
                by_weeks[at, at] += 1
                by_weeks[at, count] += price
                by_weeks[at, count + 1] += units
    yield from (table(name, *sums) for name, sums in held.items())


def _fit(sums: pd.DataFrame) -> pd.DataFrame:
    """Coefficient and standard error of one category from its sums."""
    of = {(i, j): value for i, j, value in zip(sums["i"], sums["j"], sums["value"])}
    weeks = sorted({i for i, _ in of if i >= 0})
    place = {week: at for at, week in enumerate(weeks)}
    square, right = np.zeros((len(weeks), len(weeks))), np.zeros((len(weeks), 2))
    for (i, j), value in of.items():
        if i >= 0:
            if j >= 0:
                square[place[i], place[j]] = value
            else:
                right[place[i], 0 if j == _PRICE else 1] = value
    # Weeks that no item connects have effects of their own level: one too many in each such set.
    sets, left = 0, set(range(len(weeks)))
    while left:
        ahead = [left.pop()]
        members = list(ahead)
        while ahead:
            near = left.intersection(np.flatnonzero(square[ahead.pop()]).tolist())
            left -= near
            ahead += near
            members += near
        square[np.ix_(members, members)] += 1 / len(members)
        sets += 1
    products = np.array([[of[_PRICE, _PRICE], of[_PRICE, _UNITS]], [of[_PRICE, _UNITS], of[_UNITS, _UNITS]]])
    if weeks:
        products = products - right.T @ np.linalg.solve(square, right)
    observations = int(of[_OBSERVATIONS, _OBSERVATIONS])
    elasticity = error = None
    if products[0, 0] > _LEAST_LEFT * of[_SPREAD, _SPREAD]:
        elasticity = products[0, 1] / products[0, 0]
        freedom = observations - int(of[_ITEMS, _ITEMS]) - (len(weeks) - sets) - 1
        if freedom > 0:
            error = np.sqrt(max(products[1, 1] - elasticity * products[0, 1], 0.0) / freedom / products[0, 0])
    return pd.DataFrame({"category": [sums["category"].iloc[0]], "observations": [observations], "elasticity": [elasticity], "std_error": [error]})


def price_response(clean: DataFrame) -> DataFrame:
    """(category, observations, elasticity, std_error): the change of units in percent for one percent of price.

    Both are NULL where prices moved with the effects alone, or not at all, and the error also
    where no observation is left to judge it by.  Lines without a store or date, and those
    with a price or quantity of zero or less, are left out.
    """
    weekly = cut_lineage(weekly_sales(clean))
    overall = weekly.groupBy("category").agg(F.count(F.lit(1)).cast("double").alias("n"), F.var_pop("price").alias("variance"))
    sizes = [overall.select("category", F.lit(at).alias("i"), F.lit(at).alias("j"), value.alias("value")) for at, value in ((_OBSERVATIONS, F.col("n")), (_SPREAD, F.col("n") * F.col("variance")))]
    entry = F.sort_array(F.collect_list(F.struct("week", "price", "units")))
    items = weekly.groupBy("category", "location_id", "item").agg(entry.alias("all")).select("category", "all.week", "all.price", "all.units")
    first, count = weekly.agg(F.coalesce(F.min("week"), F.lit(0)), F.coalesce(F.max("week") - F.min("week") + 1, F.lit(0))).first()
    sums = items.mapInArrow(lambda batches: _sums(batches, first, count), _SUMS).groupBy("category", "i", "j").agg(F.sum("value").alias("value"))
    return sums.union(sizes[0]).union(sizes[1]).groupBy("category").applyInPandas(_fit, "category string, observations long, elasticity double, std_error double")
