"""Chart data and headline figures: histograms, box statistics and KPI rows.

The dashboards hand whole tables to a plotting library that bins and takes
quartiles in memory.  Here the same numbers are computed in Spark, so a
chart over millions of customers only ever moves its bins or five
statistics per group to the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.scalars import facts
from tillflow.operators.quantiles import exact_percentiles


def mean(c: Column | str) -> Column:
    """Mean as a double from the exact sum: ``double(sum) / count``; NULL
    over no values."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def total(c: Column | str, zero: Column | None = None) -> Column:
    """Sum that is 0 (of the column's type) over no values."""
    c = F.col(c) if isinstance(c, str) else c
    s = F.sum(c)
    return F.coalesce(s, zero if zero is not None else F.lit(0).cast("bigint"))


def one_row(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side.

    Every input must be a global aggregate (exactly one row).  The others are
    computed once each and added to the first as literals.
    """
    cols = [F.col(c) for c in first.columns]
    for df in others:
        cols += list(facts(df).values())
    return first.select(*cols)


def histogram(df: DataFrame, value: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width bins over the global least and greatest value, shared by
    all groups.  ``bin = least(floor((x - lo) * bins / (hi - lo)), bins - 1)``,
    0 for every row when the column is constant; NULL values are dropped and
    empty bins omitted.  Returns ``by..., bin, bin_lo, bin_hi, n``.
    """
    by = list(by)
    data = df.select(*by, F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    bounds = facts(data.agg(F.min("x").alias("lo"), F.max("x").alias("hi")))
    lo, hi = bounds["lo"], bounds["hi"]
    width = hi - lo
    raw_bin = F.least(F.floor((F.col("x") - lo) * bins / width), F.lit(bins - 1))
    binned = data.withColumn("bin", F.when(hi == lo, F.lit(0)).otherwise(raw_bin).cast("int"))
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        *by,
        "bin",
        (lo + F.col("bin") * width / bins).alias("bin_lo"),
        (lo + (F.col("bin") + 1) * width / bins).alias("bin_hi"),
        "n",
    )


def box_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Box-plot statistics per group: n, min, quartiles by linear
    interpolation, max, whiskers (outermost values within 1.5 IQR of the
    box) and the number of values outside the whiskers."""
    by = list(by)
    data = df.select(*by, F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    q = exact_percentiles(data, "x", [0.25, 0.5, 0.75], by)
    quartiles = q.groupBy(*by).agg(
        F.max(F.when(F.col("p") == 0.25, F.col("x"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("x"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("x"))).alias("q3"),
    )
    if by:
        keyed = quartiles.select(
            *[F.col(k).alias(f"_key{i}") for i, k in enumerate(by)], "q1", "median", "q3"
        )
        cond = F.lit(True)
        for i, k in enumerate(by):
            cond = cond & F.col(k).eqNullSafe(F.col(f"_key{i}"))
        joined = data.join(keyed, cond).select(*by, "x", "q1", "median", "q3")
    else:
        q = facts(quartiles)
        joined = data.select("x", q["q1"], q["median"], q["q3"])
    iqr = F.col("q3") - F.col("q1")
    lower = F.col("q1") - 1.5 * iqr
    upper = F.col("q3") + 1.5 * iqr
    x = F.col("x")
    return joined.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(x).alias("min"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.max(x).alias("max"),
        F.min(F.when(x >= lower, x)).alias("whisker_lo"),
        F.max(F.when(x <= upper, x)).alias("whisker_hi"),
        F.count_if((x < lower) | (x > upper)).alias("n_outliers"),
    )


# Aggregates a KPI panel can ask for by name.
KPI_AGGREGATES = {
    "sum": lambda c: total(c),
    "mean": mean,
    "count": F.count,
    "max": F.max,
}


def kpi_row(df: DataFrame, spec: Sequence[tuple[str, str, str]], formatted: bool = False) -> DataFrame:
    """One row of named figures ``(label, column, aggregate)`` in one pass.

    ``count`` counts non-NULL values; columns absent from ``df`` are skipped,
    as a dashboard does when a mart lacks a measure.  With ``formatted`` the
    figures are display text with thousands separators and no decimals
    (rounded half to even), as the pages show them.
    """
    present = set(df.columns)
    cols = [KPI_AGGREGATES[agg](F.col(c)).alias(label) for label, c, agg in spec if c in present]
    row = df.agg(*cols)
    if formatted:
        row = row.select(*[F.format_number(F.col(c).cast("double"), 0).alias(c) for c in row.columns])
    return row
