"""Exact quantiles without gathering a group in one task.

Spark's exact ``percentile`` merges every value of a group into one buffer
on one reducer, which fails once one group (a loyalty label, the whole item
table) holds a large share of the data.  Here the work is spread instead:

1. Values are counted per distinct value and group (a partial aggregate, so
   heavy repeats of one value shrink to one row before the shuffle).
2. The counted values are range-partitioned by group and value, so a large group covers
   several ranges.  The range number is written with them: every branch of the plan sees
   the same ranges, and the input is not computed again.
3. A running count within each range plus the counts of the group's earlier ranges gives
   every distinct value its exact rank span ``[start, end)`` in sorted order.
4. Each value row checks which requested ranks fall in its span, which needs
   only the group's size that the offsets table already carries.

There are as many ranges as the session has shuffle partitions, so they stay small when
the cluster is set up for more data.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import cut_lineage, stage

_DEC = "decimal(38,0)"
_INF = float("inf")


def _exact(p: float) -> Fraction:
    return Fraction(str(p)).limit_denominator(10**6)


def int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative integers, exact at any size."""
    a = a.cast(_DEC)
    b = b.cast(_DEC)
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def _by_range(df: DataFrame, order: Sequence[Column], ranges: int | None) -> DataFrame:
    """``df`` range-partitioned in this order, into the session's number of partitions by default."""
    return df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)


def rank_spans(df: DataFrame, value: str, by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Distinct non-NULL values per group with their exact rank span.

    Returns ``by..., value, count, start, n``: the value's rows occupy
    0-based positions ``start .. start + count - 1`` of the group's sorted
    values, and ``n`` is the group's number of non-NULL values.
    """
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_count"))
    order = [F.col(c) for c in (*by, value)]
    bucketed = cut_lineage(_by_range(counts, order, buckets).withColumn("_bucket", F.spark_partition_id()))

    sizes = bucketed.groupBy(*by, "_bucket").agg(F.sum("_count").alias("_size"))
    in_group = Window.partitionBy(*by).orderBy("_bucket")
    offsets = sizes.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(by)],
        F.col("_bucket").alias("_obucket"),
        F.coalesce(
            F.sum("_size").over(in_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_size").over(Window.partitionBy(*by)).alias("n"),
    )

    in_bucket = Window.partitionBy(*by, "_bucket").orderBy(value)
    before = F.coalesce(
        F.sum("_count").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    ranked = bucketed.withColumn("_before", before)
    cond = F.col("_bucket") == F.col("_obucket")
    for i, k in enumerate(by):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_key{i}"))
    return ranked.join(offsets, cond).select(
        *by,
        value,
        F.col("_count").alias("count"),
        (F.col("_offset") + F.col("_before")).alias("start"),
        "n",
    )


def _pick(spans: DataFrame, by: Sequence[str], value: str, wanted: list[tuple[str, Column]]) -> DataFrame:
    """Rows ``by..., name, value`` for each named 0-based position wanted."""
    targets = F.array(*[F.struct(F.lit(name).alias("name"), pos.alias("pos")) for name, pos in wanted])
    hits = F.filter(
        targets,
        lambda t: (t["pos"] >= F.col("start")) & (t["pos"] < F.col("start") + F.col("count")),
    )
    return spans.select(*by, value, "n", F.explode(hits).alias("t")).select(
        *by, "n", F.col("t.name").alias("name"), F.col(value).alias("value")
    )


def exact_percentiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Exact percentiles with linear interpolation between the sorted values
    at position ``p * (n - 1)``, per group.  Returns ``by..., p, value``
    (double), one row per group and probability."""
    by = list(by)
    spans = rank_spans(df.select(*by, F.col(value).cast("double").alias(value)), value, by, buckets)
    n1 = F.col("n") - 1
    wanted = []
    for i, p in enumerate(probs):
        f = _exact(p)
        lo = int_div(n1.cast(_DEC) * f.numerator, F.lit(f.denominator))
        wanted.append((f"{i}:lo", lo))
        wanted.append((f"{i}:hi", F.least(lo + 1, n1)))
    picked = _pick(spans, by, value, wanted)
    picked = picked.withColumn("i", F.split("name", ":")[0].cast("int")).withColumn(
        "side", F.split("name", ":")[1]
    )
    per = picked.groupBy(*by, "n", "i").agg(
        F.max(F.when(F.col("side") == "lo", F.col("value"))).alias("v_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("value"))).alias("v_hi"),
    )
    p_col = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1)
    frac = F.element_at(F.array(*[_fraction_of(p) for p in probs]), F.col("i") + 1)
    v_lo, v_hi = F.col("v_lo"), F.col("v_hi")
    finite = (F.abs(v_lo) != F.lit(_INF)) & (F.abs(v_hi) != F.lit(_INF))
    value_at = (
        F.when((frac == 0) | (v_hi == v_lo), v_lo)
        .when(finite, v_lo + (v_hi - v_lo) * frac)
        .otherwise((1 - frac) * v_lo + frac * v_hi)
    )
    return per.select(*by, p_col.alias("p"), value_at.alias(value))


def _fraction_of(p: float) -> Column:
    """Fractional part of ``p * (n - 1)`` as a double, from the group size."""
    f = _exact(p)
    rem = F.pmod((F.col("n") - 1).cast(_DEC) * f.numerator, F.lit(f.denominator).cast(_DEC))
    return (rem / f.denominator).cast("double")


def discrete_percentiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Exact discrete percentiles: the smallest value whose share of rows at
    or below it reaches ``p``.  Returns ``by..., p, value`` in the value's
    own type."""
    by = list(by)
    spans = rank_spans(df.select(*by, value), value, by, buckets)
    wanted = []
    for i, p in enumerate(probs):
        f = _exact(p)
        k = int_div(F.col("n").cast(_DEC) * f.numerator + (f.denominator - 1), F.lit(f.denominator)) - 1
        wanted.append((str(i), F.greatest(k, F.lit(0))))
    picked = _pick(spans, by, value, wanted)
    fracs = F.array(*[F.lit(float(p)) for p in probs])
    return picked.select(
        *by, F.element_at(fracs, F.col("name").cast("int") + 1).alias("p"), F.col("value").alias(value)
    )


def positions(df: DataFrame, value: str, ranges: int | None = None) -> DataFrame:
    """``df`` with ``position``: the 0-based place of its ``value`` in
    ascending order, NULL last, for a column whose values are unique.

    This is a global row number computed without a single-partition window.  The rows are
    sorted in ranges and written once with their place in their range; the sizes of the
    ranges before it do the rest.
    """
    order = F.col(value).asc_nulls_last()
    # The number of the range is in the upper bits of this id, the place in it in the lower 33.
    placed = stage(
        _by_range(df, [order], ranges).sortWithinPartitions(order).withColumn("_id", F.monotonically_increasing_id()), "sorted"
    )
    bucket = F.shiftright("_id", 33)
    sizes = placed.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_bucket", F.coalesce(before, F.lit(0)).alias("_offset"))
    # One row for each range, so at most as many as there are shuffle partitions.
    return placed.join(F.broadcast(offsets), bucket == F.col("_bucket")).select(
        *df.columns, (F.col("_offset") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))).alias("position")
    )
