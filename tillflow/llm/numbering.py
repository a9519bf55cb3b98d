"""Consecutive numbers for rows of groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import stage


def number_within(rows: DataFrame, by: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``place``, counted from 0 within each group in this order, and ``places``, the size of the group.

    NULL is a group and comes first in the order.  Rows that are equal in it are numbered as
    they were read.  A large group is sorted in several ranges, each by one task; the sizes
    of the ranges before give the numbers.  The rows are written twice, so choose few columns.
    """
    read = stage(rows.withColumn("_read", F.monotonically_increasing_id()), "unnumbered")
    keys = [*by, *order, "_read"]
    # The number of the range is in the upper bits of this id, the place in it in the lower 33.
    placed = stage(
        read.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_read").withColumn("_id", F.monotonically_increasing_id()), "sorted"
    )
    span = F.shiftright("_id", 33)
    sizes = placed.groupBy(*by, span.alias("_span")).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_size"))
    group = Window.partitionBy(*by)
    earlier = F.sum("_size").over(group.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1))
    spans = sizes.select(
        *[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)], "_span", "_first",
        F.coalesce(earlier, F.lit(0)).alias("_earlier"), F.sum("_size").over(group).alias("places"),
    )
    same = span == F.col("_span")
    for i, c in enumerate(by):
        same = same & F.col(c).eqNullSafe(F.col(f"_by{i}"))
    return placed.join(spans, same).select(*rows.columns, (F.col("_id") - F.col("_first") + F.col("_earlier")).alias("place"), "places")
