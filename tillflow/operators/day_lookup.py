"""Look values up for order lines that are then written by day, moving the lines only once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A day with more lines than this is split between several tasks.
LINES_PER_PART = 250_000


def with_found(lines: DataFrame, found: DataFrame, keys: Sequence[str], lines_per_part: int = LINES_PER_PART) -> DataFrame:
    """``lines`` with the further columns of ``found``, which has one row at most for an ``order_date`` and ``keys``.

    A join would gather the lines by key, and the write would then gather them by day again.  Here
    the few found values go to the day's lines instead, so the result can be written by
    ``order_date`` as it is.  NULL keys match each other; lines without any key get NULL.
    """
    days = lines.groupBy(F.col("order_date").alias("_day")).agg(F.ceil(F.count("*") / lines_per_part).alias("_parts")).where("_parts > 1")
    no_key = reduce(lambda a, b: a & b, [F.col(k).isNull() for k in keys])
    spread = F.when(no_key, F.xxhash64(*lines.columns)).otherwise(F.xxhash64(*keys))
    values = [c for c in found.columns if c not in ("order_date", *keys)]
    gathered = (
        lines.withColumn("_line", F.lit(True))
        .unionByName(found.where(~no_key), allowMissingColumns=True)
        .join(F.broadcast(days), F.col("order_date").eqNullSafe(F.col("_day")), "left")
        .withColumn("_part", F.coalesce(F.pmod(spread, "_parts"), F.lit(0)))
        .repartition("order_date", "_part")
    )
    alike = Window.partitionBy("order_date", "_part", *keys)
    return gathered.withColumns({c: F.max(c).over(alike) for c in values}).where("_line").select(*lines.columns, *values)
