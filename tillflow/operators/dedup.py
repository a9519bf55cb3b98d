"""Keep one silver line per (order id, line id): the newest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEDUP_COLUMNS = ("order_id", "line_id", "order_ts", "customer_id", "brand", "price", "qty", "order_date")


def deduplicate_lines(silver_lines: DataFrame, columns=DEDUP_COLUMNS) -> DataFrame:
    """One row per distinct (order_id, line_id), NULL being a value of its own.

    The kept row is the greatest (order_ts, other columns...) tuple of its
    key: the newest time wins, a NULL time counts as oldest, and ties fall to
    the remaining columns, so the choice is deterministic and always a whole
    input row.  ``max`` over a struct is combined map-side, so a key repeated
    millions of times is reduced inside each task before the shuffle instead
    of being sorted in one window partition.
    """
    rest = [c for c in columns if c not in ("order_id", "line_id", "order_ts")]
    newest = F.max(F.struct("order_ts", *rest)).alias("row")
    return (
        silver_lines.groupBy("order_id", "line_id")
        .agg(newest)
        .select("order_id", "line_id", *[F.col(f"row.{c}").alias(c) for c in ("order_ts", *rest)])
        .select(*columns)
    )
